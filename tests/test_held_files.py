"""Delivered files held in a table: which are rejected and why, and what the others load.

All files and rows here are made up for the tests.
"""

import io
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from claimlens.jobs import ingest
from claimlens.schemas import MEDICAL_COST
from claimlens.sources.ingest import ingest_files


def _file(**columns):
    out = io.BytesIO()
    pq.write_table(pa.table(columns), out)
    return out.getvalue()


def _base(scratch):
    """A folder with delivered files and the two cost tables they were cut from."""
    good = _file(claim_id=["a", "b"], total_paid_amount=["1.25", None], fill_date=[datetime(2025, 3, 1)] * 2)
    files = {
        "T1/rx/T1_2025_03_rx_drug_and_cost_00 resend.parquet": good,
        "T1/rx/T1_2025_03_rx_drug_and_cost_01.parquet": good[:-9],  # deliberately cut off
        "T1/rx/T1_2025_04_rx_drug_and_cost_00.parquet": b"",
        "T1/medical/T1_2025_03_medical_cost_00.parquet": _file(
            person_id=["1", "1e3"], total_paid_amount=[2.5, 3.0], date_of_birth=["2001-02-29", None]
        ),
        "T1/medical/T1_2025_04_medical_cost_00.parquet": _file(
            person_id=[1.0, 2.0], total_paid_amount=[0.1, 0.2], service_year=pa.nulls(2), load_note=["x", "y"]
        ),
        "T2/medical/T2_2025_04_medical_diagnosis_00.parquet": _file(service_period_start_date=[datetime(2025, 4, 1, 5)]),
        "T2/medical/T2_2025_05_medical_cost_00.parquet": _file(person_id=pa.array([], pa.string())),
    }
    pq.write_table(pa.table({"file_path": list(files), "content": list(files.values())}), f"{scratch}/claim_files.parquet")
    paid = pa.array([Decimal("1.2500"), Decimal("4.0000"), None], pa.decimal128(18, 4))
    rx = {"eg_nid": ["T1"] * 3, "total_paid_amount": paid, "fill_date": [date(2025, 3, 1), date(2025, 4, 2), None]}
    pq.write_table(pa.table(rx), f"{scratch}/rx_drug_and_cost.parquet")
    lines = {"eg_nid": ["T1"] * 3, "total_paid_amount": paid, "service_period_start_date": [date(2025, 3, 9)] * 3}
    pq.write_table(pa.table(lines), f"{scratch}/medical_cost.parquet")
    return scratch


def test_rejects_name_reason_and_columns(spark, scratch):
    rejects = ingest.delivery_rejects(spark, _base(scratch)).collect()
    found = {r.file_path.split("/")[-1]: (r.eg_nid, r.family, r.reason, r.bad_columns) for r in rejects}
    assert found == {
        "T1_2025_03_rx_drug_and_cost_01.parquet": ("T1", "rx_drug_and_cost", "unreadable", []),
        "T1_2025_04_rx_drug_and_cost_00.parquet": ("T1", "rx_drug_and_cost", "unreadable", []),
        "T1_2025_03_medical_cost_00.parquet": ("T1", "medical_cost", "unconvertible", ["date_of_birth", "person_id"]),
        "T2_2025_04_medical_diagnosis_00.parquet": (
            "T2",
            "medical_diagnosis",
            "unconvertible",
            ["service_period_start_date"],
        ),
    }


def test_reconciliation_shows_what_rejected_files_keep(spark, scratch):
    rows = ingest.delivery_reconciliation(spark, _base(scratch)).collect()
    found = {(r.eg_nid, r.family, r.month.month): tuple(map(float, r[3:])) for r in rows}
    assert found == {
        ("T1", "rx_drug_and_cost", 3): (2, 1, 2, 1.25, 1, 1.25, -1),
        ("T1", "rx_drug_and_cost", 4): (1, 1, 0, 0, 1, 4, 1),
        ("T1", "medical_cost", 3): (1, 1, 0, 0, 3, 5.25, 3),
        ("T1", "medical_cost", 4): (1, 0, 2, 0.3, 0, 0, -2),
        ("T2", "medical_cost", 5): (1, 0, 0, 0, 0, 0, 0),
    }


def test_clean_files_are_read_once(spark, data_dir):
    rows, _ = ingest_files(spark, f"{data_dir}/sf0.001/medical_cost.parquet", MEDICAL_COST)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan
