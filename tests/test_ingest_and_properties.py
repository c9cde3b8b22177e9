"""Drifted delivery files lose no good rows; results do not depend on layout or re-delivery.

All files and rows here are made up for the tests.
"""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimlens.operators import cohorts as C
from claimlens.operators import spend
from claimlens.schemas import RX_DRUG_AND_COST
from claimlens.sources.ingest import FOOTER_BYTES, footer_bytes, footers_of, ingest_files
from claimlens.sources.tables import Tables


def _rx(ids, amount):
    return {"claim_id": ids, "eg_nid": ["T1"] * len(ids), "person_id": [1] * len(ids), "paid_amount": amount}


def test_drifted_files_keep_good_rows(spark, scratch):
    folder = os.path.join(scratch, "rx")
    os.makedirs(folder)
    pq.write_table(pa.table(_rx(["a", "b"], pa.array([1.5, 2.25], pa.float64()))), f"{folder}/1-double.parquet")
    pq.write_table(pa.table(_rx(["c"], pa.array(["3.75"], pa.string()))), f"{folder}/2-string.parquet")
    nulls = _rx(["d"], pa.array([None], pa.null()))
    pq.write_table(pa.table(nulls), f"{folder}/3-null-typed.parquet")
    open(f"{folder}/4-empty.parquet", "wb").close()
    with open(f"{folder}/5-junk.parquet", "wb") as f:
        f.write(b"this is not a parquet file")  # deliberately corrupted delivery
    pq.write_table(pa.table(_rx(["e"], pa.array(["not a number"], pa.string()))), f"{folder}/6-bad-value.parquet")

    rows, rejects = ingest_files(spark, folder, RX_DRUG_AND_COST)
    got = sorted((r.claim_id, None if r.paid_amount is None else float(r.paid_amount)) for r in rows.collect())
    assert got == [("a", 1.5), ("b", 2.25), ("c", 3.75), ("d", None)]
    rejected = sorted(os.path.basename(r.path) for r in rejects.collect())
    # A zero-length file holds no rows; the file listing skips it without a reject.
    assert rejected == ["5-junk.parquet", "6-bad-value.parquet"]


def _top(claims):
    return sorted(tuple(r) for r in spend.ranked_analyses(
        claims, ["2026-03-31"], [("surge", "surge", True), ("top_spending", "top_spending", False)], 5
    ).collect())


def test_results_ignore_layout_and_redelivery(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    tables = Tables(spark, base)
    expected = _top(C.cohort_claims(tables))

    class Shuffled:
        """The same tables, shuffled into a different number of partitions and delivered twice."""

        def __getattr__(self, name):
            df = getattr(tables, name)
            return df.unionByName(df).repartition(7, F.rand(3))

    assert _top(C.cohort_claims(Shuffled())) == expected


def test_tenants_do_not_affect_each_other(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    tables = Tables(spark, base)
    tenant = tables.medical_cost.select("eg_nid").first()[0]
    everyone = [r for r in _top(C.cohort_claims(tables)) if r[0] == tenant]

    class OneTenant:
        def __getattr__(self, name):
            df = getattr(tables, name)
            return df.where(F.col("eg_nid") == tenant) if "eg_nid" in df.columns else df

    assert _top(C.cohort_claims(OneTenant())) == everyone


def test_a_file_that_cannot_be_read_fails_the_job(spark, scratch):
    files = spark.createDataFrame([(f"file:{scratch}/gone.parquet",)], "path string")
    with pytest.raises(Exception, match="gone.parquet"):
        footers_of(files).collect()


def test_footers_longer_than_the_first_read(tmp_path):
    path = str(tmp_path / "wide.parquet")
    pq.write_table(pa.table({f"a_column_with_a_long_name_{i}": [i] for i in range(3000)}), path)
    with open(path, "rb") as handle:
        tail = footer_bytes(handle)
    assert FOOTER_BYTES < len(tail)
    assert len(pq.read_schema(pa.BufferReader(tail)).names) == 3000
