"""Delivery-layout scans: tenant from the path, drifted and corrupt files, manifest selection."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from claimlens.sources.deliveries import delivery_files, delivery_name, scan_by_manifest, scan_family


def _write(root, relative, table):
    path = os.path.join(root, relative)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)
    return path


def _layout(spark, root):
    import datetime as dt

    def dx(ids, dates):
        return pa.table(
            {
                "claim_line_id": pa.array(ids, pa.string()),
                "claim_status": pa.array(["Paid"] * len(ids), pa.string()),
                "service_period_start_date": pa.array(dates, pa.date32()),
                "condition_1_source_value": pa.array(["E11.9"] * len(ids), pa.string()),
            }
        )

    _write(root, delivery_name("T1", 2025, 1, "medical_diagnosis"), dx(["a", "b"], [dt.date(2025, 1, 2)] * 2))
    # Drifted file: the date delivered as text and a column that is all NULL.
    _write(
        root,
        delivery_name("T1", 2025, 2, "medical_diagnosis"),
        pa.table(
            {
                "claim_line_id": pa.array(["c"], pa.string()),
                "service_period_start_date": pa.array(["2025-02-03"], pa.string()),
                "condition_1_source_value": pa.array([None], pa.null()),
            }
        ),
    )
    _write(root, delivery_name("T2", 2024, 12, "medical_diagnosis"), dx(["d"], [dt.date(2024, 12, 9)]))
    _write(root, delivery_name("T2", 2024, 12, "medical_cost"), pa.table({"claim_line_id": ["d"], "eg_nid": ["T2"]}))
    _write(root, "T2/medical/notes_medical_diagnosis.parquet", dx(["x"], [dt.date(2024, 1, 1)]))
    # Made-up bytes standing in for a file that is not Parquet at all.
    corrupt = os.path.join(root, delivery_name("T3", 2025, 1, "medical_diagnosis"))
    os.makedirs(os.path.dirname(corrupt), exist_ok=True)
    with open(corrupt, "wb") as handle:
        handle.write(b"this is not parquet")
    spark.createDataFrame([("e", "Paid")], "claim_line_id string, claim_status string").coalesce(1).write.parquet(
        os.path.join(root, delivery_name("T4", 2025, 3, "medical_diagnosis"))
    )


def test_scan_family_tags_tenants_and_rejects(spark, scratch):
    root = os.path.join(scratch, "deliveries")
    _layout(spark, root)
    listed = delivery_files(spark, root)
    assert listed.where("family = 'medical_diagnosis'").count() == 5  # T1 x2, T2, T3, T4; the unnamed file is ignored
    rows, rejects = scan_family(spark, root, "medical_diagnosis")
    got = sorted(
        (r.claim_line_id, r.eg_nid, r.delivery_prefix, str(r.service_period_start_date), r.condition_1_source_value)
        for r in rows.collect()
    )
    assert got == [
        ("a", "T1", "T1_2025_01", "2025-01-02", "E11.9"),
        ("b", "T1", "T1_2025_01", "2025-01-02", "E11.9"),
        ("c", "T1", "T1_2025_02", "2025-02-03", None),
        ("d", "T2", "T2_2024_12", "2024-12-09", "E11.9"),
        ("e", "T4", "T4_2025_03", "None", None),
    ]
    bad = [r.path for r in rejects.collect()]
    assert len(bad) == 1 and bad[0].endswith("T3_2025_01_medical_diagnosis.parquet")


def test_scan_by_manifest_reads_listed_prefixes_only(spark, scratch):
    root = os.path.join(scratch, "deliveries")
    _layout(spark, root)
    manifest = spark.createDataFrame(
        [("T1", ["T1_2025_02", "T1_2030_01"]), ("T4", ["T4_2025_03"])], "emp_id string, prefixes array<string>"
    )
    rows, _ = scan_by_manifest(spark, root, "medical_diagnosis", manifest)
    assert sorted((r.claim_line_id, r.eg_nid) for r in rows.collect()) == [("c", "T1"), ("e", "T4")]


def test_cost_family_keeps_its_own_tenant_column(spark, scratch):
    root = os.path.join(scratch, "deliveries")
    _layout(spark, root)
    rows, _ = scan_family(spark, root, "medical_cost")
    assert [(r.claim_line_id, r.eg_nid, r.delivery_tenant) for r in rows.collect()] == [("d", "T2", "T2")]


def test_scan_family_for_chosen_tenants(spark, scratch):
    root = os.path.join(scratch, "deliveries")
    _layout(spark, root)
    rows, rejects = scan_family(spark, root, "medical_diagnosis", tenants=["T2", "T4"])
    assert sorted((r.claim_line_id, r.eg_nid) for r in rows.collect()) == [("d", "T2"), ("e", "T4")]
    assert rejects.count() == 0


def test_tenants_and_rejects_keep_their_names(spark, scratch):
    root = os.path.join(scratch, "deliveries")
    good = pa.table({"claim_line_id": ["a"], "service_period_start_date": ["2025-02-03"]})
    bad = pa.table({"claim_line_id": ["b"], "service_period_start_date": ["no day"]})
    for tenant in ("A B", "C+D", "E%20F", "Gé"):
        _write(root, delivery_name(tenant, 2025, 1, "medical_diagnosis"), good)
        _write(root, delivery_name(tenant, 2025, 2, "medical_diagnosis"), bad)
        broken = os.path.join(root, delivery_name(tenant, 2025, 3, "medical_diagnosis"))
        with open(broken, "wb") as handle:
            handle.write(b"made-up bytes that are no Parquet file")
    rows, rejects = scan_family(spark, root, "medical_diagnosis")
    assert sorted(r.eg_nid for r in rows.collect()) == ["A B", "C+D", "E%20F", "Gé"]
    expected = {
        "file:" + os.path.join(root, delivery_name(tenant, 2025, month, "medical_diagnosis"))
        for tenant in ("A B", "C+D", "E%20F", "Gé")
        for month in (2, 3)
    }
    assert {r.path for r in rejects.collect()} == expected
