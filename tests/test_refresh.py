"""Top cohorts refreshed month by month equal those formed from all rows at once."""

from types import SimpleNamespace

from pyspark.sql import Window
from pyspark.sql import functions as F

from claimlens.jobs import ingest
from claimlens.operators.cohorts import cohort_claims
from claimlens.plans.refresh import COHORT, CohortRefresh, refresh_by_month
from claimlens.sources.deliveries import FAMILIES
from claimlens.sources.held_files import loaded_rows, named_files


def top_after(spark, files, months, k):
    """The lists after the last of ``months``, and each cohort's spend, from all files at once."""
    known = named_files(files).where(F.col("month").isin(months)).select("file_path", "content")
    claims = cohort_claims(SimpleNamespace(**{f: loaded_rows(known, f).drop("file_path") for f in FAMILIES}))
    spend = claims.groupBy(*COHORT).agg(F.coalesce(F.sum("claim_amount"), F.lit(0)).cast("decimal(28,4)").alias("spend"))
    order = Window.partitionBy("eg_nid", "dimension").orderBy(F.desc("spend"), "cohort_name")
    rows = spend.withColumn("rank", F.row_number().over(order)).collect()
    return {r for r in rows if r.rank <= k}, {tuple(r[c] for c in COHORT): r.spend for r in rows}


def test_every_run_equals_a_fresh_start(spark, scratch, data_dir):
    files = ingest.delivered_files(spark, f"{data_dir}/sf0.001")
    table = CohortRefresh(spark, scratch, k=3)
    refresh_by_month(files, table)
    lists = table.lists().collect()
    months = sorted({r.run_month for r in lists})
    assert len(months) >= 3
    before = {}
    for n in (len(months) - 1, len(months)):
        expected, spend = top_after(spark, files, months[:n], 3)
        found = [r for r in lists if r.run_month == months[n - 1]]
        assert {(*(r[c] for c in COHORT), r.rank, r.spend) for r in found} == {
            (*(r[c] for c in COHORT), r["rank"], r.spend) for r in expected
        }
        if before:
            assert all(r.added == r.spend - before.get(tuple(r[c] for c in COHORT), 0) for r in found)
        before = spend
    rejected = {r.file_path for r in table.rejects().collect()}
    assert rejected == {r.file_path for r in ingest.delivery_rejects(spark, f"{data_dir}/sf0.001").collect()}

    # A second call finds all files in the ledger and opens none: their bytes may be gone.
    refresh_by_month(files.withColumn("content", F.expr("CAST(raise_error('opened') AS binary)")), table)
    assert sorted(table.lists().collect()) == sorted(lists)
