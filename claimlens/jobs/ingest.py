"""Ingest jobs: clean, de-duplicated medical line and pharmacy claim tables from delivered files."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.text import parse_label_list, status_kept
from claimlens.plans.current_lines import CurrentLines
from claimlens.plans.refresh import CohortRefresh, refresh_by_month
from claimlens.schemas import CLAIM_FILES, MEDICAL_COST, RX_DRUG_AND_COST
from claimlens.session import job_folder
from claimlens.sources.held_files import loaded_rows, named_files, rejected_files
from claimlens.sources.ingest import ingest_files
from claimlens.sources.tables import Tables, table_path

MEDICAL_COLUMNS = [("benefit_amount" if n == "benifit_amount" else n) for n in MEDICAL_COST.fieldNames()]

# Schemas of the published tables, tenant included.
CLEAN_MEDICAL = T.StructType(
    [T.StructField("benefit_amount" if f.name == "benifit_amount" else f.name, f.dataType) for f in MEDICAL_COST.fields]
)
CLEAN_RX = T.StructType(RX_DRUG_AND_COST.fields + [T.StructField("drug_classes", T.ArrayType(T.StringType()))])


def clean_medical_lines(rows):
    """Distinct full rows (NULLs equal) with benifit_amount delivered as benefit_amount."""
    return rows.distinct().withColumnRenamed("benifit_amount", "benefit_amount")


def medical_claim_ingest(spark, base_dir, output: str | None = None):
    """Read delivered medical line files with declared types, drop exact re-deliveries, publish by tenant.

    Unreadable or unconvertible files go to ``<output>/rejects``; the clean
    table is written to ``<output>/lines`` partitioned by tenant.
    """
    output = output or job_folder(spark, "medical_claim_ingest")
    rows, rejects = ingest_files(spark, table_path(base_dir, "medical_cost"), MEDICAL_COST)
    rejects.write.mode("overwrite").parquet(f"{output}/rejects")
    clean_medical_lines(rows).hint("rebalance", "eg_nid").write.mode("overwrite").partitionBy("eg_nid").parquet(f"{output}/lines")
    # Read back with the declared types: tenant folders must not be re-typed by partition inference.
    return spark.read.schema(CLEAN_MEDICAL).parquet(f"{output}/lines").select(*MEDICAL_COLUMNS)


def medical_claim_current(spark, base_dir, table: str | None = None, delivery: str | None = None):
    """Fold the delivered medical claim lines into the table of current lines, and return all of its lines.

    ``table`` is the folder of a table that earlier deliveries have filled; without one a new
    table is made.  ``delivery`` names the delivery, by default after its folder: one that the table already knows changes nothing.
    """
    current = CurrentLines(spark, table or job_folder(spark, "medical_claim_current"))
    current.merge(Tables(spark, base_dir).medical_cost, delivery or base_dir)
    return current.lines()


def rx_claims_with_classes(rx_rows, rx_diagnosis):
    """Distinct pharmacy claims with the sorted distinct drug classes of their non-rejected diagnosis rows."""
    classes = (
        rx_diagnosis.where(status_kept(F.col("claim_status")))
        .select("claim_id", F.explode(parse_label_list(F.col("atc_level2_name"))).alias("item"))
        .groupBy("claim_id")
        .agg(F.array_sort(F.collect_set("item")).alias("drug_classes"))
    )
    return (
        rx_rows.distinct()
        .join(classes, "claim_id", "left")
        .withColumn("drug_classes", F.coalesce("drug_classes", F.array().cast("array<string>")))
    )


def rx_claim_ingest(spark, base_dir, output: str | None = None):
    """Read delivered pharmacy claim files with declared types, drop re-deliveries, attach drug classes."""
    output = output or job_folder(spark, "rx_claim_ingest")
    rows, rejects = ingest_files(spark, table_path(base_dir, "rx_drug_and_cost"), RX_DRUG_AND_COST)
    rejects.write.mode("overwrite").parquet(f"{output}/rejects")
    clean = rx_claims_with_classes(rows, Tables(spark, base_dir).rx_diagnosis)
    clean.hint("rebalance", "eg_nid").write.mode("overwrite").partitionBy("eg_nid").parquet(f"{output}/claims")
    return spark.read.schema(CLEAN_RX).parquet(f"{output}/claims").select(*RX_DRUG_AND_COST.fieldNames(), "drug_classes")


def delivered_files(spark, base_dir):
    """The table of delivered claim files under ``base_dir``."""
    return spark.read.schema(CLAIM_FILES).parquet(table_path(base_dir, "claim_files"))


def delivery_rejects(spark, base_dir, output: str | None = None):
    """Write the list of delivered claim files that cannot be loaded, with the reason and the columns at fault."""
    output = output or job_folder(spark, "delivery_rejects")
    rejected_files(delivered_files(spark, base_dir)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def delivery_reconciliation(spark, base_dir):
    """Per tenant, cost table and month with a delivery: rows and paid amounts loaded from files against the table's.

    Rejected files load nothing, so ``missing_rows`` shows what they keep from the table.
    """
    files, tables = delivered_files(spark, base_dir), Tables(spark, base_dir)
    rejected = delivery_rejects(spark, base_dir).select("file_path", F.lit(1).alias("rejected"))
    dated = {"medical_cost": "service_period_start_date", "rx_drug_and_cost": "fill_date"}
    key = ["eg_nid", "family", "month"]

    def totals(rows, keys, prefix):
        paid = F.coalesce(F.sum("total_paid_amount"), F.lit(0)).cast("decimal(28,4)")
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{prefix}_rows"), paid.alias(f"{prefix}_paid"))

    loaded, stored = None, None
    for family, day in dated.items():
        from_files = totals(loaded_rows(files, family, ["total_paid_amount"]), ["file_path"], "file")
        month = F.trunc(day, "month").alias("month")
        rows = getattr(tables, family).select("eg_nid", F.lit(family).alias("family"), month, "total_paid_amount")
        in_table = totals(rows, key, "table")
        loaded = from_files if loaded is None else loaded.unionByName(from_files)
        stored = in_table if stored is None else stored.unionByName(in_table)

    def total(name, kind):
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    months = (
        named_files(files.select("file_path"))
        .where(F.col("family").isin(*dated))
        .join(rejected, "file_path", "left")
        .join(loaded, "file_path", "left")
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count("rejected").alias("rejected_files"),
            total("file_rows", "long"),
            total("file_paid", "decimal(28,4)"),
        )
    )
    table_rows = F.coalesce("table_rows", F.lit(0))
    return months.join(stored, key, "left").select(
        *months.columns,
        table_rows.alias("table_rows"),
        F.coalesce("table_paid", F.lit(0)).cast("decimal(28,4)").alias("table_paid"),
        (table_rows - F.col("file_rows")).alias("missing_rows"),
    )


def delivery_refresh(spark, base_dir, table: str | None = None, k: int = 3):
    """Take in the delivered claim files month by month and return every employer's top cohorts after each month.

    ``table`` is the folder in which earlier calls keep their ledger, rows and lists; files
    that it knows are not opened again.
    """
    refresh = CohortRefresh(spark, table or job_folder(spark, "delivery_refresh"), k)
    refresh_by_month(delivered_files(spark, base_dir), refresh)
    return refresh.lists()
