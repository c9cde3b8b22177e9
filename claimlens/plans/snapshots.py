"""Dated snapshots of the insights report, with each cohort's rank trend.

The history is a Parquet table partitioned by tenant, analysis type and
reference date.  A run writes only its own date's partitions with dynamic
partition overwrite, so re-running a date replaces that snapshot and leaves
the others alone.  The previous snapshot of a tenant and analysis is the
newest stored date strictly earlier than the run's date; its lookup reads
partition values only.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.dates import as_date
from claimlens.plans.insights import ANALYSIS_PRESETS, report_rows
from claimlens.session import shared_root

PARTITIONS = ("eg_nid", "analysis_type", "reference_date")

HISTORY = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("cohort_name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("previous_reference_date", T.DateType()),
        T.StructField("cohort_trend", T.StringType()),
        T.StructField("eg_nid", T.StringType()),
        T.StructField("analysis_type", T.StringType()),
        T.StructField("reference_date", T.DateType()),
    ]
)

OUTPUT_COLUMNS = (
    "eg_nid", "analysis_type", "reference_date", "previous_reference_date", "rank", "cohort_name", "value", "cohort_trend",
)


def snapshot_date(value) -> dt.date:
    """The reference date of a run; anything but 10 characters (YYYY-MM-DD) is refused."""
    if len(str(value)) != 10:
        raise ValueError(f"reference date {value!r} is not written as YYYY-MM-DD")
    return as_date(value)


def validate_snapshot(rows: DataFrame, reference_date) -> DataFrame:
    """Check a report before it is stored.

    cohort_name must be a string and value a double (checked on the schema),
    the reference date must be given in 10 characters (YYYY-MM-DD), and a blank
    tenant fails the write.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    if not isinstance(types.get("cohort_name"), T.StringType):
        raise TypeError("cohort_name must be a string column")
    if not isinstance(types.get("value"), T.DoubleType):
        raise TypeError("value must be a double column")
    snapshot_date(reference_date)
    blank = F.col("eg_nid").isNull() | (F.trim(F.col("eg_nid")) == "")
    checked = rows.withColumn(
        "eg_nid", F.when(blank, F.raise_error(F.lit("snapshot rows need a non-blank tenant"))).otherwise(F.col("eg_nid"))
    )
    return checked


def warn_unknown_types(report: DataFrame) -> None:
    """Warn of each analysis type in ``report`` outside the known ones; its rows are stored all the same."""
    known = F.trim(F.lower("analysis_type")).isin(*ANALYSIS_PRESETS)
    for (t,) in report.where(~known).select("analysis_type").distinct().collect():
        warnings.warn(f"unknown analysis type {t!r}; storing it anyway", stacklevel=2)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(HISTORY).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], HISTORY)
        raise


def with_trends(current: DataFrame, history: DataFrame, reference_date) -> DataFrame:
    """Attach previous_reference_date and cohort_trend to one run's report rows."""
    r = F.lit(as_date(reference_date))
    keys = ["eg_nid", "analysis_type"]
    previous = (
        history.where(F.col("reference_date") < r)
        .groupBy(*keys)
        .agg(F.max("reference_date").alias("previous_reference_date"))
    )
    positions = (
        history.select(*keys, "reference_date", "cohort_name", "rank")
        .join(previous, keys)
        .where(F.col("reference_date") == F.col("previous_reference_date"))
        .groupBy(*keys, "cohort_name")
        .agg(F.max("rank").alias("previous_rank"))
    )
    joined = current.join(previous, keys, "left").join(positions, [*keys, "cohort_name"], "left")
    trend = (
        F.when(F.col("previous_reference_date").isNull(), "neutral")
        .when(F.col("previous_rank").isNull() | (F.col("rank") < F.col("previous_rank")), "increasing")
        .when(F.col("rank") > F.col("previous_rank"), "decreasing")
        .otherwise("neutral")
    )
    return joined.withColumn("cohort_trend", trend).withColumn("reference_date", r)


def store_snapshot(spark: SparkSession, report: DataFrame, reference_date, history_path: str) -> None:
    """Validate one run's report, attach trends and write its partitions of the history."""
    checked = validate_snapshot(report, reference_date)
    rows = with_trends(checked, read_history(spark, history_path), reference_date)
    # The history is read and rewritten by the same run: cut the lineage first.
    staged = rows.select(*[f.name for f in HISTORY.fields]).checkpoint(eager=True)
    warn_unknown_types(staged)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(history_path)
    )


def snapshot_history(spark: SparkSession, claims: DataFrame, run_dates: Sequence, history_path: str) -> DataFrame:
    """Run the insights report for each date in order and store it; return the stored history.

    All run dates are computed in one pass over the claims and staged once;
    the runs then store their snapshots in date order.
    """
    shared_root(spark)
    dates = [snapshot_date(d) for d in run_dates]
    reports = report_rows(claims, dates).checkpoint(eager=True)
    for d in dates:
        report = reports.where(F.col("reference_date") == F.lit(d)).drop("reference_date")
        store_snapshot(spark, report, d, history_path)
    return read_history(spark, history_path).select(*OUTPUT_COLUMNS)
