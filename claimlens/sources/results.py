"""Result files: growth results as CSV with a header, and an appended text report."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of a stored growth result, in file order.
GROWTH_RESULT = T.StructType(
    [
        T.StructField("eg_nid", T.StringType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("cohort_name", T.StringType()),
        T.StructField("current_month_spend", T.DoubleType()),
        T.StructField("avg_24m_spend", T.DoubleType()),
        T.StructField("pct_increase", T.DoubleType()),
    ]
)


# Cohort names pass unchanged: quotes doubled, outer spaces kept, line breaks inside quotes.
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_growth_results(rows: DataFrame, path: str) -> None:
    """Write ranked monthly-surge rows as header CSV files, one folder per ``result`` value."""
    out = rows.select(
        "result",
        "eg_nid",
        "dimension",
        "rank",
        "cohort_name",
        rows["value_recent"].alias("current_month_spend"),
        rows["value_baseline"].alias("avg_24m_spend"),
        "pct_increase",
    )
    out.write.mode("overwrite").partitionBy("result").options(**CSV_FORMAT).csv(path)


def read_growth_results(spark: SparkSession, path: str) -> DataFrame:
    """Read a growth result with its declared schema; a missing result is an empty table."""
    try:
        return spark.read.schema(GROWTH_RESULT).options(**CSV_FORMAT).csv(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], GROWTH_RESULT)
        raise


def append_text(lines: DataFrame, path: str) -> None:
    """Append the single string column of ``lines`` to the text report at ``path``."""
    lines.write.mode("append").text(path)
