"""Declared-schema scans of the claim tables.

A table called ``name`` lives at ``<base_dir>/<name>.parquet`` (a file or a
folder of part files).  The declared schema is applied at the read, so the
scan never infers types and Catalyst can prune columns and push filters into
the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one claim, feed or dictionary table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents as ``(doc_id string, text string)``."""
    df = spark.read.parquet(table_path(base_dir, "documents"))
    return df.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).medical_cost``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        if name == "documents":
            return read_documents(self.spark, self.base_dir)
        raise AttributeError(name)
