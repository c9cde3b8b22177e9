"""Reading documents and handing whole texts to vectorised Python functions.

Operators never touch a caller's other columns: they work on ``(doc_id, text)``
alone, or carry the whole row in one struct, so extra columns cannot clash with
names used inside.  A null text counts as an empty one throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.session import job_folder

#: Rows turned into Python objects at a time; keeps a worker small when texts are long.
SLICE_ROWS = 128


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table under ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def whole_text(text: str = "text") -> Column:
    """The text, null as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """``(doc_id long, text binary)``: UTF-8 bytes reach Python without decoding."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().cast("binary").alias("text"))


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[tuple[list, ...]]:
    """Column lists of at most ``rows`` rows each."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield tuple(column.to_pylist() for column in batch.slice(start, rows).columns)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, never a recomputation.
    """
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remembered(spark: SparkSession, path: str, name: str, value: int | None, default: int) -> int:
    """An index's setting, stored under ``path`` when the index is new.

    A reopened index keeps the value it was made with; asking for another is an error.
    """
    schema = "name string, value long"
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    held = spark.read.schema(schema).parquet(path).where(F.col("name") == name).first()
    if held is None:
        chosen = default if value is None else value
        spark.createDataFrame([(name, chosen)], schema).write.mode("append").parquet(path)
        return chosen
    if value not in (None, held.value):
        raise ValueError(f"the index was made with {name} = {held.value}, not {value}")
    return held.value
