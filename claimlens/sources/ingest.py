"""Ingest of delivered claim files whose schemas drift, with quarantine of bad files.

Delivered Parquet files do not always agree: a column may be a double in one
file and a string in the next, all-NULL in a third, or missing; some files
are empty or not Parquet at all.  A single ``spark.read.parquet`` over such a
folder fails, and ``ignoreCorruptFiles`` silently drops valid files whose
types differ.  Instead:

1. List the files as a DataFrame (the binary-file source with its content
   column pruned, so no file body is read).
2. Read every footer on the executors (``mapInPandas`` with PyArrow) and
   record its schema or the error.
3. Read each group of files that share a schema with that schema, cast every
   declared column with ``try_cast`` and fill absent ones with typed NULLs,
   then union the groups by name.
4. A file whose footer fails, whose columns cannot be cast at all, or with a
   value that does not convert, is left out and listed in the rejects table;
   no row of a good file is lost.  Only files whose types drift are searched for such
   values: their converted rows are staged in the shared folder, so they too are read once.
   All others are joined with nothing.  Zero-length files hold no rows and are
   skipped by the listing itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.session import job_folder

REJECTS = T.StructType([T.StructField("path", T.StringType()), T.StructField("reason", T.StringType())])
_FOOTERS = "path string, schema string, error string"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, length) of every Parquet file under ``path`` (or ``path`` itself)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(path)
        .select("path", "length")
    )


def arrow_uri(path: str) -> str:
    """The URI under which PyArrow knows a file that Spark lists as ``path``."""
    scheme, colon, rest = path.partition(":")
    if not colon:
        scheme, rest = "file", path
    if scheme == "dbfs":
        scheme, rest = "file", "/dbfs/" + rest.lstrip("/")
    if scheme == "file":
        rest = "///" + rest.lstrip("/")
    if scheme in ("s3a", "s3n"):
        scheme = "s3"
    return f"{scheme}:{quote(rest)}"


def footers(spark: SparkSession, path: str) -> DataFrame:
    """(path, schema, error) of every file under ``path``, read on the executors."""
    return footers_of(list_files(spark, path))


def listed_path(path: Column) -> Column:
    """A file path as listings give it, with one form for local files."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def row_file() -> Column:
    """The file of a row, as listings name it: row metadata escapes spaces and other signs."""
    return listed_path(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))))


#: Bytes read from a file's end at first; footers of very wide tables take a second read.
FOOTER_BYTES = 1 << 16


def footer_bytes(handle: BinaryIO) -> bytes:
    """The end of an open file with all of its Parquet footer, if it has one."""
    size = handle.seek(0, 2)
    handle.seek(max(0, size - FOOTER_BYTES))
    tail = handle.read()
    # A footer ends with its length and four marks.
    wanted = int.from_bytes(tail[-8:-4], "little") + 8
    if len(tail) < wanted <= size and tail[-4:] == b"PAR1":
        handle.seek(size - wanted)
        tail = handle.read()
    return tail


def footers_of(files: DataFrame) -> DataFrame:
    """(path, schema, error) of the files named in the ``path`` column of ``files``.

    Only bytes that are no Parquet footer make an error.  They are read before they are
    judged: a file that cannot be read fails the job, so that a broken connection never
    makes a good file a reject.
    """

    def read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import json

        import pandas as pd
        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for batch in batches:
            out = []
            for file_path in batch["path"]:
                fs, inner = pafs.FileSystem.from_uri(arrow_uri(file_path))
                with fs.open_input_file(inner) as handle:
                    tail = footer_bytes(handle)
                try:
                    schema = pq.read_schema(pa.BufferReader(tail))
                    out.append((file_path, json.dumps([[f.name, str(f.type)] for f in schema]), None))
                except (pa.ArrowException, OSError) as err:
                    out.append((file_path, None, f"{type(err).__name__}: {err}"[:500]))
            yield pd.DataFrame(out, columns=["path", "schema", "error"])

    return files.select("path").mapInPandas(read_footers, _FOOTERS)


def _conform(group: DataFrame, declared: T.StructType) -> tuple[DataFrame, bool]:
    """Cast a schema group to the declared schema; say whether any of its values might fail to convert.

    Only columns of another type than declared are tested, row by row, in ``_failed``.
    """
    present = {f.name: f.dataType for f in group.schema.fields}
    cols, failed = [], None
    for f in declared.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif present[f.name] == f.dataType:
            cols.append(F.col(f.name))
        else:
            cast = F.col(f.name).try_cast(f.dataType)
            cols.append(cast.alias(f.name))
            failure = F.col(f.name).isNotNull() & cast.isNull()
            failed = failure if failed is None else failed | failure
    file = row_file().alias("_file")
    return group.select(*cols, (F.lit(False) if failed is None else failed).alias("_failed"), file), failed is not None


def ingest_files(
    spark: SparkSession,
    path: str | None,
    declared: T.StructType,
    files: DataFrame | None = None,
    keep_path: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """(rows in the declared schema, rejects) of all Parquet files under ``path``.

    ``files`` (a DataFrame with a ``path`` column) names the files to read
    instead of listing ``path``; with ``keep_path`` the rows keep the file
    they came from as ``_file``.  The driver handles only file metadata: the
    distinct footer schemas and the file list of each, as any Parquet read
    does.
    """
    found = (footers_of(files) if files is not None else footers(spark, path)).cache()
    rejects = found.where(F.col("error").isNotNull()).select(listed_path(F.col("path")).alias("path"), F.col("error").alias("reason"))
    groups = (
        found.where(F.col("error").isNull())
        .groupBy("schema")
        .agg(F.collect_list("path").alias("paths"))
        .collect()
    )
    clean, drifted, bad_groups = [], [], []
    for g in groups:
        try:
            part, may_fail = _conform(spark.read.parquet(*g["paths"]), declared)
            part.schema  # resolve now so an impossible cast is caught here
            (drifted if may_fail else clean).append(part)
        except AnalysisException as err:
            bad_groups.extend((p, f"cannot convert to the declared types: {err}"[:500]) for p in g["paths"])
    if bad_groups:
        rejects = rejects.unionByName(spark.createDataFrame(bad_groups, REJECTS))
    if drifted:
        # Staged, so that each drifted file is read once: for its rows and for the values that fail.
        staging = job_folder(spark, "drifted_rows")
        reduce(DataFrame.unionByName, drifted).write.parquet(staging)
        rows = spark.read.parquet(staging)
        bad_files = rows.where("_failed").select("_file").distinct()
        reason = F.lit("values that do not convert to the declared types").alias("reason")
        rejects = rejects.unionByName(bad_files.select(F.col("_file").alias("path"), reason))
        clean.append(rows.join(bad_files, "_file", "left_anti").select(*declared.fieldNames(), "_failed", "_file"))
    if clean:
        good = reduce(DataFrame.unionByName, clean).drop("_failed")
    else:
        good = spark.createDataFrame([], declared).withColumn("_file", F.lit(None).cast("string"))
    return (good if keep_path else good.drop("_file")), rejects
