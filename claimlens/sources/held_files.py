"""Claim files held in a table, one row per delivered file with its bytes.

Each file is judged against the declared schema of the claim table that its name
gives.  A file that is no complete Parquet file is *unreadable*; one with a value that
cannot become its column's declared type is *unconvertible*.  Both are left out as a
whole and listed with the reason; all others load, however their types drift.  Missing,
extra, untyped and all-NULL columns are no fault, and neither are files without rows.

Text becomes a number only in plain decimal notation and a date only as an existing
YYYY-MM-DD; a timestamp becomes a date only at midnight; amounts are rounded to their
declared scale, whole numbers must be whole.  A file is one cell of the table, so tasks
read it batch by batch from memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, datetime, time
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from claimlens.schemas import TABLES
from claimlens.sources.deliveries import FAMILIES

_FAMILY = "(" + "|".join(FAMILIES) + ")"
_NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)", re.ASCII)
_DAY = re.compile(r"\d{4}-\d{2}-\d{2}", re.ASCII)

REJECTS = "file_path string, eg_nid string, family string, reason string, bad_columns array<string>"


def named_files(files: DataFrame) -> DataFrame:
    """Add ``eg_nid``, ``family`` and ``month`` (its first day), as the path gives them; other files are left out."""
    month = F.regexp_extract("file_path", rf"([0-9]{{4}}_[0-9]{{2}})_{_FAMILY}[^/]*$", 1)
    return files.withColumns(
        {
            "eg_nid": F.substring_index("file_path", "/", 1),
            "family": F.regexp_extract("file_path", rf"{_FAMILY}[^/]*$", 1),
            "month": F.try_to_timestamp(month, F.lit("yyyy_MM")).cast("date"),
        }
    ).where("family <> ''")


def _number(value: object, kind: pa.DataType) -> Decimal | int | None:
    plain = _NUMBER.fullmatch(value) if isinstance(value, str) else type(value) in (int, float, Decimal)
    number = Decimal(str(value)) if plain else Decimal("NaN")
    if not number.is_finite():
        return None
    if pa.types.is_decimal(kind):
        if abs(number) >= 10 ** (kind.precision - kind.scale):
            return None
        return number.quantize(Decimal(1).scaleb(-kind.scale), ROUND_HALF_UP)
    bound = 1 << (kind.bit_width - 1)
    return int(number) if -bound <= number < bound and number == int(number) else None


def _day(value: object) -> date | None:
    if isinstance(value, datetime):
        return value.date() if value.time() == time() else None
    if isinstance(value, str) and _DAY.fullmatch(value):
        try:
            return date.fromisoformat(value)
        except ValueError:
            return None
    return value if isinstance(value, date) else None


def _moment(value: object) -> datetime | None:
    try:
        return datetime.fromisoformat(str(value))
    except ValueError:
        return None


def conformed(column: pa.Array, kind: pa.DataType) -> pa.Array:
    """``column`` as ``kind``; values that cannot become one are null."""
    if column.type == kind:
        return column
    if pa.types.is_nested(column.type) or pa.types.is_null(column.type):
        return pa.nulls(len(column), kind)
    coded = column if pa.types.is_dictionary(column.type) else column.dictionary_encode()
    if pa.types.is_string(kind):
        convert = str
    elif pa.types.is_date(kind):
        convert = _day
    elif pa.types.is_timestamp(kind):
        convert = _moment
    else:

        def convert(value: object) -> Decimal | int | None:
            return _number(value, kind)

    return pa.array(map(convert, coded.dictionary.to_pylist()), kind).take(coded.indices)


def conformed_file(content: bytes | None, declared: pa.Schema) -> tuple[list[pa.RecordBatch], list[str] | None]:
    """A file's rows in the declared schema, and the sorted names of columns with a value that does not convert.

    The names are None for a file that is no complete Parquet file.  Missing columns are null.
    """
    found, out = set(), []
    try:
        file = pq.ParquetFile(pa.BufferReader(content or b""))
        for batch in file.iter_batches(columns=[name for name in file.schema_arrow.names if name in declared.names]):
            columns = []
            for field in declared:
                if field.name not in batch.schema.names:
                    columns.append(pa.nulls(batch.num_rows, field.type))
                    continue
                delivered = batch.column(field.name)
                columns.append(conformed(delivered, field.type))
                if columns[-1].null_count > delivered.null_count:
                    found.add(field.name)
            out.append(pa.RecordBatch.from_arrays(columns, schema=declared))
    except (pa.ArrowException, OSError):
        return [], None
    return out, sorted(found)


def _one_by_one(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows as Python values, so that only one file's content at a time is copied."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield tuple(column[k].as_py() for column in batch.columns)


def rejected_files(files: DataFrame) -> DataFrame:
    """``file_path, eg_nid, family, reason, bad_columns`` of the ``files (file_path, content)`` that cannot be loaded."""
    declared = {family: to_arrow_schema(TABLES[family]) for family in FAMILIES}

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in REJECTS.split(", ")]
        kinds = [pa.string()] * 4 + [pa.list_(pa.string())]
        for path, tenant, family, content in _one_by_one(batches):
            _, bad = conformed_file(content, declared[family])
            if bad != []:
                row = (path, tenant, family, "unreadable" if bad is None else "unconvertible", bad or [])
                yield pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row, kinds, strict=True)], names)

    return named_files(files).select("file_path", "eg_nid", "family", "content").mapInArrow(judge, REJECTS)


def loaded_rows(files: DataFrame, family: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``file_path`` and the family's declared columns, or some of them, for every row of its files that can be loaded.

    A file is decoded once, to judge it and to load it.  ``eg_nid`` comes from the path.
    """
    declared = to_arrow_schema(TABLES[family])
    names = [name for name in declared.names if columns is None or name in columns]

    def load(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, tenant, content in _one_by_one(batches):
            loaded, bad = conformed_file(content, declared)
            for rows in loaded if bad == [] else []:
                held = {name: rows.column(name) for name in names}
                if "eg_nid" in held:
                    held["eg_nid"] = pa.repeat(pa.scalar(tenant, pa.string()), rows.num_rows)
                paths = pa.repeat(pa.scalar(path, pa.string()), rows.num_rows)
                yield pa.RecordBatch.from_arrays([paths, *held.values()], ["file_path", *held])

    schema = T.StructType([T.StructField("file_path", T.StringType()), *(TABLES[family][name] for name in names)])
    of_family = named_files(files).where(F.col("family") == family).select("file_path", "eg_nid", "content")
    return of_family.mapInArrow(load, schema)
