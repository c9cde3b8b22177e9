"""Join helpers: broadcast a lookup side only when its size is checked to be small.

Dictionaries (diagnosis codes, trigger prefixes, quality rules) are small
and fixed, so joining them by broadcast saves shuffling the large side.  A
dictionary is still data, though: before broadcasting, count at most
``max_rows + 1`` of its rows (a bounded read), and above the bound leave the
join to Spark, which then shuffles both sides or lets adaptive execution
decide from the measured size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast without question: a full ICD-10 code list is
# under 100,000 rows, and 250,000 short rows stay well below executor memory.
DICTIONARY_BROADCAST_ROWS = 250_000


def lookup_side(lookup: DataFrame, max_rows: int = DICTIONARY_BROADCAST_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged."""
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup


#: Bits of one row of a key bitmap, and the most bits a bitmap may have: 128 MB on every executor.
BITMAP_ROW_BITS = 32_768
MAX_BITMAP_BITS = 1 << 30


def likely_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``, and without a shuffle of ``rows``.

    For a large table joined to a small part of another: the keys set bits of a hashed bitmap,
    which is broadcast, and a row whose bit is not set cannot find a partner.  About one in
    eight others stays, so the join is still needed.  With too many keys for the largest
    bitmap all rows stay.
    """
    count = keys.count()
    bits = -(-max(8 * count, 1) // BITMAP_ROW_BITS) * BITMAP_ROW_BITS
    if bits > MAX_BITMAP_BITS:
        return rows

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(bits))

    bitmap = keys.select(place(key).alias("place")).groupBy(F.expr(f"place div {BITMAP_ROW_BITS}").alias("_bitmap_row"))
    bitmap = bitmap.agg(F.bitmap_construct_agg(F.col("place") % BITMAP_ROW_BITS).alias("_bits"))
    placed = rows.withColumn("_place", place(key)).withColumn("_bitmap_row", F.expr(f"_place div {BITMAP_ROW_BITS}"))
    byte = F.expr(f"CAST(conv(hex(substring(_bits, CAST((_place % {BITMAP_ROW_BITS}) div 8 + 1 AS int), 1)), 16, 10) AS int)")
    found = F.getbit(byte, (F.col("_place") % 8).cast("int")) == 1
    return placed.join(F.broadcast(bitmap), "_bitmap_row").where(found).select(rows.columns)


def interval_join(
    events: DataFrame, periods: DataFrame, keys: Sequence[str], day: str, first: str, last: str, bin_days: int = 64
) -> DataFrame:
    """Each event with every period of the same ``keys`` that holds its ``day``, first and last day included.

    Periods may overlap and be of any length.  They are entered in every bin of ``bin_days``
    days that they touch, and meet the events there by equality, so neither side is compared
    with all rows of the other.  NULL keys and dates match nothing.
    """

    def bin_of(column: str) -> Column:
        return F.floor(F.unix_date(column) / bin_days)

    binned = periods.where(F.col(first) <= F.col(last)).withColumn("_bin", F.explode(F.sequence(bin_of(first), bin_of(last))))
    return (
        events.withColumn("_bin", bin_of(day))
        .join(binned, [*keys, "_bin"])
        .where(F.col(day).between(F.col(first), F.col(last)))
        .drop("_bin")
    )
