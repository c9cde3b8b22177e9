"""Exact and approximate per-group quantiles that never gather a group into one task.

``exact_quantiles`` gives the linearly interpolated quantile of each group
(the h = (n - 1) p rule).  It works on counts, not on sorted lists:

1. Count each distinct ``(group, value)``; a hot group spreads over many
   tasks because its values differ.
2. Put values into *buckets*: a monotone function of the value (64 buckets
   per power of two), so each bucket holds a contiguous value range and a
   bounded number of distinct values.
3. Per group, sum the counts of each bucket and take running offsets over
   the buckets.  This window sees one row per bucket, never one per value.
4. The 2 x len(probs) target positions of each group pick their buckets;
   only those buckets are ranked value by value, by a window per
   ``(group, bucket)``.

``approx_quantiles`` wraps ``percentile_approx``, a mergeable sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_OCTAVE = 64
_OFFSET = 4096


def value_bucket(v: Column) -> Column:
    """A bucket number that never decreases as the value grows."""
    d = v.cast("double")
    level = F.floor(F.log2(F.abs(d)) * BUCKETS_PER_OCTAVE)
    return (
        F.when(d > 0, level + _OFFSET).when(d < 0, -(level + _OFFSET)).otherwise(F.lit(0)).cast("long")
    )


def _names(probs: Sequence[float], prefix: str) -> list[str]:
    return [f"{prefix}{round(p * 100):d}" for p in probs]


def exact_quantiles(
    values: DataFrame, group: Sequence[str], value: str, probs: Sequence[float], prefix: str = "q"
) -> DataFrame:
    """One row per group with a double column ``<prefix><100p>`` for each p."""
    group = list(group)
    counted = values.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("c"))
    counted = counted.withColumn("bucket", value_bucket(F.col(value)))
    buckets = counted.groupBy(*group, "bucket").agg(F.sum("c").alias("bucket_rows"))
    running = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group)
    buckets = (
        buckets.withColumn("bucket_end", F.sum("bucket_rows").over(running))
        .withColumn("n", F.sum("bucket_rows").over(whole))
        .withColumn("bucket_start", F.col("bucket_end") - F.col("bucket_rows"))
    )
    prob_rows = F.array(*[F.struct(F.lit(i).alias("pi"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
    targets = (
        buckets.select(*group, "n").distinct()
        .select(*group, "n", F.inline(prob_rows))
        .withColumn("h", (F.col("n") - 1).cast("double") * F.col("p"))
        .withColumn("j0", F.floor("h").cast("long"))
        .withColumn("j1", F.ceil("h").cast("long"))
        .select(*group, "pi", "h", "j0", F.explode(F.array(F.col("j0"), F.col("j1"))).alias("j"))
        .distinct()
    )
    located = targets.join(buckets, group).where(
        (F.col("bucket_start") <= F.col("j")) & (F.col("j") < F.col("bucket_end"))
    ).select(*group, "pi", "h", "j0", "j", "bucket", "bucket_start")
    wanted = located.select(*group, "bucket").distinct()
    in_bucket = Window.partitionBy(*group, "bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        counted.join(wanted, [*group, "bucket"], "left_semi")
        .withColumn("upto", F.sum("c").over(in_bucket))
        .withColumn("before", F.col("upto") - F.col("c"))
    )
    picked = located.join(ranked, [*group, "bucket"]).where(
        (F.col("bucket_start") + F.col("before") <= F.col("j")) & (F.col("j") < F.col("bucket_start") + F.col("upto"))
    ).select(*group, "pi", "h", "j0", "j", F.col(value).cast("double").alias("x"))
    per_prob = picked.groupBy(*group, "pi").agg(
        F.first("h").alias("h"),
        F.max(F.when(F.col("j") == F.col("j0"), F.col("x"))).alias("x0"),
        F.max(F.when(F.col("j") != F.col("j0"), F.col("x"))).alias("x1"),
    )
    q = F.col("x0") + (F.col("h") - F.floor("h")) * (F.coalesce(F.col("x1"), F.col("x0")) - F.col("x0"))
    names = _names(probs, prefix)
    return per_prob.groupBy(*group).agg(
        *[F.max(F.when(F.col("pi") == i, q)).alias(name) for i, name in enumerate(names)]
    )


def approx_quantiles(
    values: DataFrame,
    group: Sequence[str],
    value: str,
    probs: Sequence[float],
    accuracy: int = 10000,
    prefix: str = "q",
) -> DataFrame:
    """Per group, member values whose rank is within 1/accuracy of each quantile position."""
    arr = F.percentile_approx(F.col(value).cast("double"), [float(p) for p in probs], accuracy)
    names = _names(probs, prefix)
    return values.groupBy(*group).agg(arr.alias("qs")).select(
        *group, *[F.col("qs")[i].alias(name) for i, name in enumerate(names)]
    )
