"""Claim completion: what recent service months will have cost once all their claims are in.

Claims arrive months after the service.  How a month's spend grew from one month of lag to
the next, summed over all months old enough to show it, gives a development factor for that
step; the factors of the steps still to come, multiplied, estimate how much is missing.

A tenant has at most ``months`` months and as many steps, so once amounts are summed by
tenant, month and lag nothing that follows grows with the number of claims.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.text import status_kept

KEYS = ("eg_nid", "service_month")


def utc_date(moment: Column) -> Column:
    """The calendar day in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int"))


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def claims_by_lag(medical_cost: DataFrame, reference_date: dt.date, months: int) -> DataFrame:
    """``eg_nid, service_month, age, lag, amount``: spend by the months between service and arrival.

    Claims count once however often they were delivered at the same time.  ``age`` is the
    number of months from the service month to the reference date's.
    """
    start, arrived = F.col("service_period_start_date"), utc_date(F.col("ingested_at"))
    last = reference_date.year * 12 + reference_date.month
    rows = medical_cost.where(
        status_kept(F.col("claim_status"))
        & start.between(F.add_months(F.trunc(F.lit(reference_date), "month"), 1 - months), F.lit(reference_date))
        & (arrived <= F.lit(reference_date))
    ).select("claim_line_id", "eg_nid", "claim_status", "benifit_amount", "service_period_start_date", "ingested_at")
    lag = F.greatest(month_number(arrived) - month_number(start), F.lit(0))
    return (
        rows.distinct()
        .groupBy(
            "eg_nid",
            F.trunc(start, "month").alias("service_month"),
            (last - month_number(start)).alias("age"),
            lag.alias("lag"),
        )
        .agg(F.coalesce(F.sum("benifit_amount"), F.lit(0)).cast("decimal(28,4)").alias("amount"))
    )


def development(by_lag: DataFrame) -> DataFrame:
    """``eg_nid, step, factor``: how spend grows from ``step`` to ``step + 1`` months of lag.

    Only months old enough to have seen both count.  A step without positive spend on both sides keeps spend as it is.
    """
    so_far = (
        by_lag.select(*KEYS, "age", "amount", F.explode(F.sequence("lag", "age")).alias("lag"))
        .groupBy(*KEYS, "age", "lag")
        .agg(F.sum("amount").alias("spend"))
    )
    nothing = F.lit(0).cast("decimal(28,4)")
    # Spend at a lag is where its own step starts from and what the step before led to.
    ends = F.array(
        F.struct(F.col("lag").alias("step"), F.col("spend").alias("before"), nothing.alias("after")),
        F.struct((F.col("lag") - 1).alias("step"), nothing.alias("before"), F.col("spend").alias("after")),
    )
    before, after = F.sum("before"), F.sum("after")
    return (
        so_far.select("eg_nid", "age", F.inline(ends))
        .where((F.col("step") >= 0) & (F.col("step") < F.col("age")))
        .groupBy("eg_nid", "step")
        .agg(F.when((before > 0) & (after > 0), after.cast("double") / before.cast("double")).otherwise(1.0).alias("factor"))
    )


def claim_completion(medical_cost: DataFrame, reference_date: dt.date, months: int = 36) -> DataFrame:
    """``eg_nid, service_month, spend_to_date, completion_factor, estimated_spend`` of the months up to the reference date."""
    by_lag = claims_by_lag(medical_cost, reference_date, months)
    to_date = by_lag.groupBy(*KEYS, "age").agg(F.sum("amount").cast("decimal(28,4)").alias("spend_to_date"))
    steps = development(by_lag).groupBy("eg_nid").agg(F.collect_list(F.struct("step", "factor")).alias("steps"))
    to_come = F.filter("steps", lambda s: s["step"] >= F.col("age"))
    factor = F.aggregate(F.array_sort(to_come), F.lit(1.0), lambda product, s: product * s["factor"])
    return to_date.join(steps, "eg_nid", "left").select(
        *KEYS,
        "spend_to_date",
        F.coalesce(factor, F.lit(1.0)).alias("completion_factor"),
        (F.col("spend_to_date").cast("double") * F.coalesce(factor, F.lit(1.0))).alias("estimated_spend"),
    )
