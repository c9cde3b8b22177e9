"""Spend analyses over cohort claims: top spending, surge and emerging cohorts.

All analyses share one aggregate.  For every ``(eg_nid, dimension,
cohort_name)`` it carries, in one ``groupBy``, the exact decimal sum and the
row count of each date window the requested analyses need, for every
requested reference date, plus the cohort's earliest claim date.  Partial
aggregation runs before the shuffle, so a tenant holding a large share of the
claims costs no more than its number of cohorts.

An *analysis* is then a projection of that aggregate: a recent measure, a
baseline measure, the growth between them, a filter and a ranking.  Several
analyses are produced by one ``explode`` and ranked by one window.

Window bounds (R is the reference date, ``ms`` the first day of a month):

==================  ======================  =========  ==========================  ========  ====
analysis            recent                  divisor    baseline                    divisor   gate
==================  ======================  =========  ==========================  ========  ====
top_spending        [ms(R-730d), R]         sum        -                           -         no
surge               [R-90d, R]              3          [R-1095d, R]                36        yes
emerging            [R-365d, R]             12         [R-1095d, R)                36        yes
surge_monthly       [R-30d, R]              1          [ms(R-730d), R]             24        no
emerging_quarterly  [R-90d, R]              3          [ms(R-730d), R)             24        no
==================  ======================  =========  ==========================  ========  ====
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.dates import as_date, window_start
from claimlens.operators.joins import lookup_side
from claimlens.session import shared_root

KEYS = ("eg_nid", "dimension")
GATE_KEYS = (*KEYS, "reference_date")
GATE_DAYS = 730
INFINITY = float("inf")


@dataclass(frozen=True)
class DateWindow:
    """``[R - days (snapped to the month start if asked), R]``, or ``... R)`` when R is left out."""

    name: str
    days: int
    snap_to_month: bool = False
    includes_reference: bool = True

    def contains(self, claim_date: Column, reference: dt.date) -> Column:
        lo = F.lit(window_start(reference, self.days, self.snap_to_month))
        hi = F.lit(reference)
        upper = claim_date <= hi if self.includes_reference else claim_date < hi
        return (claim_date >= lo) & upper


WINDOWS = {
    w.name: w
    for w in (
        DateWindow("last_30d", 30),
        DateWindow("last_90d", 90),
        DateWindow("last_365d", 365),
        DateWindow("last_24m", 730, snap_to_month=True),
        DateWindow("last_24m_before_r", 730, snap_to_month=True, includes_reference=False),
        DateWindow("last_1095d", 1095),
        DateWindow("last_1095d_before_r", 1095, includes_reference=False),
    )
}


@dataclass(frozen=True)
class Preset:
    """One spend analysis: its windows, divisors, output names, gate and ranking."""

    name: str
    recent_window: str
    recent_divisor: int | None
    recent_column: str
    baseline_window: str | None = None
    baseline_divisor: int | None = None
    baseline_column: str | None = None
    gated: bool = False
    order: tuple[str, ...] = ("pct",)
    include_infinity: bool = False


PRESETS = {
    p.name: p
    for p in (
        Preset("top_spending", "last_24m", None, "spend", order=("recent",)),
        Preset(
            "surge", "last_90d", 3, "avg_3m_spend", "last_1095d", 36, "avg_3y_spend",
            gated=True, order=("recent", "pct"), include_infinity=True,
        ),
        Preset(
            "emerging", "last_365d", 12, "avg_1y_spend", "last_1095d_before_r", 36, "avg_3y_spend",
            gated=True, order=("recent", "pct"),
        ),
        Preset("surge_monthly", "last_30d", 1, "current_month_spend", "last_24m", 24, "avg_24m_spend"),
        Preset(
            "emerging_quarterly", "last_90d", 3, "last_3m_avg_spend", "last_24m_before_r", 24, "avg_24m_spend",
            order=("pct", "recent"),
        ),
    )
}


def _tag(d: dt.date) -> str:
    return d.strftime("%Y%m%d")


def window_sums(claims: DataFrame, reference_dates: Sequence, windows: Iterable[str]) -> DataFrame:
    """Per cohort and reference date: exact sum and row count in each window, and the first claim date.

    Output: eg_nid, dimension, cohort_name, reference_date, first_claim_date,
    and ``sum_<window>`` / ``rows_<window>`` for each window.
    """
    dates = [as_date(d) for d in reference_dates]
    names = sorted(set(windows))
    amount = F.col("claim_amount")
    claim_date = F.col("claim_date")
    aggs = [F.min(claim_date).alias("first_claim_date")]
    for d in dates:
        for w in names:
            inside = WINDOWS[w].contains(claim_date, d)
            aggs.append(F.sum(F.when(inside, amount)).alias(f"sum_{w}_{_tag(d)}"))
            aggs.append(F.count(F.when(inside, F.lit(1))).alias(f"rows_{w}_{_tag(d)}"))
    wide = claims.groupBy(*KEYS, "cohort_name").agg(*aggs)
    per_date = F.array(
        *[
            F.struct(
                F.lit(d).alias("reference_date"),
                *[F.col(f"sum_{w}_{_tag(d)}").alias(f"sum_{w}") for w in names],
                *[F.col(f"rows_{w}_{_tag(d)}").alias(f"rows_{w}") for w in names],
            )
            for d in dates
        ]
    )
    return wide.select(*KEYS, "cohort_name", "first_claim_date", F.inline(per_date))


def _in_any_window(claim_date: Column, reference_dates: Sequence, windows: Iterable[str]) -> Column:
    """Whether a date lies between the earliest window start and the latest reference date.

    Without a gate no other row counts, and Spark carries this range down to the scans.
    """
    dates = [as_date(d) for d in reference_dates]
    starts = [window_start(d, WINDOWS[w].days, WINDOWS[w].snap_to_month) for d in dates for w in windows]
    return claim_date.between(F.lit(min(starts)), F.lit(max(dates)))


def _window_total(w: str) -> Column:
    """The window's sum as a double: NULL without rows, 0 when all amounts are NULL."""
    return F.when(F.col(f"rows_{w}") > 0, F.coalesce(F.col(f"sum_{w}"), F.lit(0)).cast("double"))


def growth_pct(recent: Column, baseline: Column) -> Column:
    """((recent - baseline) / baseline) * 100; +Infinity when the baseline is 0 or NULL."""
    return F.when(baseline.isNull() | (baseline == 0), F.lit(INFINITY)).otherwise(
        (recent - baseline) / baseline * F.lit(100.0)
    )


def _analysis(preset: Preset, include_infinity: bool, label: str) -> tuple[Column, Column]:
    """(struct of the analysis' measures, condition that the row is kept)."""
    total = _window_total(preset.recent_window)
    if preset.baseline_window is None:
        recent = total
        baseline = F.lit(None).cast("double")
        pct = F.lit(None).cast("double")
        keep = recent.isNotNull()
    else:
        recent = total / F.lit(float(preset.recent_divisor))
        baseline = _window_total(preset.baseline_window) / F.lit(float(preset.baseline_divisor))
        pct = growth_pct(recent, baseline)
        keep = F.coalesce(recent > 0, F.lit(False))
        if not include_infinity:
            keep = keep & (pct != F.lit(INFINITY))
    if preset.gated:
        keep = keep & F.col("passes")
    sort_of = {"recent": recent, "pct": pct}
    sort1 = sort_of[preset.order[0]]
    sort2 = sort_of[preset.order[1]] if len(preset.order) > 1 else F.lit(None).cast("double")
    measures = F.struct(
        F.lit(label).alias("analysis"),
        recent.alias("value_recent"),
        baseline.alias("value_baseline"),
        pct.alias("pct_increase"),
        sort1.alias("sort1"),
        sort2.alias("sort2"),
        keep.alias("keep"),
    )
    return measures, keep


def _passes(earliest: Column, reference_date: Column) -> Column:
    """Whether the earliest claim date lies on or before R - 730 days (False without claim dates)."""
    return F.coalesce(earliest <= F.date_sub(reference_date, GATE_DAYS), F.lit(False))


def history_gate_of(sums: DataFrame) -> DataFrame:
    """Per tenant, dimension and reference date: earliest claim date and whether it is old enough."""
    gate = sums.groupBy(*KEYS, "reference_date").agg(F.min("first_claim_date").alias("earliest_claim_date"))
    return gate.withColumn("passes", _passes(F.col("earliest_claim_date"), F.col("reference_date")))


def ranked_analyses(
    claims: DataFrame,
    reference_dates: Sequence,
    analyses: Sequence[tuple[str, str, bool]],
    k: int,
) -> DataFrame:
    """Rank cohorts under several analyses at once.

    ``analyses`` holds ``(label, preset name, include_infinity)`` triples.
    Output, one row per kept cohort with rank <= k in its (eg_nid,
    dimension, reference_date, analysis): eg_nid, dimension, reference_date,
    analysis, rank, cohort_name, value_recent, value_baseline, pct_increase.
    """
    presets = [(label, PRESETS[name], inf) for label, name, inf in analyses]
    windows = set()
    for _, p, _ in presets:
        windows.add(p.recent_window)
        if p.baseline_window:
            windows.add(p.baseline_window)
    if any(p.gated for _, p, _ in presets):
        # The gate needs all history.  The sums, one row per cohort, are stored so
        # that the gate is a small grouped minimum over them; joined by broadcast,
        # it leaves the ranking free to cut each task's rows to k before its exchange.
        shared_root(claims.sparkSession)
        sums = window_sums(claims, reference_dates, windows).checkpoint(eager=True)
        gate = history_gate_of(sums).select(*[F.col(c).alias(f"gate_{c}") for c in GATE_KEYS], "passes")
        same = [F.col(c).eqNullSafe(F.col(f"gate_{c}")) for c in GATE_KEYS]
        sums = sums.join(lookup_side(gate), same)
    else:
        recent = claims.where(_in_any_window(F.col("claim_date"), reference_dates, windows))
        sums = window_sums(recent, reference_dates, windows).withColumn("passes", F.lit(True))
    structs = [_analysis(p, inf, label)[0] for label, p, inf in presets]
    rows = (
        sums.select(*KEYS, "reference_date", "cohort_name", F.explode(F.array(*structs)).alias("a"))
        .select(*KEYS, "reference_date", "cohort_name", "a.*")
        .where("keep")
    )
    order = Window.partitionBy(*KEYS, "reference_date", "analysis").orderBy(
        F.col("sort1").desc_nulls_last(), F.col("sort2").desc_nulls_last(), F.col("cohort_name").asc()
    )
    return (
        rows.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(
            *KEYS, "reference_date", "analysis", "rank", "cohort_name", "value_recent", "value_baseline", "pct_increase"
        )
    )


def ranked(claims: DataFrame, preset: str, reference_date, k: int = 3, include_infinity: bool | None = None) -> DataFrame:
    """One analysis at one reference date, with the preset's own column names."""
    p = PRESETS[preset]
    inf = p.include_infinity if include_infinity is None else include_infinity
    out = ranked_analyses(claims, [reference_date], [(preset, preset, inf)], k)
    cols = [*KEYS, F.col("rank").cast("int").alias("rank"), "cohort_name", F.col("value_recent").alias(p.recent_column)]
    if p.baseline_column:
        cols += [F.col("value_baseline").alias(p.baseline_column), "pct_increase"]
    return out.select(*cols)


def top_spending(claims: DataFrame, reference_date, k: int = 3) -> DataFrame:
    """Per tenant and dimension, the k cohorts with the highest spend in the 24 months to R."""
    return ranked(claims, "top_spending", reference_date, k)


def history_gate(claims: DataFrame, reference_date) -> DataFrame:
    """Per tenant and dimension: earliest claim date and whether it is on or before R - 730 days."""
    sums = window_sums(claims, [reference_date], [])
    return history_gate_of(sums).select(*KEYS, "earliest_claim_date", "passes")


def monthly_series(claims: DataFrame) -> DataFrame:
    """Per tenant, dimension, cohort and calendar month: exact spend and claim rows.

    The series behind every spend window, for charting how a cohort moved
    between report runs.  Rows without a claim date are left out.
    """
    return (
        claims.where(F.col("claim_date").isNotNull())
        .groupBy(*KEYS, "cohort_name", F.trunc("claim_date", "month").alias("month"))
        .agg(
            F.coalesce(F.sum("claim_amount"), F.lit(0).cast("decimal(28,4)")).cast("decimal(28,4)").alias("spend"),
            F.count(F.lit(1)).alias("claim_rows"),
        )
    )
