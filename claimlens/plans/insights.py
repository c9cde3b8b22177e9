"""Cohort insights plans: leaderboard, the three-analysis report, the dimension sweep, the top mover.

Each plan is one aggregate over the cohort claims (see
:mod:`claimlens.operators.spend`) followed by window rankings; no plan loops
over tenants or dimensions on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.text import trim_unicode
from claimlens.operators.spend import PRESETS, ranked_analyses

# Report analysis types (compared case-insensitively) and the spend preset behind each.
ANALYSIS_PRESETS = {
    "top spending": "top_spending",
    "surge in spending": "surge",
    "emerging spending": "emerging",
}

# Shortlist sizes of the insights report, per analysis type and dimension.
REPORT_SHORTLISTS = {
    "top spending": {"icd_level_2": 5, "procedure": 6, "drug_class": 5, "speciality": 6},
    "surge in spending": {"icd_level_2": 10, "procedure": 11, "drug_class": 10, "speciality": 10},
    "emerging spending": {"icd_level_2": 10, "procedure": 10, "drug_class": 10, "speciality": 11},
}
REPORT_DIMENSIONS = ("icd_level_2", "procedure", "drug_class", "speciality")

# Cohort names that are placeholders rather than real cohorts.
PLACEHOLDER_NAMES = ("*", "None")

LEADERBOARD_K = 10
SWEEP_K = 10
SWEEP_TOP_SPENDING_DIMENSIONS = ("icd_level_1", "icd_level_2", "chronic", "trigger", "procedure", "facility", "drug_class")


def analysis_preset(analysis_type: str) -> str:
    """The preset behind a report analysis type; an unknown type is an error."""
    key = analysis_type.strip().lower()
    if key not in ANALYSIS_PRESETS:
        raise ValueError(f"unknown analysis type {analysis_type!r}; expected one of {sorted(ANALYSIS_PRESETS)}")
    return ANALYSIS_PRESETS[key]


def _value(analysis: Column) -> Column:
    return F.when(analysis == "top spending", F.col("value_recent")).otherwise(F.col("pct_increase"))


def top_n_clean(rows: DataFrame, group: Sequence[str], n: int) -> DataFrame:
    """Trim names, drop placeholders, keep the n largest ``value`` per group.

    NULL values rank last; ties go to cohort_name, then dimension, ascending.
    """
    cleaned = rows.withColumn("cohort_name", trim_unicode(F.col("cohort_name"))).where(
        ~F.col("cohort_name").isin(*PLACEHOLDER_NAMES)
    )
    order = Window.partitionBy(*group).orderBy(
        F.col("value").desc_nulls_last(), F.col("cohort_name").asc(), F.col("dimension").asc()
    )
    return cleaned.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def leaderboard(claims: DataFrame, reference_date, analysis_type: str, n: int = 3) -> DataFrame:
    """Per tenant, the n top cohorts of one analysis across all dimensions."""
    preset = analysis_preset(analysis_type)
    rows = ranked_analyses(claims, [reference_date], [(preset, preset, _default_infinity(preset))], LEADERBOARD_K)
    rows = rows.withColumn(
        "value", F.col("value_recent") if preset == "top_spending" else F.col("pct_increase")
    )
    return top_n_clean(rows, ["eg_nid"], n).select("eg_nid", "rank", "dimension", "cohort_name", "value")


def leaderboards(claims: DataFrame, reference_date, n: int = 3) -> DataFrame:
    """The leaderboard of every analysis type in one pass: per tenant and type, the n top cohorts.

    One aggregate and one ranking serve all three types, so a report that
    shows every type reads the claims once.
    """
    analyses = [(t, p, _default_infinity(p)) for t, p in ANALYSIS_PRESETS.items()]
    rows = ranked_analyses(claims, [reference_date], analyses, LEADERBOARD_K)
    rows = rows.withColumn("value", _value(F.col("analysis"))).withColumnRenamed("analysis", "analysis_type")
    return top_n_clean(rows, ["eg_nid", "analysis_type"], n).select(
        "eg_nid", "analysis_type", "rank", "dimension", "cohort_name", "value"
    )


def _default_infinity(preset: str) -> bool:
    return PRESETS[preset].include_infinity


def report_rows(claims: DataFrame, reference_dates: Sequence, n: int = 3) -> DataFrame:
    """The insights report for each reference date, computed in one pass over the claims.

    Output: eg_nid, reference_date, analysis_type, rank, dimension, cohort_name, value.
    """
    analyses = [(t, p, _default_infinity(p)) for t, p in ANALYSIS_PRESETS.items()]
    longest = max(max(s.values()) for s in REPORT_SHORTLISTS.values())
    rows = ranked_analyses(claims, reference_dates, analyses, longest)
    size = F.create_map(
        *[
            x
            for t, sizes in REPORT_SHORTLISTS.items()
            for d, k in sizes.items()
            for x in (F.lit(f"{t}|{d}"), F.lit(k))
        ]
    )
    shortlisted = rows.where(
        F.col("rank") <= F.element_at(size, F.concat_ws("|", F.col("analysis"), F.col("dimension")))
    ).select(
        "eg_nid",
        "reference_date",
        F.col("analysis").alias("analysis_type"),
        "dimension",
        "cohort_name",
        _value(F.col("analysis")).alias("value"),
    )
    return top_n_clean(shortlisted, ["eg_nid", "reference_date", "analysis_type"], n).select(
        "eg_nid", "reference_date", "analysis_type", "rank", "dimension", "cohort_name", "value"
    )


def insights_report(claims: DataFrame, reference_date, n: int = 3) -> DataFrame:
    """Per tenant, the n top cohorts of top spending, surge and emerging spending."""
    return report_rows(claims, [reference_date], n).drop("reference_date")


def dimension_sweep(claims: DataFrame, reference_date, k: int = SWEEP_K) -> DataFrame:
    """Top-k lists for every dimension under top spending and the monthly and quarterly growth presets."""
    analyses = [
        ("top_spending", "top_spending", False),
        ("surge_monthly", "surge_monthly", False),
        ("emerging_quarterly", "emerging_quarterly", False),
        ("surge_monthly_with_infinity", "surge_monthly", True),
        ("emerging_quarterly_with_infinity", "emerging_quarterly", True),
    ]
    rows = ranked_analyses(claims, [reference_date], analyses, k)
    keep = (F.col("analysis") != "top_spending") | F.col("dimension").isin(*SWEEP_TOP_SPENDING_DIMENSIONS)
    return rows.where(keep).select(
        "eg_nid", "analysis", "dimension", "rank", "cohort_name", "value_recent", "value_baseline", "pct_increase"
    )


def mover_line(name: Column, pct: Column) -> Column:
    """'<name>---<pct with two decimals, half away from zero>%'."""
    return F.format_string("%s---%.2f%%", name, F.round(pct, 2))


def top_mover(results: DataFrame) -> DataFrame:
    """The single row with the largest pct_increase across stacked growth results, with its report line."""
    best = results.orderBy(
        F.col("pct_increase").desc_nulls_last(), F.col("cohort_name"), F.col("eg_nid"), F.col("dimension")
    ).limit(1)
    return best.select(
        "eg_nid", "dimension", "cohort_name", "pct_increase", mover_line(F.col("cohort_name"), F.col("pct_increase")).alias("line")
    )

