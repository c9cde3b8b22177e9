"""Member feeds: medication adherence snapshots and quality-measure care gaps.

Adherence payloads arrive as printed Python lists of records, e.g.
``[{'drug_class': 'Statins', 'pdc': 0.150, 'adherent': False}]``.  They are
validated against the whole list grammar and split into fields with Java
regular expressions inside Spark, so no row leaves the JVM.  Numbers keep the
digits they were written with.

Both feeds attach to the member spine by plan year.  The plan year of a
feed date is computed with the same rule that labels the spine, so "dated
within the plan year" is an equi-join on ``(member, plan_year)``.  Each feed
is aggregated per member-year before that join, so the join sees one row
per member-year on each side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.dates import iso, period_label_bounds, plan_year_label
from claimlens.operators.joins import lookup_side

# Grammar of a printed list of records (Java regex).  Strings may be single-
# or double-quoted with backslash escapes; values are strings, numbers, or
# the bare words True, False and None.  Repetitions are possessive: Java matches
# those in a loop, so the length of a payload does not deepen the stack.
_STR = r"""(?:'[^'\\]*(?:\\.[^'\\]*)*+'|"[^"\\]*(?:\\.[^"\\]*)*+")"""
_NUM = r"(?:[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?)"
_VALUE = rf"(?:{_STR}|{_NUM}|True|False|None)"
_PAIR = rf"\s*{_STR}\s*:\s*{_VALUE}\s*"
RECORD = rf"\{{(?:{_PAIR}(?:,{_PAIR})*+,?)?\s*\}}"
PAYLOAD = rf"\A\s*\[\s*(?:{RECORD}\s*(?:,\s*{RECORD}\s*)*+,?\s*)?\]\s*\z"
FIELD = rf"\s*({_STR})\s*:\s*({_VALUE})\s*"

CAREGAP_KEY = ("eg_nid", "plan_year", "member_unique_id", "rule_id")
# Fields of one care-gap record in a member profile, in order.
CAREGAP_RECORD_FIELDS = (
    "rule_id",
    "provider_npi",
    "provider_speciality",
    "admission_met",
    "flag",
    "measure",
    "sub_measure",
    "individual_measures",
    "chronic_disease",
    "measure_url",
    "service_date",
)
REPLACEMENT_CHARACTER = "\ufffd"


def payload_parses(payload: Column) -> Column:
    """True when the whole payload is a printed list of records; NULL payloads are not."""
    return F.coalesce(payload.rlike(PAYLOAD), F.lit(False))


def _unquote(token: Column) -> Column:
    quoted = token.startswith("'") | token.startswith('"')
    return (
        F.when(quoted, F.substring(token, 2, F.length(token) - 2))
        .when(token == "True", F.lit("true"))
        .when(token == "False", F.lit("false"))
        .when(token == "None", F.lit(None).cast("string"))
        .otherwise(token)
    )


def payload_records(payload: Column) -> Column:
    """array<array<struct<field, value>>>: the records of a parsed payload, fields in order."""
    records = F.regexp_extract_all(payload, F.lit(RECORD), 0)
    return F.transform(
        records,
        lambda rec: F.transform(
            F.arrays_zip(
                F.regexp_extract_all(rec, F.lit(FIELD), 1).alias("k"),
                F.regexp_extract_all(rec, F.lit(FIELD), 2).alias("v"),
            ),
            lambda kv: F.struct(_unquote(kv["k"]).alias("field"), _unquote(kv["v"]).alias("value")),
        ),
    )


def adherence_fields(feed: DataFrame) -> DataFrame:
    """One row per feed row, record position and field of every parsable payload."""
    parsed = feed.where(payload_parses(F.col("adherence_ratio"))).select(
        "person_id", "service_date", F.posexplode(payload_records(F.col("adherence_ratio"))).alias("record_index", "rec")
    )
    return parsed.select(
        "person_id", "service_date", F.col("record_index").cast("int"), F.inline("rec")
    )


def adherence_rejects(feed: DataFrame) -> DataFrame:
    """Feed rows whose non-NULL payload is not a printed list of records."""
    return feed.where(F.col("adherence_ratio").isNotNull() & ~payload_parses(F.col("adherence_ratio")))


def _spine_years(spine: DataFrame) -> DataFrame:
    return spine.where(F.col("plan_year").isNotNull()).select("eg_nid", "plan_year", "member_unique_id")


def adherence_per_year(feed: DataFrame, month: int = 3, day: int = 1) -> DataFrame:
    """Parsable feed rows aggregated per (member, plan year of their date).

    Output: member_unique_id, plan_year, last_date, feed_rows, records, and
    ``rows``, the (service_date, payload) pairs in date order.  A member's
    rows of one year form a bounded group.
    """
    rows = feed.where(payload_parses(F.col("adherence_ratio"))).select(
        F.col("person_id").alias("member_unique_id"),
        plan_year_label(F.col("service_date"), F.col("service_date"), month, day).alias("plan_year"),
        "service_date",
        "adherence_ratio",
    )
    return rows.where(F.col("plan_year").isNotNull()).groupBy("member_unique_id", "plan_year").agg(
        F.max("service_date").alias("last_date"),
        F.count(F.lit(1)).alias("feed_rows"),
        F.sum(F.size(F.regexp_extract_all(F.col("adherence_ratio"), F.lit(RECORD), 0))).cast("long").alias("records"),
        F.array_sort(F.collect_list(F.struct("service_date", "adherence_ratio"))).alias("rows"),
    )


def adherence_by_plan_year(spine: DataFrame, feed: DataFrame, month: int = 3, day: int = 1) -> DataFrame:
    """Per spine row: latest matching date ('' if none), matching feed rows, and their record count.

    The feed has no tenant, so a feed row matches every spine row of its
    member whose plan year holds its date.  The plan year of the date is
    computed with the spine's own rule, so the match is an equi-join.
    """
    per_year = adherence_per_year(feed, month, day)
    return _spine_years(spine).join(per_year, ["member_unique_id", "plan_year"], "left").select(
        "eg_nid",
        "plan_year",
        "member_unique_id",
        F.coalesce(iso(F.col("last_date")), F.lit("")).alias("max_claim_date"),
        F.coalesce("feed_rows", F.lit(0)).cast("long").alias("feed_rows"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
    )


def caregap_details(caregap_feed: DataFrame, caregap_rules: DataFrame) -> DataFrame:
    """One repaired care-gap record per tenant, plan year, member and known rule.

    The record kept is the smallest by (flag, pcp_met, provider_met,
    admission_met), NULLs first, after the flag 'Met' becomes 'met'.
    """
    flag = F.when(F.col("flag") == "Met", F.lit("met")).otherwise(F.col("flag"))
    gaps = caregap_feed.distinct().withColumn("flag", flag)
    best = gaps.groupBy(*CAREGAP_KEY).agg(
        F.min(F.struct("flag", "pcp_met", "provider_met", "admission_met")).alias("r")
    )
    rules = caregap_rules.select(
        "rule_id",
        "measure",
        F.replace(F.col("sub_measure"), F.lit(REPLACEMENT_CHARACTER), F.lit("")).alias("sub_measure"),
        "individual_measures",
        F.when(F.col("chronic_disease").isNull(), F.array().cast("array<string>"))
        .otherwise(F.array(F.col("chronic_disease")))
        .alias("chronic_disease"),
        F.col("url").alias("measure_url"),
    )
    return best.join(lookup_side(rules), "rule_id").select(
        "eg_nid",
        "plan_year",
        "member_unique_id",
        "rule_id",
        F.col("r.pcp_met").alias("provider_npi"),
        F.col("r.provider_met").alias("provider_speciality"),
        F.col("r.admission_met").alias("admission_met"),
        F.col("r.flag").alias("flag"),
        "measure",
        "sub_measure",
        "individual_measures",
        "chronic_disease",
        "measure_url",
        period_label_bounds(F.col("plan_year"))[1].alias("service_date"),
    )


def caregaps_per_year(details: DataFrame, month: int = 3, day: int = 1) -> DataFrame:
    """Care-gap records aggregated per (tenant, member, plan year holding their service date).

    Output: eg_nid, member_unique_id, plan_year, last_date, rule_ids (sorted)
    and ``records`` (sorted by rule_id).  A member-year holds one record per
    rule, a bounded group.
    """
    record = F.struct(*[F.col(c) for c in CAREGAP_RECORD_FIELDS])
    keyed = details.withColumn(
        "spine_year", plan_year_label(F.col("service_date"), F.col("service_date"), month, day)
    ).where(F.col("spine_year").isNotNull())
    return keyed.groupBy("eg_nid", "member_unique_id", F.col("spine_year").alias("plan_year")).agg(
        F.max("service_date").alias("last_date"),
        F.sort_array(F.collect_list("rule_id")).alias("rule_ids"),
        F.array_sort(F.collect_list(record)).alias("records"),
    )


def caregaps_by_plan_year(spine: DataFrame, details: DataFrame, month: int = 3, day: int = 1) -> DataFrame:
    """Per spine row: sorted matching rule ids ([] if none) and the latest matching date ('' if none)."""
    per_year = caregaps_per_year(details, month, day)
    return _spine_years(spine).join(per_year, ["eg_nid", "member_unique_id", "plan_year"], "left").select(
        "eg_nid",
        "plan_year",
        "member_unique_id",
        F.coalesce("rule_ids", F.array().cast("array<string>")).alias("rule_ids"),
        F.coalesce(iso(F.col("last_date")), F.lit("")).alias("max_claim_date"),
    )
