"""Member profiles: one nested record per tenant, plan year and member.

A profile joins the member spine (every tenant, plan year and member with a
claim) to

* the member's adherence records dated inside the plan year,
* the member's care-gap records dated inside the plan year,
* latest-rolling-year metrics: cost tier, chronic prevalence tier, trigger
  count and utilisation counts.

Feed parts are aggregated per member-year before they meet the spine (the
adherence feed per ``(member, plan_year)``, care gaps per ``(eg_nid, member,
plan_year)``), and the latest-year metrics per ``(eg_nid, person_id)``; each
part is a grouped aggregate, so the metric joins of the same grain need no
extra shuffle.  With ``how="inner"`` a member lacking any latest-year metric (for
example, no trigger diagnosis) has no profile; ``how="left"`` keeps every
spine row and fills defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.dates import iso
from claimlens.operators import feeds as Fd
from claimlens.operators import members as M

UTILIZATION = T.StructType([T.StructField(name, T.LongType()) for name, _ in M.CARE_SETTINGS])
FIELD = T.StructType([T.StructField("field", T.StringType()), T.StructField("value", T.StringType())])
CAREGAP_RECORD = T.StructType(
    [
        T.StructField("rule_id", T.StringType()),
        T.StructField("provider_npi", T.StringType()),
        T.StructField("provider_speciality", T.StringType()),
        T.StructField("admission_met", T.StringType()),
        T.StructField("flag", T.StringType()),
        T.StructField("measure", T.StringType()),
        T.StructField("sub_measure", T.StringType()),
        T.StructField("individual_measures", T.StringType()),
        T.StructField("chronic_disease", T.ArrayType(T.StringType())),
        T.StructField("measure_url", T.StringType()),
        T.StructField("service_date", T.DateType()),
    ]
)
PROFILE = T.StructType(
    [
        T.StructField("group_number", T.StringType()),
        T.StructField("plan_year", T.StringType()),
        T.StructField("member_unique_id", T.LongType()),
        T.StructField(
            "adherence_ratio",
            T.StructType(
                [
                    T.StructField("max_claim_date", T.StringType()),
                    T.StructField("data", T.ArrayType(T.ArrayType(FIELD))),
                ]
            ),
        ),
        T.StructField(
            "caregap_details",
            T.StructType(
                [
                    T.StructField("max_claim_date", T.StringType()),
                    T.StructField("data", T.ArrayType(CAREGAP_RECORD)),
                ]
            ),
        ),
        T.StructField("cost_id", T.StringType()),
        T.StructField("prevalence_tier", T.StringType()),
        T.StructField("trigger_count", T.LongType()),
        T.StructField("utilization_counts", T.ArrayType(UTILIZATION)),
    ]
)

SPINE_KEY = ("eg_nid", "plan_year", "member_unique_id")


def adherence_part(feed: DataFrame, month: int = 3, day: int = 1) -> DataFrame:
    """Per (member, plan year): {max_claim_date, data}, data being the records of the rows in date order."""
    per_year = Fd.adherence_per_year(feed, month, day)
    data = F.flatten(F.transform(F.col("rows"), lambda r: Fd.payload_records(r["adherence_ratio"])))
    return per_year.select(
        "member_unique_id",
        "plan_year",
        F.struct(iso(F.col("last_date")).alias("max_claim_date"), data.alias("data")).alias("adherence_ratio"),
    )


def caregap_part(details: DataFrame, month: int = 3, day: int = 1) -> DataFrame:
    """Per (tenant, member, plan year): {max_claim_date, data}, data being the care-gap records by rule_id."""
    per_year = Fd.caregaps_per_year(details, month, day)
    return per_year.select(
        "eg_nid",
        "member_unique_id",
        "plan_year",
        F.struct(iso(F.col("last_date")).alias("max_claim_date"), F.col("records").alias("data")).alias(
            "caregap_details"
        ),
    )


def member_metrics(tables, how: str = "inner") -> DataFrame:
    """Latest-year metrics per (eg_nid, person_id): cost_id, prevalence_tier, trigger_count, utilization."""
    mc, rx = tables.medical_cost, tables.rx_drug_and_cost
    periods = M.latest_periods(mc, rx)
    lines = M.latest_lines(mc, periods)
    costs = M.stored(M.member_cost(mc, rx, periods))
    tiers = M.cost_tier(costs, M.cost_quantiles(costs)).select(*M.MEMBER, "cost_id")
    diagnoses = M.latest_period_diagnoses(lines, tables.medical_diagnosis)
    prevalence = M.chronic_disease_count(
        M.latest_members(lines), diagnoses, M.chronic_dictionary_long(tables.icd_dictionary)
    ).select(*M.MEMBER, "prevalence_tier")
    described = M.trigger_lookup_described(tables.trigger_lookup, tables.icd_dictionary)
    triggers = M.trigger_count(M.trigger_matches(diagnoses, described))
    util = M.utilization_counts(M.claim_settings(lines)).select(
        *M.MEMBER, F.struct(*[F.col(name) for name, _ in M.CARE_SETTINGS]).alias("utilization")
    )
    joined = tiers
    for part in (prevalence, triggers, util):
        joined = joined.join(part, list(M.MEMBER), "full" if how == "left" else "inner")
    return joined


def member_profiles(tables, how: str = "inner", month: int = 3, day: int = 1) -> DataFrame:
    """The nested member profile of every spine row (see the module docstring for ``how``).

    ``month`` and ``day`` start the plan year, for the spine and for both feeds.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    mc, rx = tables.medical_cost, tables.rx_drug_and_cost
    spine = M.member_spine(mc, rx, month, day)
    details = Fd.caregap_details(tables.caregap_feed, tables.caregap_rules)
    empty_adherence = F.struct(F.lit("").alias("max_claim_date"), F.array().cast("array<array<struct<field:string,value:string>>>").alias("data"))
    empty_caregaps = F.struct(
        F.lit("").alias("max_claim_date"), F.array().cast(T.ArrayType(CAREGAP_RECORD)).alias("data")
    )
    spine_parts = (
        spine.join(adherence_part(tables.adherence_feed, month, day), ["member_unique_id", "plan_year"], "left")
        .join(caregap_part(details, month, day), ["eg_nid", "member_unique_id", "plan_year"], "left")
        .select(
            *SPINE_KEY,
            F.coalesce("adherence_ratio", empty_adherence).alias("adherence_ratio"),
            F.coalesce("caregap_details", empty_caregaps).alias("caregap_details"),
        )
    )
    metrics = member_metrics(tables, how).withColumnRenamed("person_id", "member_unique_id")
    profiles = spine_parts.join(metrics, ["eg_nid", "member_unique_id"], how)
    if how == "left":
        cost_id = F.coalesce("cost_id", F.lit(""))
        tier = F.coalesce("prevalence_tier", F.lit(""))
        count = F.coalesce("trigger_count", F.lit(0).cast("long"))
    else:
        cost_id, tier, count = F.col("cost_id"), F.col("prevalence_tier"), F.col("trigger_count")
    util = F.when(F.col("utilization").isNull(), F.array().cast(T.ArrayType(UTILIZATION))).otherwise(
        F.array(F.col("utilization"))
    )
    return profiles.select(
        F.col("eg_nid").alias("group_number"),
        "plan_year",
        "member_unique_id",
        "adherence_ratio",
        "caregap_details",
        cost_id.alias("cost_id"),
        tier.alias("prevalence_tier"),
        count.alias("trigger_count"),
        util.alias("utilization_counts"),
    )


def flat_profiles(profiles: DataFrame) -> DataFrame:
    """The nested profile flattened to scalar columns, one row per tenant, plan year and member.

    Adherence becomes its latest date and record count, care gaps their
    latest date and comma-joined rule ids, and utilisation one count column
    per care setting (NULL when the member has no latest-year claim), so
    profiles can be compared, filtered and loaded row by row.
    """
    util = F.get(F.col("utilization_counts"), 0)
    return profiles.select(
        "group_number",
        "plan_year",
        "member_unique_id",
        F.col("adherence_ratio.max_claim_date").alias("adherence_max_claim_date"),
        F.size("adherence_ratio.data").cast("long").alias("adherence_records"),
        F.col("caregap_details.max_claim_date").alias("caregap_max_claim_date"),
        F.array_join(F.transform("caregap_details.data", lambda r: r["rule_id"]), ",").alias("caregap_rule_ids"),
        "cost_id",
        "prevalence_tier",
        "trigger_count",
        *[util[name].alias(name) for name, _ in M.CARE_SETTINGS],
    )


def write_profiles(profiles: DataFrame, path: str) -> None:
    """Write profiles as JSON Lines, one folder per tenant, keeping NULL fields.

    Dynamic partition overwrite replaces the output of exactly the tenants
    being written and leaves other tenants' folders alone.  Rows are rebalanced by
    tenant first, so a tenant gets few files and a large one is still written by many tasks.
    """
    (
        profiles.hint("rebalance", "group_number")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", False)
        .partitionBy("group_number")
        .json(path)
    )


def read_profiles(spark, path: str) -> DataFrame:
    return spark.read.schema(PROFILE).json(path).select(*PROFILE.fieldNames())
