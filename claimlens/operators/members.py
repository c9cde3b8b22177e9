"""Member metrics: periods, cost and tiers, chronic diseases, trigger diagnoses, utilisation.

The member job measures each member over the tenant's *latest rolling
year*: the 12 months ending at the tenant's newest claim date (the
*anchor*), counting medical lines by service start and pharmacy claims by
fill date.  Anchors and cost thresholds form one row per tenant.  Joining
such a table to claim rows by shuffling on ``eg_nid`` would send every row of
a tenant that holds a third of the claims to one task, so per-tenant tables
are materialised once (a checkpoint in the shared folder) and broadcast after
a bounded row count (:func:`tenant_table`).

All per-member metrics end in a ``groupBy(eg_nid, person_id)``, so they come
out hash-partitioned on the member key and join each other without another
shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.dates import iso, plan_year_label, rolling_period_index
from claimlens.functions.text import repair_disease_name
from claimlens.operators.joins import likely_among, lookup_side
from claimlens.operators.quantiles import approx_quantiles, exact_quantiles
from claimlens.session import shared_root

MEMBER = ("eg_nid", "person_id")
COST_PROBS = (0.6, 0.8, 0.95, 0.98, 0.99)
#: Diagnosis rows from which a bitmap of the wanted lines is worth its extra pass over them.
KEY_FILTER_ROWS = 20_000_000
#: Stands for an unknown service date.
PLACEHOLDER_DATE = dt.date(1900, 1, 1)
DIAGNOSIS_SLOTS = tuple(f"condition_{i}_source_value" for i in range(1, 5))

# Cost tiers, cheapest first: (label, threshold column it must stay below).
COST_TIERS = ((">60%", "q60"), ("21%-60%", "q80"), ("6%-20%", "q95"), ("2%-5%", "q99"))
COSTLIEST_TIER = "1%"

# Prevalence tiers by number of distinct chronic diseases: (label, minimum count).
PREVALENCE_TIERS = (("Tier 1", 6), ("Tier 2", 4), ("Tier 3", 2), ("Tier 4", 1))
NO_DISEASE_TIER = "Tier 5"

# Care settings: (output column, phrase looked for in the upper-cased admission flag).
CARE_SETTINGS = (
    ("outpatient_utilization", "OUT PATIENT"),
    ("inpatient_utilization", "IN PATIENT"),
    ("ambulatory_surgical_utilization", "AMBULATORY"),
    ("emergency_utilization", "EMERGENCY"),
    ("urgent_care_utilization", "URGENT CARE"),
)
# Claims counted as utilised: any of these settings, or outpatient with a surgical flag.
UTILISED_SETTINGS = ("EMERGENCY", "URGENT CARE", "IN PATIENT")
OUTPATIENT = "OUT PATIENT"
SURGICAL = "SURGICAL"

TRIGGER_PREFIX_LENGTHS = (3, 4, 5, 6)


# ------------------------------------------------------------------ dates


def claim_dates(medical_cost: DataFrame, rx_drug_and_cost: DataFrame) -> DataFrame:
    """(eg_nid, claim_date) of every medical service start and pharmacy fill date, NULLs included."""
    return medical_cost.select("eg_nid", F.col("service_period_start_date").alias("claim_date")).unionByName(
        rx_drug_and_cost.select("eg_nid", F.col("fill_date").alias("claim_date"))
    )


def claim_date_bounds(medical_cost: DataFrame, rx_drug_and_cost: DataFrame) -> DataFrame:
    """Per tenant, the earliest and latest claim date (NULL when it has none)."""
    return claim_dates(medical_cost, rx_drug_and_cost).groupBy("eg_nid").agg(
        F.min("claim_date").alias("min_claim_date"), F.max("claim_date").alias("max_claim_date")
    )


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the shared folder, for results that are used more than once."""
    shared_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


def tenant_table(per_tenant: DataFrame) -> DataFrame:
    """A one-row-per-tenant table, stored once and marked for broadcast after its size check."""
    return lookup_side(stored(per_tenant))


def latest_periods(medical_cost: DataFrame, rx_drug_and_cost: DataFrame, months: int = 12) -> DataFrame:
    """Per tenant: the latest rolling period (period_start, period_end], period_end being the anchor."""
    bounds = claim_date_bounds(medical_cost, rx_drug_and_cost).where(F.col("max_claim_date").isNotNull())
    return tenant_table(
        bounds.select(
            "eg_nid",
            F.add_months(F.col("max_claim_date"), -months).alias("period_start"),
            F.col("max_claim_date").alias("period_end"),
        )
    )


def in_latest_period(rows: DataFrame, date_column: str, periods: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose date lies in their tenant's latest rolling period.

    The span of all tenants' periods is known before the join, so as two
    literals it reaches the scan and older years are not read.
    """
    d = F.col(date_column)
    first, last = periods.agg(F.min("period_start"), F.max("period_end")).first()
    recent = rows.where((d > F.lit(first).cast("date")) & (d <= F.lit(last).cast("date")))
    return recent.join(periods, "eg_nid").where((d > F.col("period_start")) & (d <= F.col("period_end"))).drop(
        "period_start", "period_end"
    )


def rolling_periods(medical_cost: DataFrame, rx_drug_and_cost: DataFrame, months: int = 12) -> DataFrame:
    """Every distinct (tenant, claim date) with its N-month period counted back from the tenant's anchor."""
    dates = claim_dates(medical_cost, rx_drug_and_cost).where(F.col("claim_date").isNotNull()).distinct()
    anchors = dates.groupBy("eg_nid").agg(F.max("claim_date").alias("anchor"))
    k = rolling_period_index(F.col("claim_date"), F.col("anchor"), months)
    with_k = dates.join(anchors, "eg_nid").withColumn("period_index", k)
    start = F.add_months(F.col("anchor"), -(F.col("period_index") + 1) * months)
    end = F.add_months(F.col("anchor"), -F.col("period_index") * months)
    return with_k.select(
        "eg_nid",
        "claim_date",
        "period_index",
        start.alias("period_start"),
        end.alias("period_end"),
        F.concat(iso(start), F.lit("_"), iso(end)).alias("period"),
        (F.col("period_index") == 0).alias("is_latest"),
    )


def plan_year_assignment(
    medical_cost: DataFrame, rx_drug_and_cost: DataFrame, month: int = 3, day: int = 1
) -> DataFrame:
    """Each distinct medical line and pharmacy claim with the plan year that wholly contains it."""
    med = medical_cost.select(
        F.lit("medical").alias("source"),
        F.col("claim_line_id").alias("claim_key"),
        F.col("service_period_start_date").alias("start_date"),
        F.col("service_period_end_date").alias("end_date"),
    )
    rx = rx_drug_and_cost.select(
        F.lit("rx").alias("source"),
        F.col("claim_id").alias("claim_key"),
        F.col("fill_date").alias("start_date"),
        F.col("fill_date").alias("end_date"),
    )
    rows = med.distinct().unionByName(rx.distinct())
    return rows.withColumn("plan_year", plan_year_label(F.col("start_date"), F.col("end_date"), month, day))


def member_spine(medical_cost: DataFrame, rx_drug_and_cost: DataFrame, month: int = 3, day: int = 1) -> DataFrame:
    """Every distinct (eg_nid, plan_year, member) with a claim, over all plan years (NULL included)."""
    med = medical_cost.select(
        "eg_nid",
        plan_year_label(F.col("service_period_start_date"), F.col("service_period_end_date"), month, day).alias(
            "plan_year"
        ),
        F.col("person_id").alias("member_unique_id"),
    )
    rx = rx_drug_and_cost.select(
        "eg_nid",
        plan_year_label(F.col("fill_date"), F.col("fill_date"), month, day).alias("plan_year"),
        F.col("person_id").alias("member_unique_id"),
    )
    return med.unionByName(rx).distinct()


# ------------------------------------------------------------------- cost


def member_cost(medical_cost: DataFrame, rx_drug_and_cost: DataFrame, periods: DataFrame) -> DataFrame:
    """Per member, total paid amount over medical and pharmacy rows of the latest period."""
    med = medical_cost.select(*MEMBER, F.col("service_period_start_date").alias("d"), "total_paid_amount")
    rx = rx_drug_and_cost.select(*MEMBER, F.col("fill_date").alias("d"), "total_paid_amount")
    rows = in_latest_period(med.unionByName(rx), "d", periods)
    return rows.groupBy(*MEMBER).agg(
        F.coalesce(F.sum("total_paid_amount"), F.lit(0).cast("decimal(28,4)")).cast("decimal(28,4)").alias("cost")
    )


def cost_quantiles(costs: DataFrame, probs: Sequence[float] = COST_PROBS) -> DataFrame:
    """Per tenant, exact interpolated quantiles q60, q80, q95, q98, q99 of member cost."""
    return exact_quantiles(costs, ["eg_nid"], "cost", probs)


def cost_quantiles_approx(costs: DataFrame, probs: Sequence[float] = COST_PROBS, accuracy: int = 10000) -> DataFrame:
    """Per tenant, sketch-based quantiles whose rank error is at most 1/accuracy of the member count."""
    return approx_quantiles(costs, ["eg_nid"], "cost", probs, accuracy)


def cost_tier(costs: DataFrame, quantiles: DataFrame) -> DataFrame:
    """Label each member's cost by the tenant's thresholds; a cost equal to a threshold takes the costlier tier."""
    tier = None
    for label, threshold in COST_TIERS:
        cond = F.col("cost") < F.col(threshold)
        tier = F.when(cond, label) if tier is None else tier.when(cond, label)
    tier = tier.otherwise(COSTLIEST_TIER)
    return costs.join(tenant_table(quantiles), "eg_nid").select(*MEMBER, "cost", tier.alias("cost_id"))


# ------------------------------------------------------------- diagnoses


def chronic_dictionary_long(icd_dictionary: DataFrame) -> DataFrame:
    """One row per dictionary row and non-NULL chronic-disease slot, names repaired."""
    slots = F.array(
        *[
            F.struct(F.col(f"chronic_disease_{i}").alias("disease"), F.col(f"group_name{i}").alias("group_name"))
            for i in (1, 2, 3)
        ]
    )
    return (
        icd_dictionary.select("code", "desc", "level1_desc", "level2_desc", F.inline(slots))
        .where(F.col("disease").isNotNull())
        .select(
            "code",
            "desc",
            repair_disease_name(F.col("disease")).alias("disease"),
            "group_name",
            "level1_desc",
            "level2_desc",
        )
    )


def latest_lines(medical_cost: DataFrame, periods: DataFrame) -> DataFrame:
    """Medical cost rows of the latest period (all rows, repeats included)."""
    return in_latest_period(medical_cost, "service_period_start_date", periods)


def latest_members(lines: DataFrame) -> DataFrame:
    return lines.select(*MEMBER).distinct()


def latest_period_diagnoses(
    lines: DataFrame, medical_diagnosis: DataFrame, filter_rows: int = KEY_FILTER_ROWS
) -> DataFrame:
    """Distinct (eg_nid, person_id, icd_code) over the diagnosis slots of latest-period lines.

    Diagnoses are joined as delivered, one row for all slots of a line, and taken apart
    afterwards.  From ``filter_rows`` diagnosis rows on, most of those of older lines are
    left out before the join's shuffle.
    """
    member_lines = lines.select("claim_line_id", *MEMBER)
    codes = F.filter(F.array(*DIAGNOSIS_SLOTS), lambda code: code.isNotNull())
    diagnoses = medical_diagnosis.select("claim_line_id", codes.alias("codes")).where(F.size("codes") > 0)
    if medical_diagnosis.count() >= filter_rows:  # answered by the files' footers
        diagnoses = likely_among(diagnoses, member_lines.select("claim_line_id"), "claim_line_id")
    return diagnoses.join(member_lines, "claim_line_id").select(*MEMBER, F.explode("codes").alias("icd_code")).distinct()


def chronic_disease_count(members: DataFrame, diagnoses: DataFrame, dictionary_long: DataFrame) -> DataFrame:
    """Per latest-period member, distinct chronic diseases among their codes, and the prevalence tier."""
    diseases = (
        diagnoses.join(lookup_side(dictionary_long.select(F.col("code").alias("icd_code"), "disease")), "icd_code")
        .select(*MEMBER, "disease")
        .distinct()
        .groupBy(*MEMBER)
        .agg(F.count(F.lit(1)).alias("disease_count"))
    )
    counted = members.join(diseases, list(MEMBER), "left").withColumn(
        "disease_count", F.coalesce(F.col("disease_count"), F.lit(0)).cast("long")
    )
    return counted.withColumn("prevalence_tier", prevalence_tier(F.col("disease_count")))


def disease_onsets(medical_cost: DataFrame, medical_diagnosis: DataFrame, dictionary_long: DataFrame) -> DataFrame:
    """``eg_nid, person_id, disease, onset``: each member's first service with a diagnosis of each chronic disease.

    All years count.  A service without a date, or with the placeholder date, tells no onset.
    """
    codes = lookup_side(dictionary_long.select(F.col("code").alias("icd_code"), "disease").distinct())
    diseases = (
        medical_diagnosis.select("claim_line_id", F.explode(F.array_distinct(F.array(*DIAGNOSIS_SLOTS))).alias("icd_code"))
        .join(codes, "icd_code")
        .select("claim_line_id", "disease")
    )
    day = F.col("service_period_start_date")
    lines = medical_cost.where(day.isNotNull() & (day != F.lit(PLACEHOLDER_DATE))).select("claim_line_id", *MEMBER, day.alias("day"))
    return diseases.join(lines, "claim_line_id").groupBy(*MEMBER, "disease").agg(F.min("day").alias("onset"))


def chronic_onset(onsets: DataFrame, periods: DataFrame, costs: DataFrame, months: int = 12) -> DataFrame:
    """Per tenant and disease: members who have it, those new in the latest period and in the one before, and the cost of the new.

    ``costs`` is each member's whole cost of the latest period, whatever it was for.
    """
    onset, end = F.col("onset"), F.col("period_end")
    new = (onset > F.col("period_start")) & (onset <= end)
    before = (onset > F.add_months(end, -2 * months)) & (onset <= F.col("period_start"))
    dated = onsets.join(periods, "eg_nid").select(*MEMBER, "disease", new.alias("new"), before.alias("before"))
    return (
        dated.join(costs.select(*MEMBER, "cost"), list(MEMBER), "left")
        .groupBy("eg_nid", "disease")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count_if("new").alias("new_members"),
            F.count_if("before").alias("prior_new_members"),
            F.coalesce(F.sum(F.when(F.col("new"), F.col("cost"))), F.lit(0)).cast("decimal(28,4)").alias("new_member_cost"),
        )
    )


def prevalence_tier(count: Column) -> Column:
    tier = None
    for label, minimum in PREVALENCE_TIERS:
        tier = F.when(count >= minimum, label) if tier is None else tier.when(count >= minimum, label)
    return tier.otherwise(NO_DISEASE_TIER)


def trigger_lookup_described(trigger_lookup: DataFrame, icd_dictionary: DataFrame) -> DataFrame:
    """Every trigger prefix with the dictionary description of an identical code (NULL if none)."""
    descs = icd_dictionary.select(F.col("code").alias("codes"), "desc")
    return trigger_lookup.join(lookup_side(descs), "codes", "left").select("codes", "level1", "level2", "desc")


def _prefixes(code: Column) -> Column:
    return F.array_distinct(F.array(*[F.substring(code, 1, n) for n in TRIGGER_PREFIX_LENGTHS]))


def _usable_triggers(triggers: DataFrame) -> DataFrame:
    lengths = F.length(F.col("codes"))
    return triggers.where(lengths.between(min(TRIGGER_PREFIX_LENGTHS), max(TRIGGER_PREFIX_LENGTHS)))


def code_prefix_match(codes: DataFrame, trigger_lookup: DataFrame) -> DataFrame:
    """Each code with every trigger of 3 to 6 characters that equals the code's first characters."""
    exploded = codes.select("icd_code", F.explode(_prefixes(F.col("icd_code"))).alias("codes"))
    return exploded.join(lookup_side(_usable_triggers(trigger_lookup)), "codes").select(
        "icd_code", F.col("codes").alias("trigger_code"), "level1", "level2"
    )


def trigger_matches(diagnoses: DataFrame, described: DataFrame) -> DataFrame:
    """(eg_nid, person_id, icd_code, codes, level1, level2, desc) for every member code and matching trigger."""
    exploded = diagnoses.select(*MEMBER, "icd_code", F.explode(_prefixes(F.col("icd_code"))).alias("codes"))
    return exploded.join(lookup_side(_usable_triggers(described)), "codes")


def trigger_conditions(matches: DataFrame) -> DataFrame:
    """Per member, one row per distinct (code, level1, level2, desc) matched."""
    return (
        matches.select(*MEMBER, "icd_code", "level1", "level2", "desc")
        .distinct()
        .select(
            *MEMBER,
            F.col("icd_code").alias("trigger_code"),
            F.col("desc").alias("level_1_desc"),
            F.col("level2").alias("level_2_desc"),
        )
    )


def trigger_count(matches: DataFrame) -> DataFrame:
    """Per member with a match, distinct trigger descriptions; a NULL description counts once."""
    return matches.groupBy(*MEMBER).agg(
        (F.count_distinct("desc") + F.max(F.when(F.col("desc").isNull(), 1).otherwise(0))).cast("long").alias(
            "trigger_count"
        )
    )


# ------------------------------------------------------------ utilisation


def _contains(c: Column, phrase: str) -> Column:
    return F.coalesce(F.upper(c).contains(phrase), F.lit(False))


def claim_settings(lines: DataFrame) -> DataFrame:
    """One row per member and claim with 0/1 flags for each care setting and for 'utilised'."""
    flag = F.col("admission_flag")
    surgical = F.col("surgical_flag")
    utilised = _contains(flag, OUTPATIENT) & _contains(surgical, SURGICAL)
    for s in UTILISED_SETTINGS:
        utilised = utilised | _contains(flag, s)
    aggs = [F.max(_contains(flag, phrase).cast("int")).alias(name) for name, phrase in CARE_SETTINGS]
    aggs.append(F.max(utilised.cast("int")).alias("total_utilized"))
    return lines.groupBy(*MEMBER, "claim_id").agg(*aggs)


def utilization_counts(settings: DataFrame) -> DataFrame:
    """Per member, distinct latest-period claims in each care setting."""
    return settings.groupBy(*MEMBER).agg(*[F.sum(name).cast("long").alias(name) for name, _ in CARE_SETTINGS])


def total_utilized(settings: DataFrame) -> DataFrame:
    """Per member, distinct claims that are emergency, urgent care, inpatient or surgical outpatient."""
    return settings.groupBy(*MEMBER).agg(F.sum("total_utilized").cast("long").alias("total_utilized"))


# ------------------------------------------------------------------ misc


def member_claims_union(medical_cost: DataFrame, rx_drug_and_cost: DataFrame) -> DataFrame:
    """Medical lines and pharmacy claims stacked into one member claim table."""
    med = medical_cost.select(
        F.lit("medical").alias("claim_type"),
        F.col("eg_nid").alias("group_number"),
        F.col("person_id").alias("member_unique_id"),
        "claim_id",
        "claim_line_id",
        F.col("service_period_start_date").alias("service_from_date"),
        F.col("service_period_end_date").alias("service_to_date"),
        "total_paid_amount",
        "admission_flag",
        "surgical_flag",
    )
    rx = rx_drug_and_cost.select(
        F.lit("rx").alias("claim_type"),
        F.col("eg_nid").alias("group_number"),
        F.col("person_id").alias("member_unique_id"),
        "claim_id",
        F.lit(None).cast("string").alias("claim_line_id"),
        F.col("fill_date").alias("service_from_date"),
        F.col("fill_date").alias("service_to_date"),
        "total_paid_amount",
        F.lit(None).cast("string").alias("admission_flag"),
        F.lit(None).cast("string").alias("surgical_flag"),
    )
    return med.unionByName(rx)


def eligible_tenants(medical_cost: DataFrame, rx_drug_and_cost: DataFrame, excluded: Sequence[str] = ()) -> DataFrame:
    """Tenants with both medical and pharmacy claims, minus an exclusion list."""
    med = medical_cost.select("eg_nid").distinct()
    rx = rx_drug_and_cost.select("eg_nid").distinct()
    out = med.join(rx, "eg_nid", "left_semi")
    if excluded:
        out = out.where(~F.col("eg_nid").isin(*excluded))
    return out


def claim_manifest(medical_cost: DataFrame, rx_drug_and_cost: DataFrame) -> DataFrame:
    """Per tenant, the sorted distinct '<tenant>_<yyyy>_<mm>' delivery prefixes of its claims."""
    dates = claim_dates(medical_cost, rx_drug_and_cost).where(F.col("claim_date").isNotNull())
    prefixes = dates.select(
        F.concat_ws("_", F.col("eg_nid"), F.date_format("claim_date", "yyyy"), F.date_format("claim_date", "MM")).alias(
            "prefix"
        )
    ).distinct()
    keyed = prefixes.withColumn("emp_id", F.split(F.col("prefix"), "_", 2)[0])
    return keyed.groupBy("emp_id").agg(F.sort_array(F.collect_list("prefix")).alias("prefixes")).select(
        "emp_id",
        "prefixes",
        F.col("prefixes")[0].alias("first_period"),
        F.element_at("prefixes", -1).alias("last_period"),
    )
