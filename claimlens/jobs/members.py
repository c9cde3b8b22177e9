"""Member-job building blocks as runnable jobs over a folder of claim tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimlens.operators import drivers, episodes
from claimlens.operators import members as M
from claimlens.plans.current_lines import newest_values
from claimlens.sources.tables import Tables


class _Latest:
    """The latest-period inputs shared by several member metrics."""

    def __init__(self, spark, base_dir):
        self.t = Tables(spark, base_dir)
        self.periods = M.latest_periods(self.t.medical_cost, self.t.rx_drug_and_cost)
        self.lines = M.latest_lines(self.t.medical_cost, self.periods)

    def costs(self):
        return M.member_cost(self.t.medical_cost, self.t.rx_drug_and_cost, self.periods)

    def diagnoses(self):
        return M.latest_period_diagnoses(self.lines, self.t.medical_diagnosis)

    def matches(self):
        described = M.trigger_lookup_described(self.t.trigger_lookup, self.t.icd_dictionary)
        return M.trigger_matches(self.diagnoses(), described)

    def settings(self):
        return M.claim_settings(self.lines)


def claim_manifest(spark, base_dir):
    """Per tenant, the sorted delivery prefixes tenant_year_month of its claims."""
    t = Tables(spark, base_dir)
    return M.claim_manifest(t.medical_cost, t.rx_drug_and_cost)


def claim_date_bounds(spark, base_dir):
    """Earliest and latest claim date per tenant."""
    t = Tables(spark, base_dir)
    return M.claim_date_bounds(t.medical_cost, t.rx_drug_and_cost)


def plan_year_assignment(spark, base_dir, month: int = 3, day: int = 1):
    """Each medical line and pharmacy claim with the contract plan year that wholly contains it."""
    t = Tables(spark, base_dir)
    return M.plan_year_assignment(t.medical_cost, t.rx_drug_and_cost, month, day)


def rolling_period_assignment(spark, base_dir, months: int = 12):
    """Every claim date bucketed into N-month periods counted back from the tenant's newest claim."""
    t = Tables(spark, base_dir)
    return M.rolling_periods(t.medical_cost, t.rx_drug_and_cost, months)


def member_spine(spark, base_dir, month: int = 3, day: int = 1):
    """Every tenant, plan year and member with a medical or pharmacy claim."""
    t = Tables(spark, base_dir)
    return M.member_spine(t.medical_cost, t.rx_drug_and_cost, month, day)


def member_cost(spark, base_dir):
    """Total paid amount per member in the tenant's latest rolling year."""
    return _Latest(spark, base_dir).costs()


def cost_quantiles(spark, base_dir):
    """Per tenant, exact 60/80/95/98/99th percentiles of latest-year member cost."""
    return M.cost_quantiles(_Latest(spark, base_dir).costs())


def cost_quantiles_approx(spark, base_dir, accuracy: int = 10000):
    """Per tenant, sketch-based member-cost percentiles for very large tenants."""
    return M.cost_quantiles_approx(_Latest(spark, base_dir).costs(), accuracy=accuracy)


def cost_tier(spark, base_dir):
    """Each member's latest-year cost labelled by the tenant's percentile thresholds."""
    costs = M.stored(_Latest(spark, base_dir).costs())
    return M.cost_tier(costs, M.cost_quantiles(costs))


def cost_tier_drivers(spark, base_dir, k: int = 10):
    """Per tenant and member cost tier, the cohorts of each dimension that the latest year's money went to."""
    latest = _Latest(spark, base_dir)
    costs = M.stored(latest.costs())
    tiers = M.stored(M.cost_tier(costs, M.cost_quantiles(costs)))
    return drivers.cost_tier_drivers(drivers.member_cohort_claims(latest.t), tiers, latest.periods, k)


def inpatient_episodes(spark, base_dir):
    """Each member's hospital stays: readmission within 30 days, and the cost of the stay and of the 90 days after it."""
    t = Tables(spark, base_dir)
    dated = ["service_period_start_date", "service_period_end_date"]
    lines = newest_values(t.medical_cost, "claim_line_id", [*M.MEMBER, "claim_id", "admission_flag", *dated, "total_paid_amount"])
    fills = newest_values(t.rx_drug_and_cost, "claim_id", [*M.MEMBER, "fill_date", "total_paid_amount"])
    return episodes.inpatient_episodes(M.stored(lines), fills)


def chronic_onset(spark, base_dir):
    """Per tenant and chronic disease, the members first diagnosed in the latest year and the year before, and what the new ones cost."""
    latest = _Latest(spark, base_dir)
    dictionary = M.chronic_dictionary_long(latest.t.icd_dictionary)
    onsets = M.disease_onsets(latest.t.medical_cost, latest.t.medical_diagnosis, dictionary)
    return M.chronic_onset(onsets, latest.periods, latest.costs())


def chronic_dictionary_long(spark, base_dir):
    """The diagnosis dictionary's three chronic-disease slots as one row per code and disease."""
    return M.chronic_dictionary_long(Tables(spark, base_dir).icd_dictionary)


def latest_period_diagnoses(spark, base_dir):
    """Distinct diagnosis codes per member over latest-period medical lines."""
    return _Latest(spark, base_dir).diagnoses()


def chronic_disease_count(spark, base_dir):
    """Distinct chronic diseases per latest-period member, and the prevalence tier."""
    latest = _Latest(spark, base_dir)
    return M.chronic_disease_count(
        M.latest_members(latest.lines), latest.diagnoses(), M.chronic_dictionary_long(latest.t.icd_dictionary)
    )


def non_chronic_members(spark, base_dir):
    """Latest-period members with no chronic-disease match."""
    counts = chronic_disease_count(spark, base_dir)
    return counts.where(F.col("disease_count") == 0).select("eg_nid", "person_id")


def trigger_lookup_described(spark, base_dir):
    """Every trigger code prefix with its dictionary description."""
    t = Tables(spark, base_dir)
    return M.trigger_lookup_described(t.trigger_lookup, t.icd_dictionary)


def code_prefix_match(spark, base_dir):
    """Each latest-year diagnosis code with every trigger prefix of length 3 to 6 it starts with."""
    latest = _Latest(spark, base_dir)
    codes = latest.diagnoses().select("icd_code").distinct()
    return M.code_prefix_match(codes, latest.t.trigger_lookup)


def trigger_conditions(spark, base_dir):
    """Per member, the trigger conditions among their latest-year diagnosis codes."""
    return M.trigger_conditions(_Latest(spark, base_dir).matches())


def trigger_count(spark, base_dir):
    """Per member, the number of distinct trigger descriptions matched."""
    return M.trigger_count(_Latest(spark, base_dir).matches())


def utilization_counts(spark, base_dir):
    """Per member, distinct latest-year medical claims by care setting."""
    return M.utilization_counts(_Latest(spark, base_dir).settings())


def total_utilized(spark, base_dir):
    """Per member, distinct latest-year claims that are emergency, urgent, inpatient or surgical outpatient."""
    return M.total_utilized(_Latest(spark, base_dir).settings())


def member_claims_union(spark, base_dir):
    """Medical lines and pharmacy claims stacked into one member claim table."""
    t = Tables(spark, base_dir)
    return M.member_claims_union(t.medical_cost, t.rx_drug_and_cost)


def eligible_tenants(spark, base_dir, excluded=()):
    """Tenants with both medical and pharmacy claims, minus an exclusion list."""
    t = Tables(spark, base_dir)
    return M.eligible_tenants(t.medical_cost, t.rx_drug_and_cost, excluded)
