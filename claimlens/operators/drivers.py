"""Cost drivers: which cohorts the money of each member cost tier went to.

The cohort builders carry a claim's tenant unchanged from the cost tables to the cohort
claims.  Given tables whose tenant column holds the pair of tenant and member, they
return cohort claims that know their member, from the same single pass over each source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.text import trim_unicode
from claimlens.operators.cohorts import MISSING_LABEL, cohort_claims, frequent_labels, sorting_tasks
from claimlens.operators.members import MEMBER, in_latest_period, tenant_table

#: Cohort names that stand for no cohort.
PLACEHOLDERS = ("*", MISSING_LABEL)
COHORT = ("dimension", "cohort_name")


class _MemberTables:
    """The claim tables, with ``(eg_nid, person_id)`` for ``eg_nid`` in those that have a member."""

    def __init__(self, tables: object) -> None:
        self._tables = tables

    def __getattr__(self, name: str) -> DataFrame:
        table = getattr(self._tables, name)
        return table.withColumn("eg_nid", F.struct(*MEMBER)) if "person_id" in table.columns else table


def member_cohort_claims(tables: object) -> DataFrame:
    """The cohort claims of all dimensions with their member: ``eg_nid, person_id, dimension, cohort_name, claim_date, claim_amount``."""
    claims = cohort_claims(_MemberTables(tables), tasks=sorting_tasks(tables), frequent=frequent_labels(tables))
    return claims.select("eg_nid.*", *COHORT, "claim_date", "claim_amount")


def cost_tier_drivers(claims: DataFrame, tiers: DataFrame, periods: DataFrame, k: int = 10) -> DataFrame:
    """Per tenant, cost tier and dimension, the ``k`` cohorts with the highest spend of the latest period.

    ``claims`` are :func:`member_cohort_claims`, ``tiers`` has each member's ``cost_id``.
    ``spend_per_member`` divides by all members of the tier, in the cohort or not.
    """
    recent = in_latest_period(claims, "claim_date", periods).where(~trim_unicode(F.col("cohort_name")).isin(*PLACEHOLDERS))
    # Summed by member first: what is joined and counted afterwards no longer grows with the claims.
    by_member = recent.groupBy(*MEMBER, *COHORT).agg(F.sum("claim_amount").alias("spend"))
    tier, members = ["eg_nid", "cost_id"], F.count(F.lit(1))
    drivers = (
        by_member.join(tiers.select(*MEMBER, "cost_id"), list(MEMBER))
        .groupBy(*tier, *COHORT)
        .agg(F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(28,4)").alias("spend"), members.alias("members"))
    )
    order = Window.partitionBy(*tier, "dimension").orderBy(F.desc("spend"), "cohort_name")
    top = drivers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    sizes = tenant_table(tiers.groupBy(*tier).agg(members.alias("tier_members")))
    return top.join(sizes, tier).select(
        *tier,
        "dimension",
        "rank",
        "cohort_name",
        "spend",
        "members",
        (F.col("spend").cast("double") / F.col("tier_members")).alias("spend_per_member"),
    )
