"""Hospital stays: inpatient claim lines joined into stays, with their cost and readmissions.

Lines are taken in their current state, so what was delivered again counts once.  Before
anything is ordered or joined, a member's lines are reduced to one row a day, so a member
with very many claims costs no more than one with a claim every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.joins import interval_join
from claimlens.operators.members import MEMBER, PLACEHOLDER_DATE

INPATIENT = "IN PATIENT"
READMISSION_DAYS = 30
FOLLOWUP_DAYS = 90


def stay_lines(lines: DataFrame) -> DataFrame:
    """``eg_nid, person_id, claim_id, day, until`` of the inpatient lines with a known start; none ends before it starts."""
    start, end = F.col("service_period_start_date"), F.col("service_period_end_date")
    return lines.where(F.upper("admission_flag").contains(INPATIENT) & (start != F.lit(PLACEHOLDER_DATE))).select(
        *MEMBER, "claim_id", start.alias("day"), F.greatest(start, end).alias("until")
    )


def stays(inpatient: DataFrame) -> DataFrame:
    """``eg_nid, person_id, admitted, discharged, readmitted``: lines that share a day or follow each other form one stay."""
    by_start = Window.partitionBy(*MEMBER).orderBy("day")
    before = F.max("until").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = before.isNull() | (F.col("day") > F.date_add(before, 1))
    days = inpatient.groupBy(*MEMBER, "day").agg(F.max("until").alias("until"))
    numbered = days.withColumn("opens", opens.cast("int")).withColumn("stay", F.sum("opens").over(by_start))
    found = numbered.groupBy(*MEMBER, "stay").agg(F.min("day").alias("admitted"), F.max("until").alias("discharged"))
    following = F.lead("admitted").over(Window.partitionBy(*MEMBER).orderBy("admitted"))
    soon = F.coalesce(F.datediff(following, "discharged") <= READMISSION_DAYS, F.lit(False))
    return found.select(*MEMBER, "admitted", "discharged", soon.alias("readmitted"))


def inpatient_episodes(lines: DataFrame, fills: DataFrame) -> DataFrame:
    """One row per stay with its claims, its cost and that of the 90 days after.

    ``lines`` and ``fills`` are current medical lines and pharmacy claims.  A payment may count for several stays.
    """
    inpatient = stay_lines(lines)
    paid = lines.select(*MEMBER, F.col("service_period_start_date").alias("day"), "total_paid_amount").unionByName(
        fills.select(*MEMBER, F.col("fill_date").alias("day"), "total_paid_amount")
    )
    by_day = paid.groupBy(*MEMBER, "day").agg(F.sum("total_paid_amount").alias("paid"), F.lit(None).cast("string").alias("claim_id"))
    claims = inpatient.select(*MEMBER, "day", F.lit(None).cast("decimal(28,4)").alias("paid"), "claim_id").distinct()
    found = stays(inpatient).withColumn("watched", F.date_add("discharged", FOLLOWUP_DAYS))
    events = interval_join(by_day.unionByName(claims), found, MEMBER, "day", "admitted", "watched")
    during = F.col("day") <= F.col("discharged")

    def total(when: object) -> object:
        return F.coalesce(F.sum(F.when(when, F.col("paid"))), F.lit(0)).cast("decimal(28,4)")

    return events.groupBy(*MEMBER, "admitted", "discharged", "readmitted").agg(
        F.count_distinct(F.when(during, F.col("claim_id"))).alias("claims"),
        total(during).alias("stay_cost"),
        total(~during).alias("followup_cost"),
    ).select(*MEMBER, "admitted", "discharged", "claims", "readmitted", "stay_cost", "followup_cost")
