"""Date ranges reach the scans, the growth ranking is cut before its exchange, plan years may start in January."""

import os
import re

import pytest
from pyspark.sql import functions as F

from claimlens.jobs import insights, members, profiles
from claimlens.operators.cohorts import member_cohorts
from claimlens.schemas import MEDICAL_COST


def _plan(df):
    """The physical plan with its filter lists printed in full."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job,column",
    [
        (insights.top_spending, "service_period_start_date"),
        (insights.surge_monthly, "paid_date"),
        (members.member_cost, "fill_date"),
        (members.utilization_counts, "service_period_start_date"),
    ],
)
def test_date_range_is_pushed_to_the_scan(spark, data_dir, job, column):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    pushed = " ".join(re.findall(r"PushedFilters: \[[^\]]*", plan))
    assert re.search(rf"GreaterThan(OrEqual)?\({column},", pushed), pushed


def test_growth_ranking_is_cut_before_the_exchange(spark, data_dir):
    plan = _plan(insights.surge(spark, os.path.join(data_dir, "sf0.001")))
    before_exchange = plan[plan.index("Exchange hashpartitioning") :]
    assert "WindowGroupLimit" in before_exchange


@pytest.mark.parametrize("month", [1, 3])
def test_feeds_follow_the_plan_year_start(spark, data_dir, month):
    flat = profiles.member_profile_flat(spark, os.path.join(data_dir, "sf0.001"), month=month)
    found = flat.agg(
        F.count_if(F.col("adherence_records") > 0).alias("adherence"), F.count_if(F.col("caregap_rule_ids") != "").alias("gaps")
    ).first()
    assert found.adherence > 0 and found.gaps > 0


def test_cost_rows_without_a_line_keep_their_member_cohorts(spark):
    """Made-up rows: two copies without a line id count once, another amount counts too."""
    blank = dict.fromkeys(MEDICAL_COST.fieldNames())
    rows = [
        blank | {"eg_nid": "T1", "gender_source_value": "F", "surgical_flag": flag, "person_id": person}
        for flag, person in (("a", 1), ("b", 1))
    ] + [blank | {"eg_nid": "T2", "gender_source_value": "F"}]
    lines = spark.createDataFrame([tuple(r[n] for n in MEDICAL_COST.fieldNames()) for r in rows], MEDICAL_COST)
    got = member_cohorts(lines, ["gender"]).select("eg_nid", "cohort_name").collect()
    assert sorted(map(tuple, got)) == [("T1", "F"), ("T2", "F")]
