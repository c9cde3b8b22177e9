"""Plans over claim-sized data: no Python evaluation, Cartesian product or single-task step.

Each job's physical plan is inspected before it runs.  Python row or batch
evaluation, nested-loop and Cartesian joins, and an exchange into a single
partition (an unpartitioned window, global sort or global aggregate) would
all put claim-sized work on one task or outside the JVM.
"""

import datetime as dt
import os
import re
from types import SimpleNamespace

import pytest

from claimlens.jobs import feeds, insights, members, profiles, text
from claimlens.operators import cohorts
from claimlens.operators.cohorts import DIMENSIONS, cohort_claims, member_cohorts
from claimlens.plans.insights import REPORT_DIMENSIONS
from claimlens.schemas import MEDICAL_COST
from claimlens.sources.tables import Tables

JOBS = [
    (insights, name)
    for name in (
        "cohort_icd_level_1", "cohort_chronic", "cohort_drug_class", "cohort_age", "cohort_medical_provider",
        "top_spending", "surge", "emerging", "surge_monthly", "emerging_quarterly", "history_gate",
        "cohort_monthly_series", "leaderboard", "leaderboard_all_types", "cohort_insights_report", "dimension_sweep",
        "claim_completion",
    )
] + [
    (members, name)
    for name in (
        "claim_manifest", "claim_date_bounds", "plan_year_assignment", "rolling_period_assignment", "member_spine",
        "member_cost", "cost_quantiles", "cost_quantiles_approx", "cost_tier", "chronic_disease_count",
        "non_chronic_members", "latest_period_diagnoses", "code_prefix_match", "trigger_conditions", "trigger_count",
        "utilization_counts", "total_utilized", "member_claims_union", "eligible_tenants",
        "chronic_onset", "cost_tier_drivers", "inpatient_episodes",
    )
] + [
    (feeds, name) for name in ("adherence_payload_parse", "adherence_by_plan_year", "caregap_details", "caregaps_by_plan_year")
] + [
    (profiles, "member_profile_left"),
    (profiles, "member_profile_flat"),
    (text, "text_blocks"),
]

FORBIDDEN = (
    "BatchEvalPython",
    "ArrowEvalPython",
    "MapInPandas",
    "FlatMapGroupsInPandas",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "Exchange SinglePartition",
)


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_has_no_single_task_or_python_step(spark, data_dir, module, name):
    df = getattr(module, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [node for node in FORBIDDEN if node in plan]
    assert not found, f"{name}: {found}"


def test_each_side_of_the_diagnosis_join_is_shuffled_once(spark, data_dir):
    df = members.latest_period_diagnoses(spark, os.path.join(data_dir, "sf0.001"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert plan.count("Exchange hashpartitioning(claim_line_id") == 2
    assert plan.count("Exchange hashpartitioning") == 3  # and the result's distinct


@pytest.mark.parametrize("name", ["cohort_claims", "cohort_icd_level_1", "cohort_insights_report"])
def test_labels_are_unfolded_after_the_joins(spark, data_dir, name):
    """A claim crosses the network and is sorted once, however many labels it has."""
    tables = Tables(spark, os.path.join(data_dir, "sf0.001"))
    dimensions = {"cohort_icd_level_1": ["icd_level_1"], "cohort_insights_report": REPORT_DIMENSIONS}.get(name, DIMENSIONS)
    plan = cohort_claims(tables, dimensions)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan[: plan.index("Exchange")]
    for below in plan.split("Exchange hashpartitioning")[1:]:
        assert "Generate" not in below.split("Scan parquet")[0]
    assert "HashAggregate" not in plan


def test_sorting_tasks_follow_the_number_of_claims(spark, data_dir, monkeypatch):
    """More rows than the session's tasks should sort go to more tasks, with no further exchange."""
    few = insights.history_gate(spark, os.path.join(data_dir, "sf0.001"))
    monkeypatch.setattr(cohorts, "ROWS_PER_TASK", 500)
    many = insights.history_gate(spark, os.path.join(data_dir, "sf0.001"))
    tasks = [
        re.findall(r"Exchange hashpartitioning\(claim_(?:line_)?id#\d+, (\d+)\)", df._jdf.queryExecution().executedPlan().toString())
        for df in (few, many)
    ]
    assert set(tasks[0]) == {spark.conf.get("spark.sql.shuffle.partitions")}
    assert len(tasks[1]) == len(tasks[0]) == 7
    assert len(set(tasks[1])) == 1 and int(tasks[1][0]) > int(tasks[0][0])
    assert sorted(map(str, few.collect())) == sorted(map(str, many.collect()))


def test_copies_and_missing_labels_of_a_claim(spark):
    """Made-up rows: copies count once, a missing label and the text None are two labels of one name."""
    blank = dict.fromkeys(MEDICAL_COST.fieldNames())
    day = dt.date(2025, 1, 2)
    line = blank | {"claim_line_id": "L1", "claim_id": "C1", "eg_nid": "T", "service_period_start_date": day}
    rows = [line | {"pos_desc": p, "surgical_flag": f} for p, f in ((None, "a"), (None, "b"), ("None", "a"), ("a:b", "a"), ("", "a"))]
    cost = spark.createDataFrame([tuple(r[n] for n in MEDICAL_COST.fieldNames()) for r in rows], MEDICAL_COST)
    found = member_cohorts(cost, ["facility"]).collect()
    assert sorted(r.cohort_name for r in found) == ["", "None", "None", "a:b"]


def test_frequent_labels_travel_as_one_character(spark, monkeypatch):
    """Made-up rows: the text of a frequent label is not shuffled, and every label comes back as it was."""
    blank = dict.fromkeys(MEDICAL_COST.fieldNames())
    places = ["Office of a physician or another practitioner"] * 3 + ["a\nb", "a\\nb", "\\-", "a:b", "ā", "", "None", None]
    rows = [blank | {"claim_line_id": f"L{i}", "claim_id": "C", "eg_nid": "T", "pos_desc": p} for i, p in enumerate(places)]
    cost = spark.createDataFrame([tuple(r[n] for n in MEDICAL_COST.fieldNames()) for r in rows], MEDICAL_COST)
    tables = SimpleNamespace(medical_cost=cost)
    for most, short in ((1, 3), (cohorts.FREQUENT_LABELS, len(places) - 1)):
        monkeypatch.setattr(cohorts, "FREQUENT_LABELS", most)
        frequent = cohorts.frequent_labels(tables, ["facility"])
        labelled = cohorts.labelled_claims(tables, ["facility"], frequent=frequent)
        assert sum(len(r.labels) == 1 for r in labelled.collect()) == short
        found = [r.cohort_name for r in cohorts.cohort_rows(labelled, frequent).collect()]
        assert sorted(found) == sorted(p if p is not None else "None" for p in places)
