"""Plans whose output is checked by relations rather than by reference SQL."""

import os

import numpy as np
from pyspark.sql import functions as F

from claimlens.jobs import insights, profiles
from claimlens.operators import members as M
from claimlens.plans import profiles as P
from claimlens.sources.results import read_growth_results
from claimlens.sources.tables import Tables


def test_profiles_inner_is_left_with_all_metrics(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    tables = Tables(spark, base)
    left = P.member_profiles(tables, "left")
    inner = P.member_profiles(tables, "inner")
    spine = M.member_spine(tables.medical_cost, tables.rx_drug_and_cost)
    key = ["group_number", "plan_year", "member_unique_id"]
    assert left.count() == spine.count()
    assert left.select(*key).distinct().count() == left.count()
    with_metrics = left.where(
        (F.col("cost_id") != "") & (F.col("prevalence_tier") != "") & (F.size("utilization_counts") == 1)
    )
    triggered = M.trigger_count(
        M.trigger_matches(
            M.latest_period_diagnoses(
                M.latest_lines(tables.medical_cost, M.latest_periods(tables.medical_cost, tables.rx_drug_and_cost)),
                tables.medical_diagnosis,
            ),
            M.trigger_lookup_described(tables.trigger_lookup, tables.icd_dictionary),
        )
    ).select(F.col("eg_nid").alias("group_number"), F.col("person_id").alias("member_unique_id"))
    expected = with_metrics.join(triggered, ["group_number", "member_unique_id"], "left_semi")
    assert sorted(map(tuple, inner.select(*key).collect()), key=str) == sorted(
        map(tuple, expected.select(*key).collect()), key=str
    )
    # A member without a trigger keeps a left profile with a zero count.
    no_trigger = left.join(triggered, ["group_number", "member_unique_id"], "left_anti")
    assert no_trigger.where(F.col("trigger_count") != 0).count() == 0


def test_profile_export_replaces_only_written_tenants(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "profiles")
    first = profiles.member_profile_export(spark, base, output=out)
    tenant = first.select("group_number").first()[0]
    one = P.member_profiles(Tables(spark, base), "left").where(F.col("group_number") == tenant).limit(1)
    P.write_profiles(one, out)
    after = P.read_profiles(spark, out)
    assert after.where(F.col("group_number") == tenant).count() == 1
    assert after.where(F.col("group_number") != tenant).count() == first.where(F.col("group_number") != tenant).count()


def test_snapshot_rerun_replaces_its_date(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    history = os.path.join(scratch, "history")
    once = insights.spending_snapshot_history(spark, base, ("2025-12-31", "2026-03-31"), history_path=history)
    rows = sorted(map(tuple, once.collect()), key=str)
    again = insights.spending_snapshot_history(spark, base, ("2026-03-31",), history_path=history)
    assert sorted(map(tuple, again.collect()), key=str) == rows
    first_dates = {r.previous_reference_date for r in once.where(F.col("reference_date") == "2025-12-31").collect()}
    assert first_dates == {None}


def test_missing_result_file_is_empty(spark, scratch):
    assert read_growth_results(spark, os.path.join(scratch, "absent")).count() == 0


def test_top_mover_report_appends_its_line(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    mover = insights.top_mover_report(spark, base, folder=scratch).collect()
    assert len(mover) == 1
    report = spark.read.text(os.path.join(scratch, "report")).collect()
    assert [r.value for r in report] == [mover[0].line]


def test_approx_quantiles_within_rank_error(spark):
    rng = np.random.default_rng(11)
    values = np.round(rng.lognormal(6, 1.5, 20000), 2)
    df = spark.createDataFrame([("T", int(i), float(v)) for i, v in enumerate(values)], "eg_nid string, person_id long, cost double")
    got = M.cost_quantiles_approx(df).collect()[0]
    n = len(values)
    previous = -np.inf
    for p in M.COST_PROBS:
        x = got[f"q{round(p * 100)}"]
        assert (values < x).sum() <= p * n + 0.01 * n
        assert (values <= x).sum() >= p * n - 0.01 * n
        assert x >= previous
        previous = x
