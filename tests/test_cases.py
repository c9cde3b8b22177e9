"""Hand-computed cases for window edges, tier edges, parsing and ranking rules.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.dates import age_bracket, plan_year_label
from claimlens.functions.text import parse_label_list
from claimlens.operators import members as M
from claimlens.operators import spend
from claimlens.operators import text as X
from claimlens.operators.quantiles import exact_quantiles
from claimlens.plans.insights import leaderboard, top_mover
from claimlens.plans.snapshots import with_trends
from claimlens.schemas import COHORT_CLAIMS

R = "2025-05-05"
INF = float("inf")


def d(s):
    return dt.date.fromisoformat(s)


@pytest.fixture()
def edge_claims(spark):
    rows = [
        ("A", "2022-05-05", 999),  # just before the 3-year window
        ("A", "2022-05-06", 2700),  # its first day
        ("A", "2025-02-04", 900),  # first day of the 90-day window
        ("B", "2025-05-05", 360),  # only on R
        ("C", "2023-05-01", 720),  # in the 24-month window only because of the month snap
        ("C", "2025-02-03", 360),  # just before the 90-day window
        ("D", "2024-01-10", -180),  # refund that cancels the baseline
        ("D", "2025-04-05", 180),  # first day of the 30-day window
        ("E", "2025-05-06", 500),  # after R
    ]
    data = [("T1", "dx", name, d(day), Decimal(amount)) for name, day, amount in rows]
    return spark.createDataFrame(data, COHORT_CLAIMS)


def ranked(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("rank").collect()]


def approx_rows(got, expected):
    assert len(got) == len(expected), (got, expected)
    for g, e in zip(got, expected):
        assert g[0] == e[0]
        for a, b in zip(g[1:], e[1:]):
            assert (a is None and b is None) or a == pytest.approx(b), (g, e)


def test_top_spending_window(edge_claims):
    got = ranked(spend.top_spending(edge_claims, R, 10), ["cohort_name", "spend"])
    approx_rows(got, [("C", 1080), ("A", 900), ("B", 360), ("D", 0)])


def test_surge_keeps_infinity(edge_claims):
    got = ranked(spend.ranked(edge_claims, "surge", R, 10), ["cohort_name", "avg_3m_spend", "avg_3y_spend", "pct_increase"])
    approx_rows(got, [("A", 300, 100, 200), ("B", 120, 10, 1100), ("D", 60, 0, INF)])


def test_emerging_with_infinity(edge_claims):
    df = spend.ranked(edge_claims, "emerging", R, 10, include_infinity=True)
    got = ranked(df, ["cohort_name", "avg_1y_spend", "avg_3y_spend", "pct_increase"])
    approx_rows(got, [("A", 75, 100, -25), ("B", 30, None, INF), ("C", 30, 30, 0), ("D", 15, 0, INF)])


def test_surge_monthly_with_infinity(edge_claims):
    df = spend.ranked(edge_claims, "surge_monthly", R, 10, include_infinity=True)
    got = ranked(df, ["cohort_name", "current_month_spend", "avg_24m_spend", "pct_increase"])
    approx_rows(got, [("D", 180, 0, INF), ("B", 360, 15, 2300)])


def test_emerging_quarterly_with_infinity(edge_claims):
    df = spend.ranked(edge_claims, "emerging_quarterly", R, 10, include_infinity=True)
    got = ranked(df, ["cohort_name", "last_3m_avg_spend", "avg_24m_spend", "pct_increase"])
    approx_rows(got, [("B", 120, None, INF), ("D", 60, 0, INF), ("A", 300, 37.5, 700)])


def test_infinity_dropped_by_default(edge_claims):
    got = ranked(spend.ranked(edge_claims, "surge_monthly", R, 10), ["cohort_name"])
    assert got == [("B",)]


@pytest.mark.parametrize("earliest,passes", [("2023-05-06", True), ("2023-05-07", False)])
def test_history_gate_edge(spark, earliest, passes):
    claims = spark.createDataFrame(
        [("T1", "dx", "A", d(earliest), Decimal(10)), ("T1", "dx", "A", d("2025-04-01"), Decimal(50))], COHORT_CLAIMS
    )
    gate = spend.history_gate(claims, R).collect()
    assert [(r.earliest_claim_date, r.passes) for r in gate] == [(d(earliest), passes)]
    assert (spend.ranked(claims, "surge", R, 10).count() > 0) == passes


def test_age_brackets(spark):
    ages = [-1, 18, 19, 26, 27, 40, 41, 64, 65]
    df = spark.createDataFrame([(d(f"{2000 + a:04d}-06-01"), d("2000-12-31")) for a in ages], "s date, b date")
    got = [r[0] for r in df.select(age_bracket(F.col("s"), F.col("b"))).collect()]
    assert got == ["65+", "0-18", "19-26", "19-26", "27-40", "27-40", "41-64", "41-64", "65+"]


def test_plan_year_labels(spark):
    rows = [(d("2024-03-01"), d("2024-03-01")), (d("2024-02-29"), d("2024-02-29")), (d("2025-02-27"), d("2025-03-02"))]
    df = spark.createDataFrame(rows, "s date, e date")
    got = [r[0] for r in df.select(plan_year_label(F.col("s"), F.col("e"))).collect()]
    assert got == ["2024-03-01_2025-02-28", "2023-03-01_2024-02-29", None]


def test_rolling_period_edges(spark):
    mc = spark.createDataFrame(
        [("T1", d("2025-05-05")), ("T1", d("2024-05-06")), ("T1", d("2024-05-05"))],
        "eg_nid string, service_period_start_date date",
    )
    rx = spark.createDataFrame([], "eg_nid string, fill_date date")
    got = {r.claim_date: r.period for r in M.rolling_periods(mc, rx).collect()}
    assert got[d("2024-05-06")] == "2024-05-05_2025-05-05"
    assert got[d("2024-05-05")] == "2023-05-05_2024-05-05"


def test_printed_lists(spark):
    df = spark.createDataFrame([("['a' None 'b' 'a']",), ("[]",), ('["Crohn\'s"]',), ("None",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_label_list(F.col("s"))).collect()]
    assert got == [["a", "b", "a"], [], ["Crohn's"], [], []]


def test_cost_tiers_and_thresholds(spark):
    costs = spark.createDataFrame(
        [("T1", i, Decimal(100 * i)) for i in range(1, 12)], "eg_nid string, person_id long, cost decimal(28,4)"
    )
    q = M.cost_quantiles(costs).collect()[0]
    assert (q.q60, q.q80, q.q95, q.q99) == pytest.approx((700, 900, 1050, 1090))
    tiers = M.cost_tier(costs, M.cost_quantiles(costs)).groupBy("cost_id").count().collect()
    assert {r.cost_id: r["count"] for r in tiers} == {">60%": 6, "21%-60%": 2, "6%-20%": 2, "1%": 1}


def test_prevalence_tiers(spark):
    df = spark.createDataFrame([(i,) for i in range(7)], "n long")
    got = [r[0] for r in df.select(M.prevalence_tier(F.col("n"))).collect()]
    assert got == ["Tier 5", "Tier 4", "Tier 3", "Tier 3", "Tier 2", "Tier 2", "Tier 1"]


def test_every_matching_prefix(spark):
    codes = spark.createDataFrame([("E1165",)], "icd_code string")
    triggers = spark.createDataFrame(
        [("E1", "a", "x"), ("E11", "b", "y"), ("E116", "c", "z"), ("E119", "d", "w")], "codes string, level1 string, level2 string"
    )
    got = sorted(r.trigger_code for r in M.code_prefix_match(codes, triggers).collect())
    assert got == ["E11", "E116"]


def test_utilisation_counts_claims_once(spark):
    lines = spark.createDataFrame(
        [
            ("T1", 1, "C1", "EMERGENCY ROOM", None),
            ("T1", 1, "C1", "Emergency Room", None),
            ("T1", 1, "C2", "OUT PATIENT", "N/A"),
        ],
        "eg_nid string, person_id long, claim_id string, admission_flag string, surgical_flag string",
    )
    settings = M.claim_settings(lines)
    u = M.utilization_counts(settings).collect()[0]
    assert (u.emergency_utilization, u.outpatient_utilization, u.inpatient_utilization) == (1, 1, 0)
    assert M.total_utilized(settings).collect()[0].total_utilized == 1


def test_code_extraction_body_only(spark):
    # Made-up document text for the test.
    text = "Asthma J44\nJ45.909, J45.20, J45.20, U07.1\n\n\nNo codes here\nplain words j45.1\n\nHeading only"
    docs = spark.createDataFrame([("d1", text)], "doc_id string, text string")
    got = [tuple(r) for r in X.code_dictionary(docs).collect()]
    assert got == [("d1", 0, "Asthma J44", "J45.20, J45.909")]
    blocks = [(r.block, r.heading, list(r.body)) for r in X.text_blocks(docs).orderBy("block").collect()]
    assert blocks == [
        (0, "Asthma J44", ["J45.909, J45.20, J45.20, U07.1"]),
        (1, "No codes here", ["plain words j45.1"]),
        (2, "Heading only", []),
    ]


def test_code_blocks_count_every_part_of_the_split(spark):
    # Made-up document text for the test: a leading break and a block of spaces.
    text = "\n\nIntro\n\n   \n\nDiabetes\nE11.9 and E11.65\nsee also (E10)"
    docs = spark.createDataFrame([("d1", text), ("d2", None), ("d3", "")], "doc_id string, text string")
    got = [tuple(r) for r in X.code_dictionary(docs).collect()]
    assert got == [("d1", 3, "Diabetes", "E10, E11.65, E11.9")]
    assert [r.block for r in X.text_blocks(docs).orderBy("block").collect()] == [0, 1]


def test_rank_trends(spark):
    schema = "eg_nid string, analysis_type string, reference_date date, cohort_name string, rank int"
    history = spark.createDataFrame(
        [("T1", "top spending", d("2025-01-31"), n, i + 1) for i, n in enumerate("ABCD")], schema
    )
    current = spark.createDataFrame(
        [("T1", "top spending", n, i + 1, 1.0) for i, n in enumerate("BACE")],
        "eg_nid string, analysis_type string, cohort_name string, rank int, value double",
    )
    got = {r.cohort_name: r.cohort_trend for r in with_trends(current, history, "2025-02-28").collect()}
    assert got == {"B": "increasing", "A": "decreasing", "C": "neutral", "E": "increasing"}
    first = with_trends(current, history.limit(0), "2025-02-28").collect()
    assert {r.cohort_trend for r in first} == {"neutral"}


def test_top_mover_line(spark):
    rows = [
        ("Made-up group A", 100.0, 80.0, 25.0),
        ("Made-up group B", 50.0, 100.0, -50.0),
        ("Made-up group C", 90.0, 20.0, 350.0),
    ]
    schema = "eg_nid string, dimension string, cohort_name string, current_month_spend double, avg_24m_spend double, pct_increase double"
    df = spark.createDataFrame([("T1", "dx", *r) for r in rows], schema)
    assert top_mover(df).collect()[0].line == "Made-up group C---350.00%"


def test_exact_quantiles_with_a_hot_group(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    hot = [("HOT", i, float(v)) for i, v in enumerate(np.round(rng.lognormal(5, 2, 5000), 2))]
    small = [("S", i, float(v)) for i, v in enumerate([5.0, 5.0, -3.0, 0.0, 12.5])]
    df = spark.createDataFrame(hot + small, "g string, id long, v double")
    probs = (0.0, 0.6, 0.8, 0.95, 0.98, 0.99, 1.0)
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    for g, values in (("HOT", [x[2] for x in hot]), ("S", [x[2] for x in small])):
        expected = np.quantile(np.array(values), probs, method="linear")
        assert [got[g][f"q{round(p * 100)}"] for p in probs] == pytest.approx(list(expected))


def test_leaderboard_refuses_an_unknown_analysis_type(spark):
    with pytest.raises(ValueError, match="unknown analysis type 'steady'"):
        leaderboard(spark.createDataFrame([], COHORT_CLAIMS), R, "steady")


def test_eligible_tenants_need_both_claim_kinds_and_are_not_excluded(spark):
    medical = spark.createDataFrame([("t1",), ("t1",), ("t2",), ("t3",), (None,)], "eg_nid string")
    rx = spark.createDataFrame([("t1",), ("t2",), ("t4",), (None,)], "eg_nid string")
    assert {r.eg_nid for r in M.eligible_tenants(medical, rx).collect()} == {"t1", "t2"}
    assert [r.eg_nid for r in M.eligible_tenants(medical, rx, ["t2", "t9"]).collect()] == ["t1"]
