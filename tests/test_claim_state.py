"""Current claim lines, claim completion, disease onsets, cost drivers and key bitmaps on made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from claimlens.operators import completion, drivers
from claimlens.operators import members as M
from claimlens.operators.joins import likely_among
from claimlens.plans.current_lines import CurrentLines
from claimlens.schemas import MEDICAL_COST, MEDICAL_DIAGNOSIS
from claimlens.sources.tables import Tables


def d(s):
    return dt.date.fromisoformat(s)


def at(s):
    return dt.datetime.fromisoformat(s)


def lines(spark, *rows):
    """Medical cost rows; columns that a row leaves out are NULL."""
    return spark.createDataFrame([tuple(row.get(c) for c in MEDICAL_COST.fieldNames()) for row in rows], MEDICAL_COST)


def state(table):
    return {r.claim_line_id: r for r in table.lines().collect()}


# ------------------------------------------------------------ current lines


def test_later_deliveries_change_only_their_own_lines(spark, scratch):
    table = CurrentLines(spark, scratch)
    assert table.lines().count() == 0
    one = {"claim_line_id": "L1", "eg_nid": "T", "claim_status": "Pending", "ingested_at": at("2025-01-01")}
    two = {"claim_line_id": "L2", "eg_nid": "T", "claim_status": "Paid", "ingested_at": at("2025-01-01")}
    table.merge(lines(spark, one, two, two), "january", parts=4)
    first = state(table)
    assert (first["L1"].claim_status, first["L2"].deliveries) == ("Pending", 2)

    later = {"claim_line_id": "L1", "benifit_amount": Decimal("5.0000"), "ingested_at": at("2025-02-01")}
    table.merge(lines(spark, later, {"claim_line_id": "L3", "ingested_at": at("2025-02-01")}), "february")
    second = state(table)
    assert second["L2"] == first["L2"]
    assert second["L1"].asDict() == first["L1"].asDict() | {
        "benefit_amount": Decimal("5.0000"),  # known now
        "ingested_at": at("2025-02-01"),
        "deliveries": 2,
    }
    assert set(second) == {"L1", "L2", "L3"}

    # An older row that comes late only fills what nobody else knew; on equal times the larger value counts.
    old = {"claim_line_id": "L1", "claim_status": "Denied", "gender_source_value": "F", "ingested_at": at("2024-12-01")}
    tie = {"claim_line_id": "L1", "claim_status": "Rejected", "ingested_at": at("2025-01-01")}
    table.merge(lines(spark, old, tie), "late")
    third = state(table)["L1"]
    assert (third.claim_status, third.gender_source_value, third.deliveries) == ("Rejected", "F", 4)

    table.merge(lines(spark, later), "february")  # a repeated run
    table.merge(lines(spark), "nothing")
    assert state(table)["L1"] == third


def test_order_of_deliveries_does_not_matter(spark, scratch, data_dir):
    rows = Tables(spark, f"{data_dir}/sf0.001").medical_cost
    thirds = [rows.where(f"pmod(hash(claim_line_id, ingested_at, claim_status), 3) = {i}") for i in range(3)]
    ahead, back = CurrentLines(spark, f"{scratch}/a"), CurrentLines(spark, f"{scratch}/b")
    for i in range(3):
        ahead.merge(thirds[i], str(i), parts=3)
        back.merge(thirds[2 - i], str(i), parts=2)
    assert ahead.lines().count() == rows.select("claim_line_id").distinct().count()
    assert ahead.lines().exceptAll(back.lines()).isEmpty()


# --------------------------------------------------------- claim completion


def completed(spark, *claims):
    """``claims``: tenant, service day, load time, amount, and a status if there is one."""
    rows = [
        {
            "claim_line_id": str(i),
            "eg_nid": tenant,
            "service_period_start_date": d(day),
            "ingested_at": at(loaded),
            "benifit_amount": None if amount is None else Decimal(amount),
            "claim_status": status[0] if status else "Paid",
        }
        for i, (tenant, day, loaded, amount, *status) in enumerate(claims)
    ]
    found = completion.claim_completion(lines(spark, *rows), d("2025-03-31"))
    return {(r.eg_nid, r.service_month.isoformat()[:7]): (float(r.spend_to_date), r.completion_factor) for r in found.collect()}


def test_completion_triangle(spark):
    found = completed(
        spark,
        ("T", "2025-01-10", "2025-01-20", 100),
        ("T", "2025-01-11", "2025-02-20", 60),
        ("T", "2025-01-12", "2025-03-31T23:59:59", 40),
        ("T", "2025-02-10", "2025-02-20", 100),
        ("T", "2025-02-11", "2025-03-01", 20),
        ("T", "2025-02-11", "2025-04-01", 999),  # not known yet
        ("T", "2025-03-10", "2025-03-01", 50),  # loaded before the service: no lag
        ("T", "2025-03-10", "2025-03-20", 999, "Rejected"),
        ("T", "2022-03-31", "2022-04-01", 999),  # before the first month
    )
    # From no lag to one month: (160 + 120) / (100 + 100); from one to two: 200 / 160.
    assert found == {
        ("T", "2025-01"): (200.0, 1.0),
        ("T", "2025-02"): (120.0, pytest.approx(1.25)),
        ("T", "2025-03"): (50.0, pytest.approx(1.4 * 1.25)),
    }


def test_steps_without_positive_spend_change_nothing(spark):
    found = completed(
        spark,
        ("Z", "2025-01-10", "2025-02-20", 80),  # nothing in the first month
        ("Z", "2025-03-10", "2025-03-20", None),
        ("N", "2025-02-10", "2025-02-20", 50),
        ("N", "2025-02-10", "2025-03-20", -70),  # more refunded than paid
        ("N", "2025-03-10", "2025-03-20", 30),
    )
    assert found == {("Z", "2025-01"): (80, 1), ("Z", "2025-03"): (0, 1), ("N", "2025-02"): (-20, 1), ("N", "2025-03"): (30, 1)}


# ------------------------------------------------------------ disease onset


def test_onset_at_both_edges_of_the_year(spark):
    days = {1: ["2024-06-30"], 2: ["2024-07-01", "2025-01-01"], 3: ["2025-06-30"], 4: ["2023-07-01"], 5: ["2023-06-30"]}
    days |= {6: ["1900-01-01"], 7: [None], 8: ["1900-01-01", "2025-02-01"]}
    served = [(member, day) for member, listed in days.items() for day in listed]
    cost = lines(
        spark,
        *(
            {"claim_line_id": str(i), "eg_nid": "T", "person_id": member, "service_period_start_date": day and d(day)}
            for i, (member, day) in enumerate(served)
        ),
    )
    codes = [{"claim_line_id": str(i), "condition_2_source_value": "E11", "condition_3_source_value": "E11"} for i in range(len(served))]
    diagnosis = spark.createDataFrame([tuple(c.get(n) for n in MEDICAL_DIAGNOSIS.fieldNames()) for c in codes], MEDICAL_DIAGNOSIS)
    dictionary = spark.createDataFrame([("E11", "Diabetes"), ("E11", "Diabetes")], "code string, disease string")
    periods = spark.createDataFrame([("T", d("2024-06-30"), d("2025-06-30"))], "eg_nid string, period_start date, period_end date")
    costs = spark.createDataFrame([("T", m, Decimal(10**m)) for m in (1, 2, 3)], "eg_nid string, person_id long, cost decimal(28,4)")
    found = M.chronic_onset(M.disease_onsets(cost, diagnosis, dictionary), periods, costs).collect()
    assert [tuple(r) for r in found] == [("T", "Diabetes", 6, 3, 2, Decimal(1100))]


# ------------------------------------------------------------- cost drivers


def test_drivers_of_a_tenant_with_most_claims(spark):
    schema = "eg_nid string, person_id long, dimension string, cohort_name string, claim_date date, claim_amount decimal(18,4)"
    day = d("2025-05-01")
    hot = spark.range(21_000).selectExpr(
        "'T' AS eg_nid", "id % 50 AS person_id", "'dx' AS dimension", "concat('c', id % 3) AS cohort_name",
        "DATE '2025-05-01' AS claim_date", "CAST(1 AS decimal(18,4)) AS claim_amount",
    )
    few = [("U", 1, "dx", name, day, amount) for name, amount in (("a", None), ("*", Decimal(9)), ("\u00a0None ", Decimal(9)), ("b", Decimal(-2)))]
    few += [("U", 1, "dx", "old", d("2024-01-01"), Decimal(9)), ("U", 2, "dx", "a", day, Decimal(9))]
    claims = hot.union(spark.createDataFrame(few, schema))
    tiers = spark.range(50).selectExpr("'T' AS eg_nid", "id AS person_id", "IF(id < 10, '1%', '>60%') AS cost_id")
    tiers = tiers.union(spark.createDataFrame([("U", 1, "1%"), ("U", 3, "1%")], tiers.schema))
    periods = spark.createDataFrame([(t, d("2024-06-30"), d("2025-06-30")) for t in "TU"], "eg_nid string, period_start date, period_end date")
    found = sorted(tuple(r) for r in drivers.cost_tier_drivers(claims, tiers, periods, k=2).collect())
    assert [r[:1] + r[1:2] + r[3:5] for r in found if r[0] == "U"] == [("U", "1%", 1, "a"), ("U", "1%", 2, "b")]
    assert [(float(r[5]), r[6], r[7]) for r in found if r[0] == "U"] == [(0.0, 1, 0.0), (-2.0, 1, -1.0)]
    top = [r for r in found if r[:2] == ("T", ">60%")]
    assert [r[3:5] for r in top] == [(1, "c0"), (2, "c1")]
    assert all(r[6] == 40 and r[7] == pytest.approx(float(r[5]) / 40) for r in top)


# -------------------------------------------------------------- key bitmaps


def test_most_rows_without_a_partner_are_left_out(spark):
    keys = spark.range(20_000).selectExpr("CAST(id * 7 AS string) AS k")
    rows = spark.range(400_000).selectExpr("CAST(id AS string) AS k", "id AS v")
    left = likely_among(rows, keys, "k")
    assert left.columns == ["k", "v"]
    assert left.join(keys, "k").count() == 20_000
    assert left.count() < 80_000
    assert likely_among(rows, keys.limit(0), "k").count() == 0


def test_diagnoses_are_the_same_with_the_bitmap(spark, data_dir):
    tables = Tables(spark, f"{data_dir}/odd")
    recent = M.latest_lines(tables.medical_cost, M.latest_periods(tables.medical_cost, tables.rx_drug_and_cost))
    plain, filtered = (M.latest_period_diagnoses(recent, tables.medical_diagnosis, rows) for rows in (10**9, 0))
    assert plain.count() == filtered.count() > 0
    assert plain.exceptAll(filtered).isEmpty()


def test_only_values_older_than_the_line_store_a_time(spark, scratch):
    """Made-up rows: the later one lacks a place, so the place keeps the time it was known at."""
    blank = dict.fromkeys(MEDICAL_COST.fieldNames())
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    line = blank | {"claim_line_id": "L", "claim_id": "C"}
    rows = [line | {"pos_desc": "Office", "ingested_at": early}, line | {"ingested_at": late}]
    CurrentLines(spark, scratch).merge(spark.createDataFrame([tuple(r.values()) for r in rows], MEDICAL_COST), "first")
    (state,) = spark.read.parquet(f"{scratch}/lines").collect()
    assert state.pos_desc.at == early and state.claim_id.at is None
    between = [line | {"pos_desc": "Home", "claim_id": "D", "ingested_at": dt.datetime(2025, 1, 15)}]
    CurrentLines(spark, scratch).merge(spark.createDataFrame([tuple(r.values()) for r in between], MEDICAL_COST), "second")
    (found,) = CurrentLines(spark, scratch).lines().collect()
    assert (found.pos_desc, found.claim_id, found.ingested_at, found.deliveries) == ("Home", "C", late, 3)
