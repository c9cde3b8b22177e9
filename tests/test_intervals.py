"""Interval joins against a comparison of all pairs, and hospital stays on made-up lines."""

import datetime as dt
import random
from decimal import Decimal

from claimlens.operators.episodes import inpatient_episodes
from claimlens.operators.joins import interval_join

START = dt.date(2024, 1, 1)


def day(n):
    return None if n is None else START + dt.timedelta(n)


def test_random_overlapping_periods(spark):
    rng = random.Random(1)
    events = [(rng.choice([*"abc", None]), i, rng.choice([None, *range(-400, 900)])) for i in range(600)]
    periods = []
    for i in range(60):
        first = rng.randint(-500, 900)
        last = first + rng.choice([-3, 0, 1, 40, 400, 5000])
        periods.append((rng.choice([*"abc", None]), i, first, rng.choice([last] * 9 + [None])))
    left = spark.createDataFrame([(k, i, day(n)) for k, i, n in events], "k string, event int, d date")
    right = spark.createDataFrame([(k, i, day(a), day(b)) for k, i, a, b in periods], "k string, period int, a date, b date")
    expected = sorted(
        (i, j)
        for k, i, n in events
        for q, j, a, b in periods
        if k is not None and k == q and n is not None and b is not None and a <= n <= b
    )
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for bin_days in (1, 7, 64):
            joined = interval_join(left, right, ["k"], "d", "a", "b", bin_days)
            assert "NestedLoop" not in joined._jdf.queryExecution().executedPlan().toString()
            assert sorted((r.event, r.period) for r in joined.collect()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_stays_join_and_return(spark):
    schema = (
        "eg_nid string, person_id long, claim_id string, admission_flag string, service_period_start_date date, "
        "service_period_end_date date, total_paid_amount decimal(18,4)"
    )
    rows = [
        (1, "a", "in patient", 0, 10, 100),
        (1, "b", "IN PATIENT", 3, 4, 10),  # within the first
        (1, "c", "IN PATIENT", 11, 5, None),  # the day after it; ends before it starts
        (1, "d", "OFFICE", 11, 11, 7),  # the last day of the stay
        (1, "e", "IN PATIENT", 41, None, 1000),  # 30 days after 11
        (1, "f", "IN PATIENT", 72, 72, 5),  # 31 days after 41
        (1, "g", None, 163, None, 3),  # counts for the last stay only, 91 days after it: for none
        (2, "h", "OFFICE", 1, 1, 9),
    ]
    lines = spark.createDataFrame(
        [("T", m, c, flag, day(a), day(b), None if paid is None else Decimal(paid)) for m, c, flag, a, b, paid in rows], schema
    )
    fills = spark.createDataFrame([("T", 1, day(12), Decimal(2))], "eg_nid string, person_id long, fill_date date, total_paid_amount decimal(18,4)")
    found = sorted(tuple(r)[2:] for r in inpatient_episodes(lines, fills).collect())
    assert found == [
        (day(0), day(11), 3, True, 117, 1007),
        (day(41), day(41), 1, False, 1000, 5),
        (day(72), day(72), 1, False, 5, 0),
    ]
