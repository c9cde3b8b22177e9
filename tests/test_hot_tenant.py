"""A tenant holding a third of the claims: per-tenant tables are broadcast, results stay exact.

All rows here are made up for the tests.
"""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from claimlens.operators import members as M
from claimlens.schemas import MEDICAL_COST, RX_DRUG_AND_COST


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _claims(spark):
    rows = []
    start = dt.date(2024, 1, 1)
    for i in range(3000):
        tenant = "HOT" if i % 3 == 0 else f"T{i % 17}"
        day = start + dt.timedelta(days=(i * 7) % 700)
        amount = None if i % 101 == 0 else Decimal(i % 250) - Decimal(20)
        rows.append(
            (f"L{i}", f"C{i // 2}", tenant, i % 97, "Paid", None, amount, day, day)
            + (None,) * 7
            + (None,)
        )
    medical = spark.createDataFrame(rows, MEDICAL_COST)
    rx = spark.createDataFrame(
        [(f"R{i}", "HOT", i % 97, Decimal(5), Decimal(7), start, start + dt.timedelta(days=i), 2024, None) for i in range(30)],
        RX_DRUG_AND_COST,
    )
    return rows, medical, rx


def test_member_cost_with_a_hot_tenant(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows, medical, rx = _claims(spark)
        periods = M.latest_periods(medical, rx)
        costs = M.member_cost(medical, rx, periods)
        plan = _plan(costs)
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan
        got = {(r.eg_nid, r.person_id): r.cost for r in costs.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)

    # Brute force: each tenant's anchor is its newest medical start or pharmacy fill date.
    anchor = defaultdict(lambda: dt.date.min)
    for r in rows:
        anchor[r[2]] = max(anchor[r[2]], r[7])
    for i in range(30):
        anchor["HOT"] = max(anchor["HOT"], dt.date(2024, 1, 1) + dt.timedelta(days=i))
    expected = defaultdict(lambda: Decimal(0))
    seen = set()

    def in_period(tenant, day):
        a = anchor[tenant]
        lo = a.replace(year=a.year - 1)
        return lo < day <= a

    for r in rows:
        if in_period(r[2], r[7]):
            seen.add((r[2], r[3]))
            expected[(r[2], r[3])] += r[6] or Decimal(0)
    for i in range(30):
        fill = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        if in_period("HOT", fill):
            seen.add(("HOT", i % 97))
            expected[("HOT", i % 97)] += Decimal(7)
    assert set(got) == seen
    assert {k: Decimal(v) for k, v in got.items()} == {k: expected[k] for k in seen}
    assert sum(1 for k in got if k[0] == "HOT") > 0
