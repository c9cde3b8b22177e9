"""Size-checked broadcast of lookup sides."""

from claimlens.operators.joins import lookup_side


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_lookup_is_broadcast_and_large_one_is_not(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).selectExpr("id % 7 AS k", "id")
        lookup = spark.range(7).selectExpr("id AS k", "cast(id AS string) AS name")
        small = facts.join(lookup_side(lookup, max_rows=7), "k")
        large = facts.join(lookup_side(lookup, max_rows=6), "k")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert sorted(small.collect()) == sorted(large.collect())
        assert small.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
