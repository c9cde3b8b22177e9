"""Indexes that outlive a delivery: repeated deliveries, deletions, reopening, growth."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from claimlens.llm import digest_index, line_index
from claimlens.session import job_folder

SCHEMA = "doc_id long, text string"


def lines_held(index):
    """The index's own account: line digest to the documents that have it."""
    held = defaultdict(set)
    for row in index.references().collect():
        assert row.doc_id not in held[bytes(row.line)]
        held[bytes(row.line)].add(row.doc_id)
    return held


def filter_lines(index):
    return index._filters(index.shards()).selectExpr("sum(n_lines)").first()[0] or 0


def test_random_deliveries_and_deletions_of_lines(spark):
    rng = random.Random(3)
    pool = [f"line number {i} of the common stock" for i in range(40)]
    docs = {i: "\n".join(rng.sample(pool, rng.randint(0, 12))) for i in range(12)}
    path = job_folder(spark, "line_index")
    present: set[int] = set()
    for step in range(7):
        # Three lines a shard, so that the shards have to grow on the way; reopened at every step.
        index = line_index.LineIndex(spark, path, shard_lines=1)
        chosen = rng.choices(range(12), k=5)
        delivery = spark.createDataFrame([(i, docs[i]) for i in chosen], SCHEMA)
        if step % 3 == 2:
            index.delete(delivery)
            present -= set(chosen)
        else:
            _, counts = index.insert(delivery)
            present |= set(chosen)
        expected = defaultdict(set)
        for i in present:
            for line in docs[i].split("\n"):
                if line:
                    expected[line_index.line_key(line.encode(), 20)].add(i)
        assert {line: ids for line, ids in lines_held(index).items() if ids} == expected
        assert filter_lines(index) == len(expected)
        if step % 3 != 2:
            found = {bytes(r.line): (r.n_docs, r.keeper) for r in counts.collect()}
            asked = {line_index.line_key(x.encode(), 20) for i in chosen for x in docs[i].split("\n") if x}
            assert found == {line: (len(expected[line]), max(expected[line])) for line in asked}
    assert index.shards() > line_index.LEAST_SHARDS


def test_deleting_what_was_never_delivered(spark):
    text = "a line that is long enough to count"
    index = line_index.new_index(spark)
    one = spark.createDataFrame([(1, text)], SCHEMA)
    index.delete(one)
    index.insert(one)
    index.insert(one)
    assert [ids for ids in lines_held(index).values()] == [{1}]
    index.delete(one)
    assert not lines_held(index)
    with pytest.raises(ValueError, match="min_chars"):
        line_index.LineIndex(spark, index.path, min_chars=5)


def test_cuckoo_filter_keeps_what_it_holds():
    rng = random.Random(4)
    digests = [rng.randbytes(16) for _ in range(60_000)]
    filters = line_index.CuckooFilter()
    filters.insert(digests[:40_000])
    filters.insert(digests[40_000:])
    filters.delete(digests[:1000])
    again = line_index.CuckooFilter(filters.to_bytes())
    assert again.contains(digests[1000:]).all()
    assert again.contains(digests[:1000]).mean() < 0.05


def test_reopened_digest_index(spark):
    path = job_folder(spark, "digest_index")
    first = digest_index.DigestIndex(spark, path, 8)
    digest_index.exact_groups(spark.createDataFrame([(i, f"text {i % 50}") for i in range(100)], SCHEMA), first)
    with pytest.raises(ValueError, match="buckets"):
        digest_index.DigestIndex(spark, path, 4)
    again = digest_index.DigestIndex(spark, path)
    assert again.buckets == 8
    delivery = spark.createDataFrame([(500, "TEXT 7"), (501, "new"), (502, "New")], SCHEMA)
    found = digest_index.exact_groups(delivery, again).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, found)) == [(500, 57, 1, False), (501, 502, 2, False), (502, 502, 2, True)]
    assert again.entries().groupBy("digest").count().where("count > 1").count() == 0
    assert again.entries().count() == 51


def test_a_text_that_many_rows_share_is_split(spark, capsys):
    # Sizes at which adaptive execution acts, brought down to those of this small table.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.files.maxPartitionBytes": "200KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        text = "CASE WHEN id % 3 = 0 THEN 'same' ELSE concat('text ', id) END AS text"
        docs = spark.range(60_000).repartition(8).selectExpr("id AS doc_id", text)
        found = digest_index.exact_groups(docs, digest_index.new_index(spark))
        assert sum(row.group_size == 20_000 for row in found.collect()) == 20_000
        found.explain()
        assert "skew=true" in capsys.readouterr().out
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
