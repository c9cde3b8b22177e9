"""Passages of test items in documents against a plain search for every window."""

from __future__ import annotations

import random
import re

import pytest
from tests.llm import brute_force

from claimlens.llm import verbatim

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall((text or "").translate(brute_force.LOWER))


def plain_contamination(docs, items, window=10):
    """``(doc_id, n_words, n_hit, item ids)`` of each document."""
    holders: dict[tuple, set] = {}
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            holders.setdefault(tuple(words[i : i + window]), set()).add(item_id)
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for width in {len(key) for key in holders}:
            for i in range(len(words) - width + 1):
                if ids := holders.get(tuple(words[i : i + width])):
                    hit.update(range(i, i + width))
                    found |= ids
        out.append((doc_id, len(words), len(hit), ",".join(sorted(str(i) for i in found if i is not None))))
    return out


def made_up_tables(seed, kinds):
    """Invented items, and documents that hold parts of them."""
    rng = random.Random(seed)

    def text(most):
        marks = [" ", ", ", "\n", " "]
        return "".join(rng.choice(["é%d", "A%d", "%d"]) % rng.randrange(kinds) + rng.choice(marks) for _ in range(rng.randint(0, most)))

    items = [(i // 2, text(rng.choice([3, 12, 40]))) for i in range(12)] + [(3, None), (None, text(30)), (90, ""), (91, "?!")]
    items += [(100 + i, items[5][1]) for i in range(5)]
    docs = [(1, None), (1, ""), (2, "...")]
    for i in range(60):
        part = (rng.choice(items)[1] or "").split(" ")
        start = rng.randint(0, len(part))
        docs.append((i // 2, text(40) + " ".join(part[start : start + rng.randint(0, 40)]) + " " + text(40)))
    return docs + [(500 + i, docs[-1][1]) for i in range(20)], items


@pytest.mark.parametrize("kinds", [2, 5000])
@pytest.mark.parametrize("block_words", [400, verbatim.BLOCK_WORDS])
def test_contamination(spark, monkeypatch, kinds, block_words):
    monkeypatch.setattr(verbatim, "SHARD_WORDS", 500)
    plain_docs, plain_items = made_up_tables(kinds, kinds)
    docs = spark.createDataFrame([(*row, "x") for row in plain_docs], "doc_id long, text string, matches string").repartition(3)
    items = spark.createDataFrame(plain_items, "item_id long, text string")
    expected = plain_contamination(plain_docs, plain_items)
    assert any(row[2] for row in expected)
    found = verbatim.contamination(docs, items, block_words=block_words)
    digested = [(d, n, hit, ids.count(",") + bool(ids), brute_force.digest(ids), hit > 0) for d, n, hit, ids in expected]
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert sorted(tuple(r) for r in found.select(*columns).collect()) == sorted(digested)
    clean = sorted((d, text or "") for (d, text), row in zip(plain_docs, expected, strict=True) if not row[2])
    kept = verbatim.without_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == clean


def test_matches_are_as_long_as_possible(spark):
    item = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"a b {item} c"), (2, "x " + " ".join(item.split()[5:17]) + " w18")], "doc_id long, text string")
    items = spark.createDataFrame([("q", item)], "item_id string, text string")
    found = {r.doc_id: [tuple(m) for m in r.matches] for r in verbatim.find_matches(docs, items).collect()}
    assert found == {1: [("q", 2, 0, 30)], 2: [("q", 1, 5, 12)]}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [r.contaminated for r in verbatim.contamination(docs, none).collect()] == [False]
    assert verbatim.contamination(docs.limit(0), none).count() == 0
