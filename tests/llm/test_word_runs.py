"""Periodic runs of words against a plain search over all periods."""

from __future__ import annotations

import random
from fractions import Fraction

from tests.llm import brute_force

from claimlens.llm import word_runs


def plain_runs(words, min_words=24, min_repeats=3):
    """Every longest stretch with words ``period`` apart equal and no smaller period."""
    found, n = [], len(words)
    for period in range(1, n // min_repeats + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            smaller = (all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if i > start and length >= max(min_words, min_repeats * period) and not any(smaller):
                found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_of_random_repetitive_words():
    rng, seen = random.Random(1), 0
    for _ in range(1500):
        words: list[bytes] = []
        kinds = rng.choice([1, 2, 3, 5])
        for _ in range(rng.randint(1, 12)):
            part = [b"%d" % rng.randrange(kinds) for _ in range(rng.randint(1, 12))]
            words += (part * rng.randint(1, 9))[: rng.randint(5, 70)]
        bounds = rng.choice([(24, 3), (24, 3), (6, 2), (10, 4)])
        expected = plain_runs(words, *bounds)
        assert word_runs.find_runs(words, *bounds) == expected
        seen += len(expected)
    assert seen > 1000


def test_report(spark):
    rng = random.Random(2)
    loop = [f"w{rng.randrange(50)}é" for _ in range(400)]
    texts = [
        None,
        "",
        " \n ",
        "one two three",
        "a " * 23,
        "a " * 24,
        "a " * 24 + "b " + "c\t" * 24,  # a tie: the earlier run is the stronger
        "x y z\n" * 8,
        "x y z\n" * 8 + "x",
        " ".join(loop),
        " ".join(loop * 60),  # a very long text
        " ".join(loop + loop),  # repeated once only
        "\x85a b " * 30,  # other white space belongs to words
    ]
    rows = [(i // 2, text, "x", "y") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, words string").repartition(3)
    expected = []
    for doc_id, text, *_ in rows:
        words = brute_force.WORD.findall(text or "")
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        expected.append(
            (
                doc_id,
                len(runs),
                *(best or (None,) * 3),
                best and 1000 * best[1] // best[2],
                brute_force.digest("".join(f"{a},{b},{c}\n" for a, b, c in runs)),
                brute_force.digest(" ".join(word for i, word in enumerate(words) if i not in gone)),
            )
        )
    assert sorted(map(str, map(tuple, word_runs.run_report(docs).collect()))) == sorted(map(str, expected))
    assert word_runs.run_report(docs.limit(0)).count() == 0
