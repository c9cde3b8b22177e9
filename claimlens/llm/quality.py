"""Rule-based document quality, decided by a short-circuit cascade.

Counts that describe a text (words, symbols, repeated lines, repeated phrases) are
computed for every document.  The verdict is a conjunction of rules; a document stops
at the first it fails.  The order is chosen from a bounded sample: each rule's cost and
share of rejections are measured there, and rules run by rejections per cost.  The
order changes the time a run takes, never a verdict.

Null and empty texts have no words and fail.  Rows repeating an id are judged one by one.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.documents import slices, texts

#: Rows on which costs and rejections are estimated.
SAMPLE_ROWS = 500
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass
class Text:
    """A text and the measures that several rules share; each is computed when first asked for."""

    body: bytes
    words: list[bytes] = field(init=False)

    def __post_init__(self) -> None:
        self.words = self.body.split()

    @cached_property
    def word_chars(self) -> int:
        return len(b"".join(self.words).decode())

    @cached_property
    def symbols(self) -> int:
        return len(self.body) - len(self.body.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines with a word."""
        return [line for line in self.body.split(b"\n") if line and not line.isspace()]

    @cached_property
    def repeated_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words inside three-word windows found twice or more in the text."""
        n = len(self.words)
        if n < 4:
            return 0
        number: dict[bytes, int] = {}
        ids = np.fromiter((number.setdefault(w, len(number)) for w in self.words), np.int64, n)
        _, pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)
        _, windows, counts = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
        again = np.zeros(n, bool)
        starts = np.flatnonzero(counts[windows] > 1)
        for shift in range(3):
            again[starts + shift] = True
        return int(again.sum())

    @property
    def base_failed(self) -> bool:
        n = len(self.words)
        return n < MIN_WORDS or 100 * self.repeated_words > MAX_REPEATED_PERCENT * n


#: Each rule says whether a text that passed the base checks is to be rejected.
RULES: dict[str, Callable[[Text], bool]] = {
    "mostly symbols": lambda t: 10 * t.symbols > len(t.words),
    "repeated lines": lambda t: 2 * t.repeated_lines > len(t.lines),
    "odd word length": lambda t: not 2 * len(t.words) <= t.word_chars <= 15 * len(t.words),
    "few letters": lambda t: 5 * sum(map(len, re.findall(rb"[A-Za-z\x80-\xff]+", t.body))) < 3 * len(b"".join(t.words)),
    "one word over and over": lambda t: 10 * max(Counter(t.words).values()) > 3 * len(t.words),
}


def cascade_order(docs: DataFrame, rules: dict[str, Callable[[Text], bool]], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on a sample of at most ``sample_rows`` rows."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0)
        for _, bodies in slices(batches):
            for name, rule in rules.items():
                for text in map(Text, bodies):
                    if text.words:
                        began = time.perf_counter()
                        rejected[name] += rule(text)
                        spent[name] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict(
            {"rule": list(rules), "spent": list(spent.values()), "rejected": list(rejected.values())}
        )

    measured = texts(docs).limit(sample_rows).mapInArrow(measure, "rule string, spent double, rejected long")
    rows = measured.groupBy("rule").agg(F.sum("spent").alias("spent"), F.sum("rejected").alias("rejected")).collect()
    worth = {row.rule: row.rejected / max(row.spent, 1e-9) for row in rows}
    return sorted(rules, key=lambda name: -worth.get(name, 0.0))


def judge(docs: DataFrame, rules: dict[str, Callable[[Text], bool]] | None = None) -> DataFrame:
    """Counts and verdict for every row.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, failed_rule``; ``failed_rule`` is the first rule in the order of
    the run that the document failed, or null.
    """
    rules = RULES if rules is None else rules
    order = cascade_order(docs, rules)
    counts: Sequence[str] = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bodies in slices(batches):
            rows = []
            for doc_id, text in zip(ids, map(Text, bodies), strict=True):
                base = text.base_failed
                failed = "base" if base else next((name for name in order if rules[name](text)), None)
                measures = (len(text.words), text.word_chars, text.symbols, text.repeated_lines, text.repeated_words)
                rows.append((doc_id, *measures, base, failed is None, failed))
            kinds = [pa.int64()] * 6 + [pa.bool_(), pa.bool_(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                ["doc_id", *counts, "base_failed", "kept", "failed_rule"],
            )

    schema = "doc_id long, " + ", ".join(f"{name} long" for name in counts)
    return texts(docs).mapInArrow(apply, f"{schema}, base_failed boolean, kept boolean, failed_rule string")
