"""Periodic runs of words: stretches in which a sequence of words repeats back to back.

Generated or scraped texts often end in a loop, the same few words or the same
paragraph over and over.  A run is a longest possible stretch in which words ``period``
apart are equal, ``period`` being the smallest such distance.  All runs of at least
``min_words`` words and ``min_repeats`` repeats are found, and all but the first
repeat of each can be removed.

How a text is searched:

* A run repeats some window of words within itself.  Stretches of the text whose
  windows occur only once hold no run, so only the others go on, each by itself.
* A suffix automaton reads the stretch word by word.  Its suffix links form a tree,
  kept as a link-cut tree whose preferred paths carry the place where their strings
  last ended.
* Each appended word recolours the path from its state to the root.  Every old segment
  met on the way says where the strings of up to a certain length ended before.  When
  that distance is at most half the length, the text up to here holds squares of that
  period, and the segment's length gives their first word.  The run is complete when the
  next word breaks the period.

A text is searched in one task, whatever its length; memory grows with the longest
stretch of repeated words.  Null and empty texts have no words and no runs.  Each row is
judged by itself, so rows that repeat an id or a text change nothing for the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.documents import slices, texts

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_OUTPUT = {
    "doc_id": pa.int64(),
    "n_words": pa.int64(),
    "runs": pa.list_(_RUN),
    "strongest": _RUN,
    "runs_sha256": pa.string(),
    "collapsed_sha256": pa.string(),
    "collapsed_text": pa.binary(),
}


class SuffixLinks:
    """Suffix automaton of a growing word sequence, its suffix links held as a link-cut tree.

    States are numbered from 1, the empty string's first; 0 stands for none.  ``left`` and
    ``right`` are the children in the splay tree of a preferred path, ordered by depth, and
    ``up`` the parent there or, at its top, the path above.  ``ended`` of a path's top is the
    place where the path's strings last ended; other states' values are out of date.
    """

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}, {}]
        self.link, self.length = [0, 0], [0, 0]
        self.left, self.right, self.up = [0, 0], [0, 0], [0, 0]
        self.ended = [-1, -1]
        self.last, self.size = 1, 0

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.left.append(0)
        self.right.append(0)
        self.up.append(link)
        self.ended.append(-1)
        return len(self.link) - 1

    def _rotate(self, x: int) -> None:
        left, right, up = self.left, self.right, self.up
        p = up[x]
        g = up[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            up[inner] = p
        up[p], up[x] = x, g
        self.ended[x] = self.ended[p]
        if g:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x

    def _to_top(self, x: int) -> None:
        """Make ``x`` the top of its path's splay tree."""
        left, right, up = self.left, self.right, self.up
        while (p := up[x]) and (left[p] == x or right[p] == x):
            g = up[p]
            if g and (left[g] == p or right[g] == p):
                self._rotate(p if (left[g] == p) == (left[p] == x) else x)
            self._rotate(x)

    def append(self, word: int) -> list[tuple[int, int]]:
        """Read ``word``; return ``(length, end)`` of the old segments on its state's way to the root.

        The longest suffix of the text that ended at ``end`` before, and nowhere since, has ``length`` words.
        """
        following, link, length = self.next, self.link, self.length
        at, self.size = self.last, self.size + 1
        new = self._state(self.size, 0, {})
        while at and word not in following[at]:
            following[at][word] = new
            at = link[at]
        if not at:
            parent = 1
        else:
            parent = following[at][word]
            if length[parent] != length[at] + 1:
                parent = self._split(parent, length[at] + 1, at, word)
        link[new] = self.up[new] = parent
        self.last = new
        return self._recolour(new)

    def _split(self, state: int, length: int, at: int, word: int) -> int:
        """A state for the strings of ``state`` of up to ``length`` words, put above it on its path."""
        short = self._state(length, self.link[state], self.next[state].copy())
        self._to_top(state)
        above = self.left[state]
        self.left[short], self.up[short] = above, state
        if above:
            self.up[above] = short
        self.left[state] = short
        self.link[state] = short
        while at and self.next[at].get(word) == state:
            self.next[at][word] = short
            at = self.link[at]
        return short

    def _recolour(self, state: int) -> list[tuple[int, int]]:
        right, up, ended = self.right, self.up, self.ended
        met, below, at = [], 0, state
        while at:
            self._to_top(at)
            if ended[at] >= 0:
                met.append((self.length[at], ended[at]))
                if right[at]:
                    ended[right[at]] = ended[at]
            right[at] = below
            below, at = at, up[at]
        self._to_top(state)
        ended[state] = self.size - 1
        return met


def runs_of(words: list[int], min_words: int, min_repeats: int) -> Iterator[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``min_repeats`` (2 or more) repeats in ``words``."""
    automaton, n = SuffixLinks(), len(words)
    for i, word in enumerate(words):
        for length, end in automaton.append(word):
            period = i - end
            whole = length + period
            if length >= (min_repeats - 1) * period and whole >= min_words:
                if i + 1 == n or words[i + 1] != words[i + 1 - period]:
                    yield i + 1 - whole, whole, period


def window_hashes(words: list[bytes], width: int) -> np.ndarray:
    """A hash of each window of ``width`` words, good within this process; each step joins two shorter windows."""
    hashes, have = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), 1
    while have < width:
        step = min(have, width - have)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
        have += step
    return hashes


def repeated_stretches(words: list[bytes], width: int) -> list[tuple[int, int]]:
    """First and end word of the stretches covered by windows of ``width`` words that occur again.

    Windows that only share a hash lengthen a stretch and change no result.
    """
    windows = window_hashes(words, width)
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return []
    starts = np.flatnonzero(np.isin(windows, again))
    breaks = np.flatnonzero(np.diff(starts) > width)
    firsts, lasts = np.r_[starts[0], starts[breaks + 1]], np.r_[starts[breaks], starts[-1]]
    return list(zip(firsts.tolist(), (lasts + width).tolist(), strict=True))


def find_runs(words: list[bytes], min_words: int = 24, min_repeats: int = 3) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of a text, by start, then period."""
    # A run of n words and k repeats equals itself n / k words on, so windows of this width occur again in it.
    width = -(-min_words * (min_repeats - 1) // min_repeats)
    if len(words) < min_words:
        return []
    found = []
    for first, end in repeated_stretches(words, width):
        if end - first >= min_words:
            numbers: dict[bytes, int] = {}
            stretch = [numbers.setdefault(word, len(numbers)) for word in words[first:end]]
            found += [(first + start, *run) for start, *run in runs_of(stretch, min_words, min_repeats)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    start, length, period = np.array(runs).T
    steps = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
    return [word for word, depth in zip(words, np.cumsum(steps).tolist(), strict=False) if not depth]


def _strength(run: tuple[int, int, int]) -> tuple[Fraction, int, int]:
    """More repeats first, then the earlier start, then the shorter period."""
    start, length, period = run
    return Fraction(length, period), -start, -period


def collapse_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """Each document's runs, and its words without their repeats, joined by single spaces.

    One row for every row of ``docs (doc_id, text)``: ``doc_id, n_words, runs, strongest,
    runs_sha256, collapsed_sha256, collapsed_text``.  ``strongest`` is the run with the most
    repeats, null without runs; ``runs_sha256`` is taken over a line ``start,length,period`` for each run.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bodies in slices(batches):
            rows = []
            for doc_id, body in zip(ids, bodies, strict=True):
                words = body.split()
                runs = find_runs(words, min_words, min_repeats)
                lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
                kept = b" ".join(without_repeats(words, runs))
                digests = (sha256(lines.encode()).hexdigest(), sha256(kept).hexdigest())
                listed = [dict(zip(_RUN.names, run, strict=True)) for run in runs]
                strongest = listed[runs.index(max(runs, key=_strength))] if runs else None
                rows.append((doc_id, len(words), listed, strongest, *digests, kept))
            columns = zip(*rows, strict=True) if rows else [[]] * len(_OUTPUT)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, _OUTPUT.values(), strict=True)], list(_OUTPUT)
            )

    run = "struct<start: long, length: long, period: long>"
    kinds = (
        f"doc_id long, n_words long, runs array<{run}>, strongest {run}, "
        "runs_sha256 string, collapsed_sha256 string, collapsed_text binary"
    )
    return texts(docs).mapInArrow(search, kinds).withColumn("collapsed_text", F.col("collapsed_text").cast("string"))


def run_report(docs: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """How many runs each document has, its strongest run, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is a thousand times the run's number of repeats, rounded down.
    """
    return collapse_runs(docs, min_words, min_repeats).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
