"""Removal of long passages that occur more than once, by level-wise doubling.

A window of ``window`` words is repeated when its word sequence starts anywhere else, in
the same document or another; every word covered by a repeated window is removed.
Counting all windows of a corpus is dear, so windows earn it level by level:

* At the first level only short runs of words are counted, and of those only one for
  each window: the run with the smallest hash inside it.  Equal windows choose the same
  run, so a window whose run occurs once cannot be repeated and is out.
* Each further level doubles the length, for the windows that are left.  The last level
  is the window itself.  When no candidate survives a level, the search ends.

Runs are compared by hash: 64 bits at each level, over independent lengths.  Counts are
pre-aggregated before they are joined back, so a passage shared by a third of all
documents is gathered nowhere.  Null texts, and texts shorter than a window, keep their
words; an exact copy of a document counts as another place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.documents import slices, stored, whole_text

#: The first level's runs have at least this many words.
FIRST_WORDS = 16
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def levels(window: int, first: int = FIRST_WORDS) -> list[int]:
    """Run lengths from the shortest to the window; each is at most twice the one before."""
    lengths = [window]
    while -(-lengths[0] // 2) >= first:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)], dtype=np.uint64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words, from the words' hashes."""
    n = len(hashes)
    if n < length:
        return np.empty(0, np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(hashes * _powers(_FACTOR, n)[:n], dtype=np.uint64)]
    mixed = (sums[length:] - sums[:-length]) * _powers(_INVERSE, n)[: n - length + 1]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def chosen_runs(runs: np.ndarray, length: int, window: int) -> np.ndarray:
    """For each window, the place of the run with the smallest hash inside it."""
    span = window - length + 1
    if span == 1:
        return np.arange(len(runs))
    return np.lib.stride_tricks.sliding_window_view(runs, span).argmin(axis=1) + np.arange(len(runs) - span + 1)


def _keyed(docs: DataFrame) -> DataFrame:
    """``(doc_id, body, text)``; ``body``, a hash of the text, tells rows with one id apart."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(whole_text()).alias("body"),
        whole_text().cast("binary").alias("text"),
    )


def _with_places(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``docs`` with the repeated places of each text as an array, or null."""
    found = places.groupBy("doc_id", "body").agg(F.collect_list("place").alias("places"))
    same: Column = F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("d.body") == F.col("p.body"))
    return _keyed(docs).alias("d").join(found.alias("p"), same, "left").select("d.doc_id", "d.body", "d.text", "p.places")


def _repeated(runs: DataFrame) -> DataFrame:
    """The places of ``runs (run, doc_id, body, place)`` whose run occurs more than once."""
    counts = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    # Stored, so that the join deals out both sides itself and can split a run that very many places share.
    again = stored(counts.where("n > 1").select("run"), "runs_found_again")
    return runs.join(again, "run").select("doc_id", "body", "place")


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``(doc_id, body, place)``: the word at which each repeated window starts."""
    lengths = levels(window)
    places = None
    for before, length in zip([None, *lengths], lengths, strict=False):

        def runs(batches: Iterable[pa.RecordBatch], before=before, length=length) -> Iterator[pa.RecordBatch]:
            for ids, bodies, texts, *places in slices(batches):
                found = []
                for k, text in enumerate(texts):
                    words = text.split() if before is None or places[0][k] else []
                    if len(words) < window:
                        found.append(np.empty(0, np.int64))
                        found.append(np.empty(0, np.uint64))
                        continue
                    hashes = word_hashes(words)
                    here = run_hashes(hashes, length)
                    chosen = chosen_runs(here, length, window)
                    if before is not None:
                        alive = np.zeros(len(words), bool)
                        alive[places[0][k]] = True
                        chosen = chosen[alive[chosen_runs(run_hashes(hashes, before), before, window)]]
                    chosen = np.unique(chosen)
                    found += [chosen, here[chosen]]
                sizes = [len(f) for f in found[::2]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(found[1::2]).view(np.int64)),
                        pa.array(ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(ids)), sizes))),
                        pa.array(np.repeat(np.array(bodies, np.int32), sizes)),
                        pa.array(np.concatenate(found[::2]), pa.int32()),
                    ],
                    ["run", "doc_id", "body", "place"],
                )

        rows = _keyed(docs) if places is None else _with_places(docs, places)
        found = stored(rows.mapInArrow(runs, "run long, doc_id long, body int, place int"), "passage_runs")
        places = stored(_repeated(found), "repeated_runs")
        if places.isEmpty():
            break
    return places


def remove_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept_text`` for every row; kept words are joined by one space."""

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, texts, places in slices(batches):
            rows = []
            for doc_id, text, starts in zip(ids, texts, places, strict=True):
                words = text.split()
                n = len(words)
                if starts:
                    depth = np.bincount(starts, minlength=n + window) - np.r_[
                        np.zeros(window, np.int64), np.bincount(starts, minlength=n + window)
                    ][: n + window]
                    covered = np.cumsum(depth)[:n] > 0
                    words = [word for word, gone in zip(words, covered.tolist(), strict=True) if not gone]
                kept = b" ".join(words)
                rows.append((doc_id, n, n - len(words), sha256(kept).hexdigest(), kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    return (
        _with_places(docs, repeated_windows(docs, window))
        .mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text binary")
        .withColumn("kept_text", F.col("kept_text").cast("string"))
    )
