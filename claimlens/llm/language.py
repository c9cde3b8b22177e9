"""Language identification with a byte convolutional network.

Filters of several widths slide over fixed-length windows of UTF-8 bytes, each filter's
largest response in a window is kept, and a softmax over them names the language.  The
network is trained in numpy on short excerpts of a bounded number of labelled rows for
each language and applied to every window of every text; a text's language is the one
with the highest mean probability.

A text that is null or has no letters is ``und`` with score 0, as is every text when
there are no labels to learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.documents import texts, whole_text

UNDETERMINED = "und"
WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Labelled rows for each language, and characters of each, that training reads.
ROWS_PER_LANGUAGE = 500
EXCERPT_CHARS = 1000
#: Rows kept for each one wanted when a language is thinned before ranking.
SPARE_ROWS = 8
#: Windows scored together.
BLOCK_WINDOWS = 256

_LETTER_OR_NUMERAL = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether a text has a letter; fractions, raised digits and Roman numeral signs are none."""
    return any(found[0].isalpha() for found in _LETTER_OR_NUMERAL.finditer(text))


def windows(body: bytes) -> np.ndarray:
    """The whole text as rows of WINDOW_BYTES bytes; the last is filled up with spaces."""
    data = np.frombuffer(body.lower(), np.uint8)
    rows = -(-len(data) // WINDOW_BYTES)
    filled = np.full(rows * WINDOW_BYTES, 32, np.uint8)
    filled[: len(data)] = data
    return filled.reshape(rows, WINDOW_BYTES)


@dataclass
class ByteNetwork:
    """Filter weights [offset, byte, filter] for each width, and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def prepare(self) -> None:
        """Tables of two neighbouring bytes' joint response, so that scoring looks up half as often."""
        self.pairs = [
            [
                (w[k][:, None, :] + w[k + 1][None, :, :]).reshape(65_536, FILTERS) if k + 1 < len(w) else w[k]
                for k in range(0, len(w), 2)
            ]
            for w in self.filters
        ]

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Largest response of each filter in each window."""
        wide = rows.astype(np.int64)
        pair = wide[:, :-1] * 256 + wide[:, 1:]
        out = []
        for width, tables in zip(WIDTHS, self.pairs, strict=True):
            n = WINDOW_BYTES - width + 1
            total = np.take(tables[0], pair[:, :n], axis=0)
            for k, table in enumerate(tables[1:], 1):
                index = pair if len(table) == 65_536 else wide
                total += np.take(table, index[:, 2 * k : 2 * k + n], axis=0)
            out.append(total.max(axis=1))
        return np.maximum(np.concatenate(out, axis=1), 0)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window."""
        parts = []
        for start in range(0, len(rows), BLOCK_WINDOWS):
            logits = self.features(rows[start : start + BLOCK_WINDOWS]) @ self.output + self.bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            parts.append(p / p.sum(axis=1, keepdims=True))
        return np.concatenate(parts)


def fit(bodies: list[bytes], labels: list[str], epochs: int = 6, batch: int = 64, seed: int = 0) -> ByteNetwork:
    """Train a network on excerpts and their languages."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    cut = [windows(body) for body in bodies]
    rows = np.concatenate(cut)
    target = np.repeat([languages.index(label) for label in labels], [len(c) for c in cut])
    weights = [rng.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
    weights += [rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)]
    weights += [np.zeros(len(languages), np.float32)]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    columns = np.arange(FILTERS)[None, :]
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), batch):
            chosen = order[start : start + batch]
            x, y, n = rows[chosen].astype(np.int64), target[chosen], len(chosen)
            tops, places = [], []
            for width, w in zip(WIDTHS, weights, strict=False):
                span = WINDOW_BYTES - width + 1
                response = sum(w[k][x[:, k : k + span]] for k in range(width))
                place = response.argmax(axis=1)
                places.append(place)
                tops.append(np.take_along_axis(response, place[:, None, :], axis=1)[:, 0])
            top = np.concatenate(tops, axis=1)
            pooled = np.maximum(top, 0)
            logits = pooled @ weights[-2] + weights[-1]
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = p / p.sum(axis=1, keepdims=True)
            error[np.arange(n), y] -= 1
            error /= n
            back = (error @ weights[-2].T) * (top > 0)
            gradients = [np.zeros_like(w) for w in weights[: len(WIDTHS)]]
            for i, (width, place) in enumerate(zip(WIDTHS, places, strict=True)):
                for k in range(width):
                    byte = np.take_along_axis(x, place + k, axis=1)
                    np.add.at(gradients[i][k], (byte, columns), back[:, i * FILTERS : (i + 1) * FILTERS])
            gradients += [pooled.T @ error, error.sum(axis=0)]
            step += 1
            for w, m, s, g in zip(weights, mean, square, gradients, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(languages, weights[: len(WIDTHS)], weights[-2], weights[-1])


def training_sample(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> DataFrame | None:
    """``(lang, h, text, rank)``: excerpts of at most ``rows_per_language`` different texts of each language.

    The texts with the smallest hashes are taken, and from each an excerpt at a place that
    also follows the hash.  Texts are first thinned by hash to a few times the number
    wanted, so that ranking never gathers more than that; copies of a text count once,
    also when the share to keep is set.  None when no text with a letter has a label.
    """
    rows = labelled.select(
        F.col("lang").cast("string").alias("lang"), whole_text().alias("text"), F.xxhash64(whole_text()).alias("h")
    ).where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    sizes = rows.select("lang", "h").distinct().groupBy("lang").count().collect()  # one row for each output of the network
    if not sizes:
        return None
    shares = [F.lit(x) for lang, n in sizes for x in (lang, min(1.0, SPARE_ROWS * rows_per_language / n))]
    thinned = rows.where(F.col("h") / 2.0**64 + 0.5 <= F.create_map(*shares)[F.col("lang")])
    start = F.expr(f"CAST(1 + pmod(h, greatest(char_length(text) - {EXCERPT_CHARS}, 1)) AS INT)")
    excerpts = thinned.select("lang", "h", F.substring("text", start, F.lit(EXCERPT_CHARS)).alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    return excerpts.dropDuplicates(["lang", "h"]).withColumn("rank", rank).where(F.col("rank") <= rows_per_language)


def train(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> ByteNetwork | None:
    """Fit on a bounded sample of ``labelled (text, lang)``; None when no row has a label and a letter."""
    chosen = training_sample(labelled, rows_per_language)
    sample = [] if chosen is None else chosen.orderBy("lang", "rank").collect()
    return fit([row.text.encode() for row in sample], [row.lang for row in sample]) if sample else None


def language_of(text: Column, network: ByteNetwork | None) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if network is not None:
            network.prepare()
        for bodies in series:
            names, scores = [], []
            for body in bodies:
                if network is None or not has_letter(body.decode()):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                else:
                    mean = network.probabilities(windows(body)).mean(axis=0)
                    names.append(network.languages[int(mean.argmax())])
                    scores.append(min(1.0, float(mean.max())))
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return predict(text)


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from the text alone."""
    return texts(docs).select("doc_id", language_of(F.col("text"), network).alias("found")).select("doc_id", "found.*")


def known_language(docs: DataFrame, network: ByteNetwork | None, least_score: float = 0.0) -> DataFrame:
    """The rows of ``docs`` whose language is determined with at least ``least_score``, with their own columns.

    Without a network no language can be told, and all rows whose text has a letter stay.
    """
    if network is None:
        return docs.where(whole_text().rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("row"), whole_text().cast("binary").alias("text"))
    judged = rows.select("row", language_of(F.col("text"), network).alias("found"))
    return judged.where((F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= least_score)).select("row.*")
