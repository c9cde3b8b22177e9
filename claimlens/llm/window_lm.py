"""Scoring documents with a masked language model: every word is predicted from both sides.

All words of the corpus are counted in a Spark table that grows with it.  A network reads
the words left and right of a masked word and says how much more or less likely than its
frequency each word is there.  A document's score is the summed log-probability of its words.

The network is trained in Spark tasks on every word of every document with its neighbours;
after each round the tasks' changes are averaged.  Each word has a
vector made of two table rows that hashes of the word name, so the network's size is fixed
while different words keep different vectors.  The rarer a word, the closer its probability
stays to its frequency.  Probabilities are normalised over the most frequent words and a
sample of the others that stands for the rest.

Null and empty texts have no words: their log-likelihood is 0 and their mean is null.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.documents import slices, stored, texts

#: Rows of each of the network's three tables (left, right and masked words), and their length.
ROWS = 1 << 15
SIZE = 32
#: The most frequent words, and the sampled others, over which probabilities are normalised.
FREQUENT = 192
SAMPLED = 64
#: Words in a training step, and the words that a task trains on at least in a round, if there
#: are: each task passes on the changes of whole tables, so these must stay small beside its texts.
BATCH = 1024
LEAST_WORDS_PER_TASK = 1_000_000
#: Learning rate of each round of training, and the steps that a round has at least.
RATES = (0.3, 0.15, 0.05)
LEAST_BATCHES = 400
#: Exponents up to this size, either sign, are safe in single precision.
LARGE = 80
#: Parts in which the tasks' changes are averaged.
PARTS = 256
#: Words whose counts every task holds, 16 bytes each; the others' are looked up in the table.
KNOWN_WORDS = 500_000
#: Distinct words counted before they are passed on.
MOST_COUNTED = 500_000


def word_ids(words: list[bytes]) -> np.ndarray:
    """64-bit hashes that stand for the words."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _words(text: bytes) -> list[bytes]:
    return text.lower().split()


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word occurs over all texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for _, bodies in slices(batches):
            for body in bodies:
                found.update(_words(body))
            if len(found) > MOST_COUNTED:
                yield _batch(word=word_ids(list(found)), n=np.fromiter(found.values(), np.int64))
                found.clear()
        yield _batch(word=word_ids(list(found)), n=np.fromiter(found.values(), np.int64))

    return texts(docs).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def neighbours(ids: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words before and after each word; 0 stands for the outside of a text.  Texts begin at ``edges``."""
    before, after = np.concatenate(([0], ids[:-1])), np.concatenate((ids[1:], [0]))
    before[edges], after[edges - 1] = 0, 0
    return before, after


def _rows(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two table rows of each word."""
    return ids & (ROWS - 1), (ids >> 32) & (ROWS - 1)


@dataclass
class Network:
    """``tables`` [left, right, masked][row], and the words over which probabilities are normalised.

    ``total`` is the number of words of the corpus, with one more for each different word
    and one for all unknown ones.  The last words, from ``sampled`` on, stand for all words
    not listed, whose share of the corpus is ``rest``.
    """

    tables: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    total: float
    sampled: int
    rest: float

    def hidden(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        (a, b), (c, d) = _rows(before), _rows(after)
        left, right, _ = self.tables
        total = left.take(a, axis=0)
        for table, rows in ((left, b), (right, c), (right, d)):
            total += table.take(rows, axis=0)
        return np.tanh(total, out=total)

    def vectors(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.masked(words) * trust(counts)[:, None]

    def masked(self, words: np.ndarray) -> np.ndarray:
        a, b = _rows(words)
        total = self.tables[2].take(a, axis=0)
        total += self.tables[2].take(b, axis=0)
        return total

    def share(self, counts: np.ndarray) -> np.ndarray:
        """Log-share of words with these counts in the corpus."""
        return np.log((counts + 1) / self.total).astype(np.float32)

    def opinions(self, ids: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the neighbours say of each word of a sequence, and the log-mass of the words it competes with.

        Texts begin at ``edges``.  With the word's count these two give its log-probability.
        """
        before, after = neighbours(ids, edges)
        known = self.vectors(self.words, self.counts)
        one = np.ones(len(known), np.float32)
        own, rest = np.empty(len(ids), np.float32), np.empty(len(ids), np.float32)
        for start in range(0, len(ids), 1024):
            part = slice(start, start + 1024)
            hidden = self.hidden(before[part], after[part])
            own[part] = np.einsum("ij,ij->i", hidden, self.masked(ids[part]))
            odds, top = _odds(hidden, known, self.weights, known)
            rest[part] = top + np.log(odds @ one)
        return own, rest

    def log_probabilities(self, ids: np.ndarray, counts: np.ndarray, own: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """Log-probabilities of words with known counts, from their :meth:`opinions`."""
        own = own * trust(counts) + self.share(counts)
        # A word that is among those it competes with is part of their mass already.
        return np.where(np.isin(ids, self.words), np.minimum(own - rest, 0), -np.logaddexp(0, rest - own))


def _odds(hidden: np.ndarray, known: np.ndarray, weights: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray | float]:
    """``exp(hidden @ known.T + weights - top)``, and ``top``.

    ``top`` is each row's largest exponent, or 0 where no exponent can be large; ``own`` has
    further vectors whose products with ``hidden`` must stay in range.  No entry of ``hidden`` exceeds 1.
    """
    exponents = np.column_stack((hidden, np.ones(len(hidden), np.float32))) @ np.column_stack((known, weights)).T
    top: np.ndarray | float = 0.0
    if max(np.abs(known).sum(axis=1).max(), np.abs(own).sum(axis=1).max()) > LARGE:
        top = np.maximum(exponents.max(axis=1), np.einsum("ij,ij->i", hidden, own))
        exponents -= top[:, None]
    return np.exp(exponents, out=exponents), top


def trust(counts: np.ndarray) -> np.ndarray:
    """How far the network's opinion of a word counts, by the word's occurrences."""
    return (counts / (counts + 2)).astype(np.float32)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of runs of rows of ``values`` that begin at ``starts``; most runs are a single row."""
    total = values.take(starts, axis=0)
    sizes = np.diff(starts, append=len(values))
    several = np.flatnonzero(sizes > 1)
    if len(several):
        sizes = sizes[several]
        ends = np.cumsum(sizes)
        rows = np.arange(ends[-1]) + np.repeat(starts[several] - (ends - sizes), sizes)
        # Two numbers are added at a time, as the parts of a complex one.
        pairs = values.take(rows, axis=0).view(np.complex64)
        total[several] = np.add.reduceat(pairs, ends - sizes, axis=0).view(np.float32)
    return total


def _learn(table: np.ndarray, squares: np.ndarray, ids: np.ndarray, gradient: np.ndarray, rate: float) -> None:
    """One Adagrad step on both rows of each word, some of them repeatedly."""
    rows = np.concatenate(_rows(ids)).astype(np.uint16)  # ROWS fit, and short numbers sort fast
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
    used = rows[starts].astype(np.int64)
    total = _sums(gradient.take(np.where(order < len(ids), order, order - len(ids)), axis=0), starts)
    seen = squares.take(used, axis=0)
    seen += total * total
    squares[used] = seen
    total *= -rate
    total /= np.sqrt(seen, out=seen)
    total += table.take(used, axis=0)
    table[used] = total


def fit(network: Network, squares: np.ndarray, windows: np.ndarray, counts: np.ndarray, rate: float, rng: np.random.Generator) -> None:
    """Train ``network`` in place once on all ``windows`` (before, word, after), given the masked words' counts.

    The words that stand for the rest are drawn anew for each step, from the masked words.
    ``squares`` has the summed squares of earlier gradients.
    """
    frequent, often = network.words[: network.sampled], network.counts[: network.sampled]
    rest = np.flatnonzero(~np.isin(windows[1], frequent))
    drawn_size = SAMPLED if len(rest) else 0
    order = rng.permutation(windows.shape[1])
    for start in range(0, len(order), BATCH):
        chosen = order[start : start + BATCH]
        (before, word, after), n = windows[:, chosen], counts[chosen]
        drawn = rest[rng.integers(0, len(rest), drawn_size)] if drawn_size else rest
        # A word drawn repeatedly stands for as many times the share.
        _, first, times = np.unique(windows[1, drawn], return_index=True, return_counts=True)
        drawn = drawn[first]
        others, seen = np.concatenate((frequent, windows[1, drawn])), np.concatenate((often, counts[drawn]))
        weights = np.concatenate((network.weights[: network.sampled], np.log(times * (network.rest / SAMPLED)))).astype(np.float32)
        hidden, own, known = network.hidden(before, after), network.vectors(word, n), network.vectors(others, seen)
        odds, top = _odds(hidden, known, weights, own)
        # A masked word that is among the others counts once, by its own column.
        ranks = np.argsort(others)
        at = ranks[np.minimum(np.searchsorted(others, word, sorter=ranks), len(others) - 1)]
        listed = np.flatnonzero(others[at] == word)
        odds[listed, at[listed]] = 0
        mine = np.exp(np.einsum("ij,ij->i", hidden, own) + network.share(n) - top)
        pull = odds @ np.column_stack((known, np.ones(len(known), np.float32)))
        total = (pull[:, -1] + mine)[:, None]
        missed = mine[:, None] / total - 1
        # The others' probabilities are odds / total; dividing the narrow factors instead is cheaper.
        back = (pull[:, :-1] / total + missed * own) * (1 - hidden * hidden)
        # What a masked word among the others learns is summed with what they learn.
        odds[listed, at[listed]] = (mine - total[:, 0])[listed]
        masked = odds.T @ (hidden / total) * trust(seen)[:, None]
        alone = np.flatnonzero(others[at] != word)
        single = (missed * trust(n)[:, None])[alone] * hidden.take(alone, axis=0)
        targets = np.concatenate((others, word[alone])), np.concatenate((masked, single))
        for k, ids, gradient in ((0, before, back), (1, after, back), (2, *targets)):
            _learn(network.tables[k], squares[k], ids, gradient, rate)


def _round(docs: DataFrame, model: WindowModel, rate: float, passes: int) -> np.ndarray:
    """The network's tables after all tasks trained on all words of their texts: rows move by the mean of their changes.

    Words whose counts no task holds are trained with their mean count.
    """
    network = model.network
    shared = docs.sparkSession.sparkContext.broadcast((network, model.known, model.known_counts, model.other_count))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old, known, counts, other_count = shared.value
        own = replace(old, tables=old.tables.copy())
        squares = np.ones_like(own.tables)
        rng = np.random.default_rng(TaskContext.get().partitionId())

        def blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for _, bodies in slices(batches):
                found = [ids for body in bodies if len(ids := word_ids(_words(body)))]
                if found:
                    ids, sizes = np.concatenate(found), np.array([len(part) for part in found])
                    before, after = neighbours(ids, np.cumsum(sizes) - sizes)
                    at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
                    yield np.stack((before, ids, after)), np.where(known[at] == ids, counts[at], other_count)

        # Only a small corpus is passed over more than once.
        held = blocks() if passes == 1 else list(blocks()) * passes
        trained = False
        for windows, n in held:
            fit(own, squares, windows, n, rate, rng)
            trained = True
        if trained:
            # Half precision is ample for a change, and halves what is shuffled.
            moved = np.array_split((own.tables - old.tables).astype(np.float16).reshape(-1, SIZE), PARTS)
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()), "moved": [m.tobytes() for m in moved]})

    def mean(table: pa.Table) -> pa.Table:
        total = touched = 0
        for value in table.column("moved"):
            moved = np.frombuffer(value.as_buffer(), np.float16).reshape(-1, SIZE).astype(np.float32)
            total, touched = total + moved, touched + moved.any(axis=1)
        average = (total / np.maximum(touched, 1)[:, None]).astype(np.float32)
        return pa.table({"part": table.column("part")[:1], "moved": [average.tobytes()]})

    schema = "part int, moved binary"
    parts = docs.mapInArrow(run, schema).groupBy("part").applyInArrow(mean, schema).collect()
    moved = b"".join(row.moved for row in sorted(parts, key=lambda row: row.part))
    return network.tables + np.frombuffer(moved, np.float32).reshape(network.tables.shape)


@dataclass
class WindowModel:
    """The trained network, and the table ``(word, n)`` of all words.

    ``known`` holds the words whose counts every task has, in order, ``known_counts`` these
    counts, and ``other_count`` the mean count of all other words.
    """

    network: Network
    counts: DataFrame
    known: np.ndarray
    known_counts: np.ndarray
    other_count: float


def _known_words(counts: DataFrame, network: Network) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words, at most KNOWN_WORDS, and those of the network, with their counts."""
    level = F.floor(F.log2("n") * 8)
    least = room = 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        room += row["count"]
        if room > KNOWN_WORDS:
            least = row.level + 1
            break
    found = counts.where(level >= least).toArrow()
    words = np.concatenate((found.column("word").to_numpy(), network.words))
    known, first = np.unique(words, return_index=True)
    return known, np.concatenate((found.column("n").to_numpy(), network.counts))[first]


def train(docs: DataFrame) -> WindowModel:
    """A model of all texts of ``docs``."""
    counts = stored(count_words(docs), "word_counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
    total = float(size.n + size.words + 1)
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    # Drawn in proportion to frequency: the first of exponential waiting times.
    chance = (F.pmod(F.xxhash64("word"), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
    others = counts.where(~F.col("word").isin([row.word for row in frequent])).orderBy(-F.log(chance) / F.col("n"))
    sample = others.limit(SAMPLED).collect()
    # 0 stands for all unknown words.
    words = np.array([0, *(row.word for row in frequent + sample)], np.int64)
    known = np.array([0, *(row.n for row in frequent + sample)], np.int64)
    weights = np.log((known + 1) / total)
    sampled = 1 + len(frequent)
    rest = max(total - float((known[:sampled] + 1).sum()), 1.0) / total
    weights[sampled:] = np.log(rest / max(len(sample), 1))
    tables = np.random.default_rng(0).normal(0, 0.1, (3, ROWS, SIZE)).astype(np.float32)
    network = Network(tables, words, known, weights.astype(np.float32), total, sampled, rest)
    held, held_counts = _known_words(counts, network)
    listed = np.isin(held, [0], invert=True)
    other_count = (size.n - int(held_counts[listed].sum())) / max(size.words - int(listed.sum()), 1)
    model = WindowModel(network, counts, held, held_counts, other_count)
    if size.n:
        # Each text is trained on in one of the rounds, or in all of them where texts are few.
        least, rows = LEAST_BATCHES * BATCH, texts(docs)
        rounds = len(RATES) if size.n >= len(RATES) * least else 1
        passes = -(-least // size.n) if rounds == 1 else 1
        for number, rate in enumerate(RATES):
            part = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == number % rounds)
            network.tables = _round(part.coalesce(-(-size.n // (rounds * LEAST_WORDS_PER_TASK))), model, rate, passes)
    return model


def score(docs: DataFrame, model: WindowModel) -> DataFrame:
    """``doc_id, n_tokens, log_likelihood, mean_log_likelihood`` for every row.

    Texts stay where they are.  Of rare words, whose counts only the table has, what the
    neighbours say travels to the count.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.network, model.known, model.known_counts))
    opinion = pa.struct([("word", pa.int64()), ("own", pa.float32()), ("rest", pa.float32())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, known, counts = shared.value
        row = TaskContext.get().partitionId() << 40
        for doc_ids, bodies in slices(batches):
            found = [word_ids(_words(body)) for body in bodies]
            sizes = np.array([len(part) for part in found])
            ids, starts = np.concatenate(found), np.cumsum(sizes) - sizes
            own, rest = network.opinions(ids, np.unique(starts[sizes > 0])) if len(ids) else (np.empty(0, np.float32),) * 2
            at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
            rare = known[at] != ids
            scores = np.where(rare, 0, network.log_probabilities(ids, counts[at], own, rest))
            upto = np.concatenate(([0.0], np.cumsum(scores, dtype=np.float64)))
            opinions = pa.StructArray.from_arrays([pa.array(ids[rare]), pa.array(own[rare]), pa.array(rest[rare])], fields=list(opinion))
            ends = np.concatenate(([0], np.cumsum(rare)))[np.concatenate(([0], starts + sizes))]
            yield pa.RecordBatch.from_pydict(
                {
                    "row": pa.array(range(row, row + len(doc_ids)), pa.int64()),
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "n_tokens": pa.array(sizes, pa.int64()),
                    "known": pa.array(upto[starts + sizes] - upto[starts]),
                    "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), opinions),
                }
            )
            row += len(doc_ids)

    schema = "row long, doc_id long, n_tokens long, known double, rare array<struct<word: long, own: float, rest: float>>"
    rows = stored(texts(docs).mapInArrow(run, schema), "known_scores")
    n = F.coalesce("n", F.lit(0))
    own = F.col("own") * n / (n + 2) + F.log((n + 1) / model.network.total)
    rare = rows.select("row", F.inline("rare")).join(model.counts, "word", "left")
    sums = rare.groupBy("row").agg(F.sum(-F.log1p(F.exp(F.col("rest") - own))).alias("rare_sum"))
    total = F.col("known") + F.coalesce("rare_sum", F.lit(0.0))
    return rows.drop("rare").join(sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        total.alias("log_likelihood"),
        F.when(F.col("n_tokens") > 0, total / F.col("n_tokens")).alias("mean_log_likelihood"),
    )
