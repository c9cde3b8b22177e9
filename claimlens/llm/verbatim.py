"""Passages of test items in training documents, found with suffix arrays of the documents.

Each task gathers its documents into shards of about ``SHARD_WORDS`` words and sorts the
places of a shard by the words that follow them.  Every suffix of every test item is then
looked up in that order by binary search, which gives all places that begin with the same
``window`` words, and each of them is followed to the end of the longest verbatim match.
An item with fewer words than a window is looked up whole.  Documents with a match can be
listed, with the items, places and lengths, or removed.

The test items travel to the documents, in blocks of about ``BLOCK_WORDS`` words, so that
what a task holds is bounded whatever their number; the documents are read once for each
block.  Nothing is shuffled.

Words are runs of letters and digits after lower-casing A-Z; every character beyond ASCII
belongs to a word.  Null and empty texts have no words, and match nothing as documents
or as items.  Each document row is judged by itself.  Rows of items that share an id
count as one item with several texts, and items with the same words are looked up once;
an item without an id marks documents but is not listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.documents import slices, stored, whole_text

#: Words per shard: its suffix array and the keys to sort it take about 50 bytes a word.
SHARD_WORDS = 1 << 20
#: Words of test items that are looked up in one pass over the documents.
BLOCK_WORDS = 1 << 20
#: Pairs of a place in a shard and a place in an item that are compared at a time.
CHUNK_PAIRS = 1 << 20

#: Letters and digits in lower case, and bytes of characters beyond ASCII; all others end a word.
WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in bytes(range(256)).lower()
)

_MATCH = pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("item_start", pa.int32()), ("length", pa.int32())])
_MATCHES = "array<struct<item_id: string, start: int, item_start: int, length: int>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class TestItems:
    """A block of test items: their words as numbers, and the windows to look up.

    ``words`` holds all items one after the other, with a zero before and after each.
    ``windows`` are the places of distinct windows, ``widths`` their lengths, and
    ``places[firsts[k] : firsts[k + 1]]`` all places that hold window ``k``.
    """

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int) -> None:
        ids: dict[tuple[bytes, ...], list[str | None]] = {}
        for item_id, text in items:
            if words := tuple(words_of(text)):
                ids.setdefault(words, []).append(item_id)
        self.ids = [sorted(set(group) - {None}) or [None] for group in ids.values()]
        self.window = window
        self.numbers: dict[bytes, int] = {}
        numbered = [0]
        self.item_starts = []
        groups: dict[tuple[int, ...], list[int]] = {}
        for words in ids:
            start = len(numbered)
            self.item_starts.append(start)
            numbered += [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words]
            for place in range(start, max(start, len(numbered) - window) + 1):
                groups.setdefault(tuple(numbered[place : place + window]), []).append(place)
            numbered.append(0)
        self.words = np.array(numbered, np.int32)
        self.widths = np.array([len(words) for words in groups], np.int64)
        self.windows = np.array([places[0] for places in groups.values()], np.int64)
        self.places = np.array([place for places in groups.values() for place in places], np.int64)
        self.firsts = np.cumsum([0, *map(len, groups.values())])


def _keys(words: np.ndarray, places: np.ndarray, window: int, bits: int) -> list[np.ndarray]:
    """The ``window`` words from each place, several to an integer; they sort as the words do."""
    padded = np.concatenate([words, np.zeros(window, words.dtype)])
    per_key, keys = 63 // bits, []
    for first in range(0, window, per_key):
        key = np.zeros(len(places), np.int64)
        for offset in range(first, first + per_key):
            key <<= bits
            if offset < window:
                key |= padded[places + offset]
        keys.append(key)
    return keys


def _search(ordered: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
    """Where each ``wanted`` value, or what comes after it, begins in its sorted range ``ordered[low:high]``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        seen = ordered[np.minimum(middle, len(ordered) - 1)]
        right = open_ & ((seen <= wanted) if after else (seen < wanted))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def shard_matches(words: np.ndarray, items: TestItems) -> np.ndarray:
    """Rows ``(place in words, item number, place in the item, length)``: the longest match from each first common word.

    ``words`` are numbered as in ``items``, zero for unknown words and between documents.
    """
    found = [np.empty((0, 4), np.int64)]
    if not len(items.widths):
        return found[0]
    # The suffix array: places followed by too few known words for any window are left out.
    shortest = int(items.widths.min())
    unknown = np.cumsum(np.r_[0, words == 0])
    places = np.flatnonzero(unknown[shortest:] == unknown[:-shortest]) if len(words) >= shortest else np.empty(0, np.int64)
    if not len(places):
        return found[0]
    bits = len(items.numbers).bit_length()
    keys = _keys(words, places, items.window, bits)
    order = np.lexsort(keys[::-1])
    places = places[order]
    # Binary search of the items' suffixes, a few words at a time within the range that the words before gave.
    wanted = np.arange(len(items.widths))
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(places))
    per_key = 63 // bits
    for level, (key, target) in enumerate(zip(keys, _keys(items.words, items.windows, items.window, bits), strict=True)):
        ordered, target = key[order], target[wanted]
        missing = bits * np.clip((level + 1) * per_key - items.widths[wanted], 0, per_key)
        whole = missing == bits * per_key  # the window ended with the key before
        first = target >> missing << missing
        until = np.where(whole, low, high)
        starts = _search(ordered, first, low, until, after=False)
        ends = np.where(whole, high, _search(ordered, first | ((1 << missing) - 1), low, until, after=True))
        kept = starts < ends
        wanted, low, high = wanted[kept], starts[kept], ends[kept]
    # Each place with each item place that begins alike, a bounded number of pairs at a time.
    same = np.diff(items.firsts)[wanted]
    ends = np.cumsum((high - low) * same)
    for first in range(0, int(ends[-1]) if len(ends) else 0, CHUNK_PAIRS):
        pair = np.arange(first, min(ends[-1], first + CHUNK_PAIRS))
        k = np.searchsorted(ends, pair, side="right")
        pair -= ends[k] - (high[k] - low[k]) * same[k]
        at, there = places[low[k] + pair // same[k]], items.places[items.firsts[wanted[k]] + pair % same[k]]
        found.append(_longest(words, items, at, there, items.widths[wanted[k]]))
    return np.concatenate(found)


def _longest(words: np.ndarray, items: TestItems, at: np.ndarray, there: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Matches of ``lengths`` words and more, followed to their end; those that begin earlier are left to their first word."""
    before = items.words[there - 1]
    first = (before == 0) | (at == 0) | (words[at - 1] != before)
    at, there, lengths = at[first], there[first], lengths[first]
    going = np.arange(len(at))
    while len(going):
        a, b = at[going] + lengths[going], there[going] + lengths[going]
        next_word = items.words[np.minimum(b, len(items.words) - 1)]
        going = going[(next_word != 0) & (a < len(words)) & (words[np.minimum(a, len(words) - 1)] == next_word)]
        lengths[going] += 1
    item = np.searchsorted(items.item_starts, there, side="right") - 1
    return np.stack([at, item, there - np.array(items.item_starts, np.int64)[item], lengths], axis=1)


def _blocks(items: DataFrame, window: int, block_words: int) -> Iterator[tuple[TestItems, bool]]:
    """The test items in blocks of about ``block_words`` words, and whether a block is the last."""
    keyed = items.select(F.col("item_id").cast("string").alias("item_id"), whole_text().cast("binary").alias("text"))
    # A word takes two bytes at least, with the character that ends it.
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // (2 * block_words)
    for number in range(count):
        # By id and text, so that one id on very many rows does not fill a block.
        part = keyed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == number)
        yield TestItems(((r.item_id, bytes(r.text)) for r in part.distinct().collect()), window), number == count - 1


def _searcher(block: Broadcast, last: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the matches of a block of items to rows ``(doc_id, text, n_words, n_hit, matches)``.

    The ``last`` block leaves out the texts without a match.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, held, size = block.value, [], 0
        number = items.numbers.get
        for ids, bodies, *_, earlier in slices(batches):
            for doc_id, body, matches in zip(ids, bodies, earlier, strict=True):
                words = words_of(body)
                numbered = np.fromiter(map(number, words, repeat(0)), np.int32, len(words))
                held.append((doc_id, body, matches or [], numbered))
                size += len(words)
                if size >= SHARD_WORDS:
                    yield _searched(held, items, last)
                    held, size = [], 0
        if held:
            yield _searched(held, items, last)

    return search


def _searched(held: list[tuple], items: TestItems, last: bool) -> pa.RecordBatch:
    """One shard: the documents ``held``, with their matches."""
    ids, bodies, matches, numbered = zip(*held, strict=True)
    between = np.zeros(1, np.int32)
    words = np.concatenate([part for document in numbered for part in (document, between)])
    n_words = np.array([len(document) for document in numbered])
    starts = np.cumsum(n_words + 1) - n_words - 1
    found = shard_matches(words, items)
    documents = np.searchsorted(starts, found[:, 0], side="right") - 1
    found[:, 0] -= starts[documents]
    for document, (start, item, item_start, length) in zip(documents.tolist(), found.tolist(), strict=True):
        matches[document].extend(
            {"item_id": item_id, "start": start, "item_start": item_start, "length": length} for item_id in items.ids[item]
        )
    n_hit = []
    for n, listed in zip(n_words.tolist(), matches, strict=True):
        hit = np.zeros(n + 1, np.int64)
        for match in listed:
            hit[match["start"]] += 1
            hit[match["start"] + match["length"]] -= 1
        n_hit.append(int(np.count_nonzero(np.cumsum(hit))) if listed else 0)
    if last:
        bodies = [body if hits else None for body, hits in zip(bodies, n_hit, strict=True)]
    columns = [
        pa.array(ids, pa.int64()),
        pa.array(bodies, pa.binary()),
        pa.array(n_words, pa.int64()),
        pa.array(n_hit, pa.int64()),
        pa.array(matches, pa.list_(_MATCH)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_hit", "matches"])


def find_matches(docs: DataFrame, items: DataFrame, window: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id, text, n_words, n_hit, matches`` for every row of ``docs (doc_id, text)``.

    ``items`` has ``item_id`` and ``text``.  ``matches`` lists the longest verbatim matches
    of ``window`` words or more, or of a whole shorter item, with their first word in the
    document and in the item; ``n_hit`` counts the document's words inside any of them.
    ``text`` is null for documents without a match.
    """
    schema = f"doc_id long, text binary, n_words long, n_hit long, matches {_MATCHES}"
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        whole_text().cast("binary").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"),
        F.lit(None).cast(_MATCHES).alias("matches"),
    )
    context = docs.sparkSession.sparkContext
    for block, last in _blocks(items, window, block_words):
        rows = rows.mapInArrow(_searcher(context.broadcast(block), last), schema)
        if not last:
            rows = stored(rows, "matches_so_far")
    return rows


def contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Per document: how many words lie in matches, which items they come from, and the longest match."""
    found = find_matches(docs, items, window, block_words).withColumn(
        "item_ids", F.array_sort(F.array_distinct(F.filter(F.col("matches.item_id"), lambda i: i.isNotNull())))
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).cast("long").alias("longest_match"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text holds no passage of a test item."""
    affected = find_matches(docs, items, window).where("n_hit > 0").select(F.sha2("text", 256).alias("digest")).distinct()
    # Stored, so that the join deals out both sides itself and can split a text that very many rows share.
    affected = stored(affected, "affected_texts")
    return docs.join(affected, F.sha2(whole_text().cast("binary"), 256) == affected["digest"], "left_anti")
