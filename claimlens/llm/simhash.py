"""Near-duplicate detection with 64-bit SimHash fingerprints and multi-index hashing.

A fingerprint bit is set when more than half of the text's word shingles have it set
in their 64-bit hash.  Fingerprints are linked when they differ in at most
``max_bits`` bits.  To find all such pairs without comparing everything, the 64 bits
are cut into segments: two linked fingerprints differ in at most
``max_bits // segments`` bits of some segment.  Each fingerprint is entered under
every value of that small Hamming ball, for each segment, and whoever meets an owner
of the value there is verified over all 64 bits.  Where too many would meet, as when much
of a corpus shares boilerplate, they are dealt out by the same rule over the other bits.

Texts without words have fingerprint zero and are linked like any other.  Exact
copies share one fingerprint and are compared once.  Within a meeting place only a
spanning forest of the verified links is returned: components are the same, and a
large group of near copies gives links in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.components import components
from claimlens.llm.documents import slices, stored, texts, whole_text

HASH_SEED = 42
#: Meeting places with more fingerprints than this are searched outward from their members.
SMALL_GROUP = 8
#: A segment value that so many fingerprints own makes its meeting places crowded.
CROWDED = 20_000
#: Rows of sorted meeting places that are compared at a time.
CHUNK_ROWS = 500_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    first, last = starts[: len(words) - width].tolist(), ends[width:].tolist()
    hashes = np.fromiter(
        (digest(joined[i:j], HASH_SEED) for i, j in zip(first, last, strict=True)), np.uint64, len(first)
    )
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        block = hashes[start : start + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, body, fingerprint long)`` for every row; ``body``, a hash of the text, tells rows with one id apart."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bodies, hashes in slices(batches):
            found = [fingerprint(body, shingle_words) for body in bodies]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in (ids, hashes, found)], ["doc_id", "body", "fingerprint"]
            )

    hashed = texts(docs).withColumn("body", F.xxhash64("text"))
    return hashed.mapInArrow(compute, "doc_id long, body long, fingerprint long")


def _segments(count: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment of the 64 bits."""
    cuts = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _ball(width: int, radius: int) -> list[int]:
    """Every number of ``width`` bits with at most ``radius`` of them set."""
    return [sum(1 << bit for bit in bits) for size in range(radius + 1) for bits in combinations(range(width), size)]


def _meeting_places(prints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """``(segment, value, fingerprint)``: each fingerprint under the Hamming ball of each of its segments."""
    ball = F.array(
        *(
            F.struct(
                F.lit(number).cast("byte").alias("segment"),
                F.lit(first).alias("first"),
                F.lit((1 << width) - 1).cast("long").alias("mask"),
                F.lit(flip).cast("long").alias("flip"),
            )
            for number, (first, width) in enumerate(_segments(segments))
            for flip in _ball(width, max_bits // segments)
        )
    )
    return prints.select("fingerprint", F.explode(ball).alias("p")).select(
        F.col("p.segment").alias("segment"),
        F.expr("(shiftrightunsigned(fingerprint, p.first) & p.mask) ^ p.flip").alias("value"),
        "fingerprint",
    )


def _crowded_places(prints: DataFrame, max_bits: int, segments: int, crowded: int) -> DataFrame:
    """``(segment, value)`` of the places near a segment value that ``crowded`` fingerprints or more own."""
    bounds = _segments(segments)
    own = F.array(*(F.expr(f"shiftrightunsigned(fingerprint, {first}) & {(1 << width) - 1}") for first, width in bounds))
    owned = prints.select(F.posexplode(own).alias("segment", "value")).groupBy("segment", "value").count()
    balls = F.array(*(F.array(*(F.lit(flip).cast("long") for flip in _ball(width, max_bits // segments))) for _, width in bounds))
    near = owned.where(F.col("count") >= crowded).select("segment", "value", F.explode(F.get(balls, F.col("segment"))).alias("flip"))
    return near.select(F.col("segment").cast("byte").alias("segment"), F.expr("value ^ flip").alias("value")).distinct()


def _dealt_out(places: DataFrame, crowded: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """``places`` with a column ``part``; fingerprints of a ``crowded`` place that may be linked share a part of it.

    The bits beside the place's segment are cut into segments again, and each fingerprint
    is entered under the Hamming ball of each.  Elsewhere the only part is 0.
    """
    bounds = _segments(segments)
    width = (64 - max(width for _, width in bounds)) // segments
    after = F.get(F.array(*(F.lit((first + width) % 64) for first, width in bounds)), F.col("segment").cast("int"))
    parts = F.array(
        *(
            F.struct(F.lit(number).cast("long").alias("number"), F.lit(flip).cast("long").alias("flip"))
            for number in range(segments)
            for flip in _ball(width, max_bits // segments)
        )
    )
    marked = places.join(crowded.withColumn("split", F.lit(True)), ["segment", "value"], "left")
    turned = marked.withColumn("after", after).withColumn(
        "others", F.expr("shiftrightunsigned(fingerprint, after) | shiftleft(fingerprint, 64 - after)")
    )
    part = F.expr(
        f"1 + p.number + {segments} * ((shiftrightunsigned(others, CAST(p.number * {width} AS int)) & {(1 << width) - 1}) ^ p.flip)"
    )
    split = turned.where("split").select("segment", "value", "fingerprint", F.explode(parts).alias("p"), "others")
    whole = marked.where("split IS NULL").select("segment", "value", "fingerprint", F.lit(0).cast("long").alias("part"))
    return whole.union(split.select("segment", "value", "fingerprint", part.alias("part")))


def _search_outward(prints: np.ndarray, owner: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Spanning links of one meeting place; whoever is reached leaves the search."""
    while len(prints) > 1:
        frontier, prints, owner = [(prints[0], owner[0])], prints[1:], owner[1:]
        while frontier and len(prints):
            here, own = frontier.pop()
            near = (np.bitwise_count(prints ^ here) <= max_bits) & (owner | own)
            if near.any():
                found = prints[near]
                yield np.full(len(found), here), found
                frontier.extend(zip(found, owner[near], strict=True))
                prints, owner = prints[~near], owner[~near]


def _links(
    segment: np.ndarray, value: np.ndarray, part: np.ndarray, prints: np.ndarray, max_bits: int, segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Verified links within meeting places; rows are sorted by (segment, value, part)."""
    owner = np.zeros(len(prints), bool)
    for number, (first, width) in enumerate(_segments(segments)):
        mask = np.uint64((1 << width) - 1)
        own = ((prints >> np.uint64(first)) & mask) == value.astype(np.uint64)
        owner |= (segment == number) & own
    starts = np.flatnonzero(
        np.r_[True, (value[1:] != value[:-1]) | (segment[1:] != segment[:-1]) | (part[1:] != part[:-1])]
    )
    sizes = np.diff(np.r_[starts, len(prints)])
    left, right = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    group = np.repeat(np.arange(len(starts)), sizes)
    for gap in range(1, SMALL_GROUP):
        a, b = slice(None, -gap or None), slice(gap, None)
        pair = np.flatnonzero((group[a] == group[b]) & small[a] & (owner[a] | owner[b]))
        pair = pair[np.bitwise_count(prints[pair] ^ prints[pair + gap]) <= max_bits]
        left.append(prints[pair])
        right.append(prints[pair + gap])
    for k in np.flatnonzero(sizes > SMALL_GROUP):
        at = slice(starts[k], starts[k] + sizes[k])
        for a, b in _search_outward(prints[at], owner[at], max_bits):
            left.append(a)
            right.append(b)
    return np.concatenate(left), np.concatenate(right)


def fingerprint_links(prints: DataFrame, max_bits: int, segments: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``prints (fingerprint)`` within ``max_bits`` bits.

    Three segments suit up to some hundred million distinct fingerprints; beyond
    that, two segments make larger balls but far fewer chance meetings.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def verified(table: pa.Table) -> pa.RecordBatch:
            segment, value, part, held_prints = (table.column(name).to_numpy() for name in columns)
            a, b = _links(segment, value, part, held_prints.astype(np.int64).view(np.uint64), max_bits, segments)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= CHUNK_ROWS:
                table = pa.Table.from_batches(held)
                place = [table.column(name).to_numpy() for name in columns[:-1]]
                # The last meeting place may go on in the next batch.
                ended = np.flatnonzero(np.any([part != part[-1] for part in place], axis=0))
                if len(ended):
                    cut = int(ended[-1]) + 1
                    yield verified(table.slice(0, cut))
                    held = table.slice(cut).combine_chunks().to_batches()
        if held:
            yield verified(pa.Table.from_batches(held))

    places = _meeting_places(prints, max_bits, segments)
    full = stored(_crowded_places(prints, max_bits, segments, crowded), "crowded_places")
    if full.isEmpty():
        places = places.withColumn("part", F.lit(0).cast("long"))
    else:
        places = _dealt_out(places, full, max_bits, segments)
    columns = ["segment", "value", "part", "fingerprint"]
    by_place = places.select(columns).repartition("segment", "value", "part").sortWithinPartitions("segment", "value", "part")
    return by_place.mapInArrow(search, "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, segments: int) -> DataFrame:
    """``doc_id, body, fingerprint, first``; ``first`` is the ``(doc_id, body)`` that stands for the row's group."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "body"))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(row).alias("least")), "distinct_fingerprints")
    roots = components(fingerprint_links(distinct.select("fingerprint"), max_bits, segments))
    placed = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    named = placed.join(placed.groupBy("root").agg(F.min("least").alias("first")), "root")
    return prints.join(named.select("fingerprint", "first"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """``doc_id, fingerprint (16 hex digits), component_id`` for every row.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own
    included.  Rows repeating an id each keep their own fingerprint.
    """
    return _grouped(docs, shingle_words, max_bits, segments).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """The rows of ``docs`` that stand for their group, with their own columns.

    The document with the smallest id stays, of several texts with that id one.  Rows that
    repeat both id and text stay together; rows without an id are compared with nothing and stay.
    """
    groups = _grouped(docs.where("doc_id IS NOT NULL"), shingle_words, max_bits, segments)
    dropped = groups.where(F.struct("doc_id", "body") != F.col("first")).select("doc_id", "body").distinct()
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(whole_text().cast("binary")).alias("body"),
    )
    return rows.join(dropped, ["doc_id", "body"], "left_anti").select("row.*")
