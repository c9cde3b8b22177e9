"""Incremental, reversible removal of lines that many documents share.

The index says of each (line, document) whether the document has the line now.  The
reference table is append-only: +1 where a document gains a line, -1 where it loses one,
and nothing where a delivery or a deletion changes nothing, so a document delivered twice
and deleted once is gone, and deleting one that was never there does no harm.

Lines are dealt to shards, each with cuckoo filters of the lines that some document has.
New lines are first held against their shard's filters, and only those that may be known
are looked up in the reference table.  When the lines outgrow the shards, the filters are
built anew from the table with more of them, so what one task holds stays bounded.

A line's key is the line without white space at its ends, A-Z lower-cased; keys shorter
than ``min_chars`` code points are never dropped.  A key found in ``min_docs`` documents or
more loses all its lines except in the document with the largest id holding it.
Null and empty texts are one empty line.  Rows repeating an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.documents import remembered, slices, stored, texts
from claimlens.session import job_folder

MIN_CHARS = 20
MIN_DOCS = 3
#: Distinct lines that a shard is made for; it may hold twice as many before the shards are dealt anew.
SHARD_LINES = 250_000
LEAST_SHARDS = 16


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest by which equal lines meet, or None for a line too short to drop."""
    key = line.strip().lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


class CuckooFilter:
    """Approximate set of digests in tables of fixed size; a full table is followed by another.

    Each digest has a 16-bit fingerprint in one of two buckets of four slots.  It may
    claim a digest that it does not hold, never miss one that it does.
    """

    BUCKETS = 1 << 13
    SLOTS = 4
    KICKS = 200

    def __init__(self, data: bytes = b"") -> None:
        self.tables = np.frombuffer(data, "<u2").reshape(-1, self.BUCKETS, self.SLOTS).copy()

    def to_bytes(self) -> bytes:
        return self.tables.astype("<u2").tobytes()

    @classmethod
    def places(cls, digests: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint and first bucket of each digest."""
        halves = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
        return (halves[:, 0] % 65_535 + 1).astype(np.int64), (halves[:, 1] % cls.BUCKETS).astype(np.int64)

    @classmethod
    def other(cls, bucket: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
        """The second bucket, given the first, and the other way round."""
        return bucket ^ (fingerprint * 0x5BD1 % cls.BUCKETS)

    def contains(self, digests: list[bytes]) -> np.ndarray:
        fingerprint, bucket = self.places(digests)
        found = np.zeros(len(digests), bool)
        for table in self.tables:
            for place in (bucket, self.other(bucket, fingerprint)):
                found |= (table[place] == fingerprint[:, None]).any(axis=1)
        return found

    def insert(self, digests: list[bytes]) -> None:
        """Add digests that are not in the filter."""
        fingerprint, bucket = self.places(digests)
        while len(fingerprint):
            if len(self.tables):
                fingerprint, bucket = self._settle(self.tables[-1], fingerprint, bucket)
            if len(fingerprint):
                self.tables = np.concatenate([self.tables, np.zeros((1, self.BUCKETS, self.SLOTS), self.tables.dtype)])

    def _settle(self, table: np.ndarray, fingerprint: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place as many as fit; return what is left without a slot."""
        for kick in range(self.KICKS):
            for _ in range(2):
                for slot in range(self.SLOTS):
                    free = np.flatnonzero(table[bucket, slot] == 0)
                    chosen = free[np.unique(bucket[free], return_index=True)[1]]
                    table[bucket[chosen], slot] = fingerprint[chosen]
                    fingerprint, bucket = np.delete(fingerprint, chosen), np.delete(bucket, chosen)
                bucket = self.other(bucket, fingerprint)
            if not len(fingerprint) or np.count_nonzero(table) > 0.95 * table.size:
                break
            # One newcomer for each bucket takes a slot; its holder moves to its other bucket.
            chosen = np.unique(bucket, return_index=True)[1]
            slot = kick % self.SLOTS
            evicted = table[bucket[chosen], slot].astype(np.int64)
            table[bucket[chosen], slot] = fingerprint[chosen]
            fingerprint[chosen] = evicted
            bucket[chosen] = self.other(bucket[chosen], evicted)
        return fingerprint, bucket

    def delete(self, digests: list[bytes]) -> None:
        """Remove digests that are in the filter."""
        for fingerprint, bucket in zip(*self.places(digests), strict=True):
            for table in self.tables:
                for place in (bucket, self.other(bucket, fingerprint)):
                    held = np.flatnonzero(table[place] == fingerprint)
                    if len(held):
                        table[place, held[0]] = 0
                        break
                else:
                    continue
                break


def document_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(line, doc_id)``: the digest of each line long enough, once for each row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bodies in slices(batches):
            found = [{line_key(line, min_chars) for line in body.split(b"\n")} - {None} for body in bodies]
            lines = [line for held in found for line in held]
            owners = [doc_id for doc_id, held in zip(ids, found, strict=True) for _ in held]
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()), pa.array(owners, pa.int64())], ["line", "doc_id"])

    return texts(docs).mapInArrow(run, "line binary, doc_id long")


def _same_reference(a: DataFrame, b: DataFrame) -> Column:
    return (a["line"] == b["line"]) & a["doc_id"].eqNullSafe(b["doc_id"])


class LineIndex:
    """References and filters under ``path``; opening an existing path continues it."""

    REFERENCES = "line binary, doc_id long, change int"
    #: ``shards`` is how many there were; rows with fewer than the most are out of date.
    FILTERS = "shards long, shard long, version long, n_lines long, filter binary"

    def __init__(
        self, spark: SparkSession, path: str, min_chars: int | None = None, shard_lines: int = SHARD_LINES
    ) -> None:
        self.spark, self.path, self.shard_lines = spark, path, shard_lines
        self.min_chars = remembered(spark, f"{path}/settings", "min_chars", min_chars, MIN_CHARS)
        for name, schema in (("references", self.REFERENCES), ("filters", self.FILTERS)):
            spark.createDataFrame([], schema).write.mode("append").parquet(f"{path}/{name}")

    def changes(self) -> DataFrame:
        """Every change ever made: +1 for a line that a document gained, -1 for one it lost."""
        return self.spark.read.schema(self.REFERENCES).parquet(f"{self.path}/references")

    def references(self, lines: DataFrame | None = None) -> DataFrame:
        """``(line, doc_id)`` of every line that a document has now, or of those among ``lines (line)``."""
        changes = self.changes() if lines is None else self.changes().join(lines.select("line"), "line", "left_semi")
        return changes.groupBy("line", "doc_id").agg(F.sum("change").alias("n")).where("n > 0").drop("n")

    def _filter_rows(self) -> DataFrame:
        return self.spark.read.schema(self.FILTERS).parquet(f"{self.path}/filters")

    def _filters(self, shards: int) -> DataFrame:
        """The latest filters of each of ``shards`` shards."""
        latest = F.max_by(F.struct("version", "n_lines", "filter"), "version").alias("latest")
        return self._filter_rows().where(F.col("shards") == shards).groupBy("shard").agg(latest).select("shard", "latest.*")

    def shards(self) -> int:
        """How many shards the index has; 0 before the first line."""
        return self._filter_rows().agg(F.max("shards")).first()[0] or 0

    @staticmethod
    def _dealt(lines: DataFrame, shards: int) -> DataFrame:
        return lines.select(F.pmod(F.xxhash64("line"), F.lit(shards)).alias("shard"), "line")

    def _room_for(self, new_lines: int) -> int:
        """The number of shards, after making more if ``new_lines`` would crowd those there are."""
        shards = self.shards()
        held = self._filters(shards).agg(F.sum("n_lines")).first()[0] or 0
        if shards and held + new_lines <= 2 * self.shard_lines * shards:
            return shards
        more = max(LEAST_SHARDS, 2 * shards, -(-(held + new_lines) // self.shard_lines))
        if held:
            self._change_filters(self.references().select("line").distinct(), more, insert=True)
        return more

    def _maybe_known(self, lines: DataFrame, shards: int) -> DataFrame:
        """Those of distinct ``lines (line)`` that their shard's filters may hold.

        A line counts once here, however many documents have it.
        """

        def probe(lines: pa.Table, held: pa.Table) -> pa.Table:
            digests = lines.column("line").to_pylist()
            if not digests or not held.num_rows:
                return lines.select(["line"]).slice(0, 0)
            return lines.select(["line"]).filter(pa.array(CuckooFilter(held.column("filter")[0].as_py()).contains(digests)))

        by_shard = self._filters(shards).groupBy("shard")
        return self._dealt(lines, shards).groupBy("shard").cogroup(by_shard).applyInArrow(probe, "line binary")

    def _change_filters(self, lines: DataFrame, shards: int, insert: bool) -> None:
        """Insert distinct ``lines (line)`` that no document had before, or delete those that none has now."""

        def change(key: tuple, lines: pa.Table, held: pa.Table) -> pa.Table:
            filters = CuckooFilter(held.column("filter")[0].as_py() if held.num_rows else b"")
            version, n_lines = (held.column(name)[0].as_py() if held.num_rows else 0 for name in ("version", "n_lines"))
            digests = lines.column("line").to_pylist()
            if digests:
                (filters.insert if insert else filters.delete)(digests)
            n_lines += len(digests) if insert else -len(digests)
            row = {"shards": shards, "shard": key[0].as_py(), "version": version + 1, "n_lines": n_lines}
            return pa.Table.from_pylist([{**row, "filter": filters.to_bytes()}])

        by_shard = self._filters(shards).groupBy("shard")
        dealt = self._dealt(lines, shards).groupBy("shard")
        changed = stored(dealt.cogroup(by_shard).applyInArrow(change, self.FILTERS), "line_filters")
        changed.write.mode("append").parquet(f"{self.path}/filters")

    def _append(self, references: DataFrame, change: int) -> None:
        changes = references.select("line", "doc_id", F.lit(change).alias("change"))
        changes.write.mode("append").parquet(f"{self.path}/references")

    def insert(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add documents; what the index already has of them stays as it is.

        Returns their ``(line, doc_id)`` and, for each of the lines, ``(line, n_docs, keeper)``
        over the whole index; ``keeper`` is the largest id of a document that has the line.
        """
        lines = stored(document_lines(docs, self.min_chars).distinct(), "document_lines")
        summary = (F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
        own = stored(lines.groupBy("line").agg(*summary), "line_counts")
        shards = self._room_for(own.count())
        before = stored(self.references(self._maybe_known(own.select("line"), shards)), "earlier_lines")
        # Filters first: a line that they hold and no document has costs a look-up, the other way round it would be missed.
        self._change_filters(own.select("line").join(before, "line", "left_anti"), shards, insert=True)
        self._append(lines.join(before, _same_reference(lines, before), "left_anti"), 1)
        others = before.join(lines, _same_reference(before, lines), "left_anti")
        both = own.union(others.groupBy("line").agg(*summary))
        counts = both.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))
        return lines, counts

    def delete(self, docs: DataFrame) -> None:
        """Take the lines of ``docs`` out of the documents with their ids; lines they do not have are passed over."""
        lines = stored(document_lines(docs, self.min_chars).distinct(), "document_lines")
        before = stored(self.references(lines.select("line").distinct()), "earlier_lines")
        lost = stored(before.join(lines, _same_reference(before, lines), "left_semi"), "lost_lines")
        left = before.join(lost, _same_reference(before, lost), "left_anti")
        self._append(lost, -1)
        self._change_filters(lost.select("line").distinct().join(left, "line", "left_anti"), self.shards(), insert=False)


def drop_shared_lines(docs: DataFrame, index: LineIndex, min_docs: int = MIN_DOCS) -> DataFrame:
    """Add ``docs`` to the index and take the lines out of them that too many documents share.

    Returns ``doc_id, n_lines, n_dropped, kept_sha256, kept_text`` for every row.
    """
    min_chars = index.min_chars
    lines, counts = index.insert(docs)
    # Stored, so that the join deals out both sides itself and can split a line that very many documents have.
    shared = stored(counts.where(F.col("n_docs") >= min_docs), "shared_lines")
    dropped = (
        lines.join(shared, "line")
        .where("NOT doc_id <=> keeper")
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("dropped"))
        .withColumnRenamed("doc_id", "owner")
    )
    rows = texts(docs).join(dropped, F.col("doc_id").eqNullSafe(F.col("owner")), "left")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bodies, drops in slices(batches):
            out = []
            for doc_id, body, drop in zip(ids, bodies, drops, strict=True):
                lines, gone = body.split(b"\n"), set(drop or ())
                kept = [line for line in lines if line_key(line, min_chars) not in gone] if gone else lines
                text = b"\n".join(kept)
                out.append((doc_id, len(lines), len(lines) - len(kept), sha256(text).hexdigest(), text))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), kinds, strict=True)],
                ["doc_id", "n_lines", "n_dropped", "kept_sha256", "kept_text"],
            )

    return (
        rows.select("doc_id", "text", "dropped")
        .mapInArrow(run, "doc_id long, n_lines long, n_dropped long, kept_sha256 string, kept_text binary")
        .withColumn("kept_text", F.col("kept_text").cast("string"))
    )


def new_index(spark: SparkSession) -> LineIndex:
    """An empty index in the shared folder."""
    return LineIndex(spark, job_folder(spark, "line_index"))
