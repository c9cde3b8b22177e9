"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  New documents are
reduced to one row per digest, anti-joined with the index by sort-merge (the
index side needs no exchange) and only texts never seen before are appended.

Texts are equal when identical after lower-casing A-Z.  Within one delivery the
largest ``doc_id`` of equal texts stays; a text already in the index keeps the
document that brought it first.  Null and empty texts are equal to each other.  An
empty delivery adds nothing.  Rows repeating both id and text are copies of one
document: each counts in the group's size, and :func:`unique_documents` keeps one.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.documents import remembered, stored, whole_text
from claimlens.session import job_folder

LEAST_BUCKETS = 16
#: Texts for which a new index has one bucket; about 80 MB.
BUCKET_TEXTS = 1_000_000


def normalised(text: Column) -> Column:
    """Lower-case A-Z only; pure ASCII texts take the fast path of ``lower``."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the normalised text."""
    return F.sha2(normalised(text).cast("binary"), 256)


class DigestIndex:
    """A digest table under ``path``; opening an existing path continues it, with the buckets it was made with."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None) -> None:
        self.spark, self.buckets = spark, remembered(spark, f"{path}/settings", "buckets", buckets, LEAST_BUCKETS)
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}/entries'"
        )

    def entries(self) -> DataFrame:
        """Every indexed text: its digest and the document that stands for it."""
        return self.spark.table(self.table)

    def append(self, digests: DataFrame) -> None:
        """Index the texts of ``digests (doc_id, digest)`` that the index lacks."""
        groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        fresh = groups.join(self.entries().hint("merge"), "digest", "left_anti")
        fresh.repartition(self.buckets, "digest").write.insertInto(self.table)


def document_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest)`` of every row, stored so that texts are hashed once."""
    return stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest(whole_text()).alias("digest")),
        "document_digests",
    )


def exact_groups(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` to the index and say for every row which document stands for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  ``group_size`` counts
    the delivery's rows with the text.  The last join has one row per digest on one side,
    stored first: it deals out both sides itself, so adaptive execution can split a
    digest that a third of all rows share.
    """
    digests = document_digests(docs)
    index.append(digests)
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    groups = stored(sizes.join(index.entries(), "digest"), "digest_groups")
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def unique_documents(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns; one row for each new text."""
    before = stored(index.entries().select("digest"), "indexed_digests")
    index.append(document_digests(docs))
    added = index.entries().join(before, "digest", "left_anti")
    # As text, a missing id joins like any other and both steps below share one exchange.
    as_key = F.coalesce(F.col("id").cast("string"), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("row"), digest(whole_text()).alias("digest"), F.col("doc_id").cast("long").alias("id")
    ).select("row", "digest", as_key.alias("id"))
    keep = added.select("digest", F.col("keep_id").alias("id")).select("digest", as_key.alias("id"))
    return rows.join(keep, ["digest", "id"], "left_semi").dropDuplicates(["digest", "id"]).select("row.*")


def new_index(spark: SparkSession, expected_texts: int = 0) -> DigestIndex:
    """An empty index in the shared folder, with buckets for ``expected_texts``."""
    return DigestIndex(spark, job_folder(spark, "digest_index"), max(LEAST_BUCKETS, -(-expected_texts // BUCKET_TEXTS)))
