"""Corpus jobs over the documents table: ``job(spark, base_dir, **params) -> DataFrame``.

Tokenizer files are read from the folder ``tokenizers``, which defaults to the one named
by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import (
    byte_bpe,
    digest_index,
    language,
    line_index,
    packing,
    passages,
    quality,
    secret_scan,
    simhash,
    verbatim,
    whitening,
    window_lm,
)
from claimlens.llm.documents import read_documents


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    """Path of a tokenizer file."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in each document, by rule and place."""
    return secret_scan.secret_report(read_documents(spark, base_dir))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizers: str | None = None, width: int = 4096) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return packing.pack(read_documents(spark, base_dir), tokenizer_file("word_bpe_49k.json", tokenizers), width)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_documents(spark, base_dir), shingle_words=4, max_bits=4)


def repeated_passage_removal(spark: SparkSession, base_dir: str, window: int = 35) -> DataFrame:
    """How many words of each document lie in repeated passages, and a digest of the rest."""
    return passages.remove_passages(read_documents(spark, base_dir), window).drop("kept_text")


def byte_bpe_tokens(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    return byte_bpe.encode_and_decode(read_documents(spark, base_dir), ranks).drop("ids")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well a masked language model of the corpus predicts each document."""
    docs = read_documents(spark, base_dir)
    return window_lm.score(docs, window_lm.train(docs))


def shared_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines of each document are boilerplate that many documents share, and a digest of the rest."""
    return line_index.drop_shared_lines(read_documents(spark, base_dir), line_index.new_index(spark)).drop("kept_text")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by id, never used for training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, predicted from its text."""
    docs = read_documents(spark, base_dir)
    found = language.identify(docs, language.train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stands for each text, ignoring the case of A-Z."""
    docs = read_documents(spark, base_dir)
    return digest_index.exact_groups(docs, digest_index.new_index(spark, docs.count()))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts that describe each text, and whether it passes the quality rules."""
    return quality.judge(read_documents(spark, base_dir))


def whitened_embeddings(spark: SparkSession, base_dir: str, components: int = 8) -> DataFrame:
    """Each embedding's whitened value along the components of most variance."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector")
    )
    rows = whitening.component_rows(whitening.whiten(vectors, components)).withColumnRenamed("id", "vec_id")
    # Beyond about three million unit vectors the exact deviation may not fit a long; it is null there.
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))


def benchmark_contamination(spark: SparkSession, base_dir: str, window: int = 10) -> DataFrame:
    """How much of each document repeats benchmark items word for word, and which items."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return verbatim.contamination(read_documents(spark, base_dir), items, window)
