"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept, and its result is written as
Parquet and read again, so a lost executor or a failed stage never costs the stages
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import digest_index, jobs, language, packing, secret_scan, simhash
from claimlens.llm.documents import read_documents, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones have; those without letters go.

    When no document is labelled, only those without letters go.
    """
    network = language.train(docs.where(~jobs.held_out()))
    return language.known_language(docs, network)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return digest_index.unique_documents(docs, digest_index.new_index(spark, docs.count()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near copies."""
    return simhash.one_per_group(docs, shingle_words=4, max_bits=4)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their credentials masked and their lengths counted anew."""
    masked = secret_scan.mask_secrets(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        return masked.withColumn("n_chars", F.char_length("text").cast(kind)).select(docs.columns)
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens."""
    return packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact de-duplication", drop_exact_copies),
    ("near de-duplication", drop_near_copies),
    ("secret masking", mask_credentials),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
