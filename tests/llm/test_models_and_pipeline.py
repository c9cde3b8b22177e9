"""Learned operators on texts they have not seen, and all operators and the pipeline on odd and empty tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimlens.llm import jobs, language, window_lm

#: Invented languages for these tests: each has letters of its own.
ALPHABETS = {"aa": "abcdefg", "bb": "klmnopq", "cc": "éèêßüöä"}


def made_up_documents(copies: int = 0) -> list[tuple]:
    """``(doc_id, text, lang)`` in invented languages, and copies of one text of the first."""
    rng = random.Random(3)
    out = []
    for lang, letters in ALPHABETS.items():
        for _ in range(60):
            words = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(rng.randint(5, 200))]
            out.append((len(out), " ".join(words), lang))
    return out + [(len(out) + i, out[0][1], "aa") for i in range(copies)]


def test_language_of_unseen_documents(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, lang string")
    network = language.train(docs.where(~jobs.held_out()))
    unseen = docs.where(jobs.held_out())
    judged = language.identify(unseen, network).join(unseen.select("doc_id", "lang"), "doc_id").collect()
    assert len(judged) > 20
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.95 * len(judged)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !?"), (4, "5½ ² Ⅷ")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identify(odd, network).collect()} == {("und", 0.0)}


def test_language_sample_counts_copies_once(spark):
    docs = spark.createDataFrame(made_up_documents(copies=500), "doc_id long, text string, lang string")
    sample = language.training_sample(docs, rows_per_language=40).groupBy("lang").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("h").alias("texts")
    )
    found = {r.lang: (r.rows, r.texts) for r in sample.collect()}
    assert found.keys() == ALPHABETS.keys()
    assert all(rows == texts <= 40 for rows, texts in found.values())
    assert found["bb"] == found["cc"] == (40, 40)


def test_language_sample_is_full_beside_any_number_of_copies(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, lang string")
    copies = spark.range(200_000).selectExpr("id + 1000 AS doc_id", "'a copied text' AS text", "'aa' AS lang")
    sample = language.training_sample(docs.union(copies), rows_per_language=40).groupBy("lang").count().collect()
    assert {r.lang: r["count"] for r in sample} == dict.fromkeys(ALPHABETS, 40)


def test_documents_without_any_label_stay(spark):
    rows = [(1, "Some words", None), (2, None, None), (3, "12 34 !?", None), (4, "é", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_language_model_prefers_the_order_it_has_seen(spark):
    rng = random.Random(4)
    ring = [f"w{i}" for i in range(30)]  # each word is always followed by the next one
    bodies = [" ".join(ring[(start + i) % 30] for i in range(100)) for start in rng.choices(range(30), k=60)]
    mixed = [" ".join(rng.sample(body.split(), 100)) for body in bodies[:10]]
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, text string")
    model = window_lm.train(docs)
    unseen = spark.createDataFrame([*enumerate([*bodies[:10], *mixed]), (20, None)], "doc_id long, text string")
    scores = {r.doc_id: r for r in window_lm.score(unseen, model).collect()}
    ordered, shuffled = (sum(scores[i].mean_log_likelihood for i in part) / 10 for part in (range(10), range(10, 20)))
    assert ordered > -0.5 and shuffled < ordered - 1
    assert (scores[20].n_tokens, scores[20].log_likelihood, scores[20].mean_log_likelihood) == (0, 0.0, None)


def test_language_model_tells_apart_equally_frequent_words(spark):
    rng = random.Random(7)
    triples = [(f"a{i}", f"b{i}", f"c{i}") for i in range(300)]  # the outer words tell the one between them
    bodies = [" ".join(" ".join(t) for t in rng.sample(triples, 50)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, text string")
    model = window_lm.train(docs)
    right = [" ".join(t) for t in triples]
    wrong = [f"a{i} b{(i + 7) % 300} c{i}" for i in range(300)]
    unknown = [f"a{i} unknown{i} c{i}" for i in range(300)]
    unseen = spark.createDataFrame(list(enumerate(right + wrong + unknown)), "doc_id long, text string")
    scores = {r.doc_id: r.log_likelihood for r in window_lm.score(unseen, model).collect()}
    assert sum(scores[i] > scores[300 + i] + 2 for i in range(300)) > 290
    assert sum(scores[i] > scores[600 + i] + 2 for i in range(300)) > 290


JOBS = [
    jobs.document_secrets,
    jobs.packed_sequences,
    jobs.near_duplicate_groups,
    jobs.repeated_passage_removal,
    jobs.byte_bpe_tokens,
    jobs.language_model_scores,
    jobs.shared_line_removal,
    jobs.document_languages,
    jobs.exact_duplicate_groups,
    jobs.document_quality,
    corpus_pipeline.run,
]
