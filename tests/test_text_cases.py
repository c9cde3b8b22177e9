"""Text blocks and condition codes of made-up documents, with the expected rows written out."""

import csv
from pathlib import Path

from claimlens.operators import text as X

# Invented for the test: a heading with a code, lower-case codes, blank and white-space-only blocks.
DOCUMENTS = [
    ("a", "Gout\nM10.9 and M10.00\n\n\nAnaemia D50\nseen: D50.9, D50.0; d51.0\n"),
    ("b", "\n\n  Gallstones  \n\tK80.2 \n \n\n\n \t \n\nLone heading"),
    ("c", None),
    ("d", ""),
]


def test_text_blocks(spark):
    found = X.text_blocks(spark.createDataFrame(DOCUMENTS, "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.block, r.heading, tuple(r.body)) for r in found) == [
        ("a", 0, "Gout", ("M10.9 and M10.00",)),
        ("a", 1, "Anaemia D50", ("seen: D50.9, D50.0; d51.0",)),
        ("b", 0, "Gallstones", ("K80.2",)),
        ("b", 1, "Lone heading", ()),
    ]


def test_code_dictionary(spark):
    found = X.code_dictionary(spark.createDataFrame(DOCUMENTS, "doc_id string, text string")).collect()
    assert sorted(tuple(r) for r in found) == [
        ("a", 0, "Gout", "M10.00, M10.9"),
        ("a", 1, "Anaemia D50", "D50.0, D50.9"),
        ("b", 1, "Gallstones", "K80.2"),
    ]


def test_code_dictionary_file_quotes_commas_and_quotes(spark, scratch):
    from claimlens.jobs.text import code_dictionary_extraction

    # Invented for the test: a heading that holds both a comma and quotes.
    text = 'Gout, the "rich" disease\nM10.9 and M10.00'
    pages = spark.createDataFrame([("a", 1, text)], "doc_id string, page long, text string")
    pages.write.parquet(f"{scratch}/guideline_pages.parquet")
    returned = code_dictionary_extraction(spark, scratch, output=f"{scratch}/codes").collect()
    lines = [row for part in Path(scratch, "codes").glob("*.csv") for row in csv.reader(part.open(newline=""))]
    expected = ["a", "0", 'Gout, the "rich" disease', "M10.00, M10.9"]
    assert lines == [["doc_id", "block", "Condition", "ICD_10_Codes"], expected]
    assert [[str(value) for value in row] for row in returned] == [expected]


def test_code_dictionary_joins_the_pages_of_a_guideline(spark, scratch):
    from claimlens.jobs.text import code_dictionary_extraction

    # Invented for the test: unordered pages, one of them repeated, and a block that runs over a page end.
    pages = [("a", 10, "K80.2"), ("a", 2, "D50.0\n\nGallstones\f"), ("a", 1, "Anaemia\nD50.9"), ("a", 2, "D50.0\n\nGallstones\f")]
    pages += [("b", 1, None), ("b", 2, "Gout\nM10.9")]
    table = spark.createDataFrame(pages, "doc_id string, page long, text string").repartition(3)
    table.write.parquet(f"{scratch}/guideline_pages.parquet")
    found = code_dictionary_extraction(spark, scratch, output=f"{scratch}/codes").collect()
    assert sorted(tuple(r) for r in found) == [
        ("a", 0, "Anaemia", "D50.0, D50.9"),
        ("a", 1, "Gallstones", "K80.2"),
        ("b", 0, "Gout", "M10.9"),
    ]


def test_long_adherence_payloads(spark):
    from claimlens.operators.feeds import payload_parses, payload_records

    record = "{'drug': 'made up', 'ratio': 0.5, 'on': True}"
    whole = "[" + ", ".join([record] * 10_000) + "]"
    df = spark.createDataFrame([(1, whole), (2, whole[:-20])], "id int, payload string")
    parsed = {r.id: r.ok for r in df.select("id", payload_parses(df.payload).alias("ok")).collect()}
    assert parsed == {1: True, 2: False}
    assert len(df.where("id = 1").select(payload_records(df.payload).alias("r")).first().r) == 10_000


def test_readable_files_in_odd_folders_are_not_rejected(spark, scratch):
    from claimlens.sources.ingest import arrow_uri, footers

    folder = f"{scratch}/a b%20c"
    spark.range(3).write.parquet(folder)
    assert footers(spark, folder).where("error IS NOT NULL").count() == 0
    assert footers(spark, folder).count() > 0
    assert arrow_uri("s3a://bucket/x y.parquet") == "s3://bucket/x%20y.parquet"
    assert arrow_uri("dbfs:/mnt/x.parquet") == "file:///dbfs/mnt/x.parquet"
