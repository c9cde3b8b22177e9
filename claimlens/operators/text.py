"""Text to table: blank-line blocks of documents and the ICD-10 codes listed in them.

Everything runs inside Spark's array functions: a document's text is split
into blocks, each block into cleaned lines, and codes are found with a Java
regular expression.  Work is per document, so it scales with the number of
partitions of the document table; only documents that come as single pages are
shuffled, to join their pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blocks are separated by two or more newlines.
BLOCK_SEPARATOR = r"\n{2,}"

# White space removed from both ends of a line: the Unicode White_Space
# characters plus the four ASCII information separators (0x1C-0x1F), the set
# that Python's str.strip removes.
LINE_SPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE = rf"^{LINE_SPACE_CLASS}+|{LINE_SPACE_CLASS}+$"

# An ICD-10-shaped code on word boundaries: a capital letter other than U,
# two digits, then optionally a dot and one to four digits or capitals.
# Word characters are Unicode letters, numbers and the underscore.
_WORD = r"[\p{L}\p{N}_]"
ICD10_CODE = rf"(?<!{_WORD})[A-TV-Z]\p{{Nd}}{{2}}(?:\.[0-9A-Z]{{1,4}})?(?!{_WORD})"


def joined_pages(pages: DataFrame) -> DataFrame:
    """(doc_id, text): each document's pages in order, joined by a newline; a repeated page counts once."""
    ordered = F.sort_array(F.collect_set(F.struct("page", "text")))
    return pages.groupBy("doc_id").agg(F.array_join(F.transform(ordered, lambda p: p["text"]), "\n").alias("text"))


def _clean_lines(block: Column) -> Column:
    lines = F.transform(F.split(block, "\n"), lambda line: F.regexp_replace(line, _EDGE, ""))
    return F.filter(lines, lambda line: line != "")


def blocks(text: Column) -> Column:
    """array<array<string>>: the non-empty blocks of a text, each as its cleaned lines."""
    parts = F.transform(F.split(text, BLOCK_SEPARATOR), _clean_lines)
    return F.filter(parts, lambda lines: F.size(lines) > 0)


def text_blocks(documents: DataFrame) -> DataFrame:
    """(doc_id, block, heading, body): blocks numbered among those that keep a line."""
    exploded = documents.where(F.col("text").isNotNull()).select(
        "doc_id", F.posexplode(blocks(F.col("text"))).alias("block", "lines")
    )
    return exploded.select(
        "doc_id",
        F.col("block").cast("int"),
        F.col("lines")[0].alias("heading"),
        F.slice(F.col("lines"), 2, F.greatest(F.size(F.col("lines")) - 1, F.lit(0))).alias("body"),
    )


def body_codes(body: Column) -> Column:
    """Distinct ICD-10-shaped codes in the body lines, sorted by code point."""
    found = F.flatten(F.transform(body, lambda line: F.regexp_extract_all(line, F.lit(ICD10_CODE), 0)))
    return F.array_sort(F.array_distinct(found))


def code_dictionary(documents: DataFrame) -> DataFrame:
    """(doc_id, block, Condition, ICD_10_Codes) for every block whose body names a code.

    Here ``block`` is the block's position among all parts of the split
    text, counting parts that hold no line, so it points back into the
    document as delivered.
    """
    parts = documents.where(F.col("text").isNotNull()).select(
        "doc_id", F.posexplode(F.split(F.col("text"), BLOCK_SEPARATOR)).alias("block", "part")
    )
    lines = parts.select("doc_id", F.col("block").cast("int"), _clean_lines(F.col("part")).alias("lines")).where(
        F.size("lines") > 0
    )
    body = F.slice(F.col("lines"), 2, F.greatest(F.size(F.col("lines")) - 1, F.lit(0)))
    codes = lines.select("doc_id", "block", F.col("lines")[0].alias("heading"), body_codes(body).alias("codes"))
    return codes.where(F.size("codes") > 0).select(
        "doc_id",
        "block",
        F.col("heading").alias("Condition"),
        F.array_join("codes", ", ").alias("ICD_10_Codes"),
    )


def write_code_dictionary(table: DataFrame, path: str) -> None:
    """Write the code dictionary as CSV with a header; fields with commas or quotes are quoted."""
    table.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"').csv(path)
