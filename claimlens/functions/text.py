"""Text cleaning and printed-list parsing on Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, as a regex class that
# Java and RE2 both read the same way.
UNICODE_SPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE_SPACE = rf"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"

# A single- or double-quoted item inside a printed list such as "['a' None "b's"]".
QUOTED_ITEM = r"""'[^']*'|"[^"]*\""""

# The mis-encoded possessive left on two disease names by an upstream export.
MISENCODED_POSSESSIVE = "â€™s"
REPAIRED_DISEASES = ("Alzheimer", "Parkinson")


def trim_unicode(c: Column) -> Column:
    """Strip Unicode white space (tabs and no-break spaces too) from both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalized(c: Column) -> Column:
    """Trimmed and lower-cased, for label comparisons that ignore case and padding."""
    return F.lower(trim_unicode(c))


def parse_label_list(c: Column) -> Column:
    """Items of a printed list column: the quoted strings, quotes removed.

    Bare ``None``, unquoted text, ``[]``, the text ``None`` and NULL give an
    empty array.  An item keeps its case, padding and inner apostrophes.
    """
    matches = F.regexp_extract_all(c, F.lit(QUOTED_ITEM), 0)
    items = F.transform(matches, lambda m: F.substring(m, 2, F.length(m) - 2))
    return F.coalesce(items, F.array().cast("array<string>"))


def repair_disease_name(c: Column) -> Column:
    """Cut the mis-encoded possessive after Alzheimer and Parkinson."""
    out = c
    for name in REPAIRED_DISEASES:
        out = F.replace(out, F.lit(name + MISENCODED_POSSESSIVE), F.lit(name))
    return out


def status_kept(status: Column) -> Column:
    """The claim-status test: drop a row only when its status is exactly 'Rejected'."""
    return ~status.eqNullSafe(F.lit("Rejected"))
