r"""Finding credentials in documents through a trigram index.

For each rule's regular expression a Boolean query over trigrams is derived: any match
must contain all trigrams of one of the query's alternatives.  The inverted index lists,
for every trigram some rule asks for, the documents containing it; intersecting the
lists leaves a rule's candidates, and only those are searched with the expression.
Rules without mandatory trigrams search every document.

Spans are leftmost and non-overlapping for each rule, in code points, end exclusive.
Null and empty texts have none.  Rows repeating an id are searched one by one.
"""

from __future__ import annotations

import re._constants as ops
import re._parser as parser
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.documents import stored, whole_text

#: Alternatives of literal text followed through an expression before it is cut.
MOST_LITERALS = 64
SPANS = "array<struct<from:int,order:int,to:int,kind:string>>"
#: Code points of the blocks into which a text is cut for masking.
BLOCK = 1024


@dataclass(frozen=True)
class Rule:
    """An expression; a match counts if its ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: In the order in which spans at the same start are listed.
BASE_RULES = (
    Rule(
        "assign",
        r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Between the lines of a key: white space, quotation marks of code or mail, escaped line breaks.
_KEY_BREAK = r"(?:[\s>|\"',]|\\+[nrt])*+"
#: A key reaches from its BEGIN line to its END line.  Where no END line follows, it is the encryption
#: headers and then all that is long, or alone on its line, and made of base64 characters only.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_KEY_BREAK}(?:Proc-Type|DEK-Info):\x20*[A-Za-z0-9,-]+)*+"
    rf"(?:{_KEY_BREAK}(?:[A-Za-z0-9+/]{{20,}}+|[A-Za-z0-9+/]++(?==*[\x20\t\r\"',]*(?:[\n\\]|$)))=*)*+)"
)
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}"),
)


def _part(op: object, value: object) -> tuple[list[list[str]], bool]:
    """As :func:`_clauses`, for one element of an expression."""
    if op is ops.LITERAL:
        return [[chr(value).lower()]], True
    if op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
        return [[chr(code).lower() for _, code in value]], True
    if op is ops.SUBPATTERN:
        return _clauses(value[3])
    if op is ops.BRANCH:
        parts = [_clauses(branch) for branch in value[1]]
        if all(exact for _, exact in parts):
            return [[text for clauses, _ in parts for text in clauses[0]]], True
    if op is ops.MAX_REPEAT and value[:2] == (0, 1):
        clauses, exact = _clauses(value[2])
        if exact:
            return [[*clauses[0], ""]], True
    return [], False


def _clauses(tree: object) -> tuple[list[list[str]], bool]:
    """Lists of texts; a match contains one text of each.  True if a match is just one text of a single list."""
    clauses: list[list[str]] = []
    current, exact = [""], True
    for op, value in tree:
        inner, known = _part(op, value)
        if known and len(inner[0]) * len(current) <= MOST_LITERALS:
            current = [a + b for a, b in product(current, inner[0])]
        else:
            clauses += [current, *inner]
            current, exact = [""], False
    return [*clauses, current], exact


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which any match contains; empty: no trigram is sure."""
    best: list[frozenset[str]] = []
    for clause in _clauses(parser.parse(pattern))[0]:
        sets = {frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in clause}
        if frozenset() not in sets:
            least = [s for s in sets if not any(other < s for other in sets)]
            # The clause asking for the most trigrams leaves the fewest candidates.
            if not best or min(map(len, least)) > min(map(len, best)):
                best = least
    return sorted(best, key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """``(trigram, doc_id)`` for each of ``trigrams`` a document's lower-cased text contains, sorted by trigram."""
    lowered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower(whole_text()).alias("text"))
    found = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lowered.select(F.explode(found).alias("trigram"), "doc_id").distinct().sortWithinPartitions("trigram")


def candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``(doc_id, kinds)``: for each document, the rules whose query its trigrams meet."""
    terms = [
        (kind, number, len(wanted), trigram)
        for kind, alternatives in queries.items()
        for number, wanted in enumerate(alternatives)
        for trigram in sorted(wanted)
    ]
    asked = postings.sparkSession.createDataFrame(terms, "kind string, alternative int, size int, trigram string")
    met = (
        postings.join(F.broadcast(asked), "trigram")  # one row for each trigram of the rules
        .groupBy("doc_id", "kind", "alternative", "size")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n = size")
    )
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _lengths(parts: Column) -> Column:
    return F.transform(parts, lambda part: F.char_length(part))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it; ``combine`` is associative.

    Every pass looks back twice as far as the one before, so an array of n values takes
    log2(n) passes and is never copied value by value.
    """

    def look_back(held: Column, power: Column) -> Column:
        step = F.pow(F.lit(2), power).cast("int")
        return F.transform(held, lambda value, i: F.when(i >= step, combine(value, F.get(held, i - step))).otherwise(value))

    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + F.lit(1))).cast("int"))
    return F.aggregate(passes, values, look_back)


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of ``(from, order, to, kind)`` for a rule's matches in ``text``."""
    pattern = F.lit(rule.pattern)
    none = F.expr(f"CAST(array() AS {SPANS})")
    # The texts between matches and the matches themselves alternate: their lengths give all positions.
    sizes = _lengths(F.regexp_extract_all(text, pattern, F.lit(0)))
    steps = F.zip_with(_lengths(F.split(text, rule.pattern, -1)), sizes, lambda gap, size: gap + F.coalesce(size, F.lit(0)))
    matches = F.arrays_zip(
        running(steps, lambda a, b: a + b).alias("to"),
        sizes.alias("size"),
        _lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("judged"),
    )
    spans = F.transform(
        F.filter(matches, lambda match: match["judged"] >= rule.least),
        lambda match: F.struct(
            (match["to"] - match["size"]).alias("from"),
            F.lit(order).alias("order"),
            match["to"].alias("to"),
            F.lit(rule.kind).alias("kind"),
        ),
    )
    return F.when(F.regexp_like(text, pattern), spans).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``(row, spans)``: every row of ``docs`` as a struct, and its spans by start, then by the rules' order."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for wanted in query for t in wanted})
    postings = stored(trigram_postings(docs, trigrams), "trigram_postings")
    found = candidates(postings, queries).withColumnRenamed("doc_id", "candidate")
    rows = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")
    ).join(found, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
    spans = [
        rule_spans(F.col("text"), rule, order)
        if rule.kind not in queries
        else F.when(F.array_contains("kinds", rule.kind), rule_spans(F.col("text"), rule, order))
        for order, rule in enumerate(rules)
    ]
    nothing = F.expr(f"CAST(array() AS {SPANS})")
    return rows.select("row", F.sort_array(F.concat(*(F.coalesce(s, nothing) for s in spans))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["from"], s["to"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` for every row."""
    kinds = [rule.kind for rule in BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs).select(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        *map(count, kinds),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def masked_text(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with ``mask`` for each of ``spans``; time grows with the text, however many there are.

    Finding a place in a long text means counting from its start, so it is cut into blocks first.
    """

    def between(blocks: Column, begin: Column, end: Column) -> Column:
        first, last = F.floor(begin / BLOCK).cast("int"), F.floor(end / BLOCK).cast("int")
        return F.substring(F.array_join(F.slice(blocks, first + 1, last - first + 1), ""), begin % BLOCK + 1, end - begin)

    def fill(held: Column) -> Column:
        ends = held["ends"]
        gaps = F.transform(
            held["spans"],
            lambda span, i: F.struct(F.when(i > 0, F.get(ends, i - 1)).otherwise(0).alias("begin"), span["from"].alias("end")),
        )
        last = F.struct(F.element_at(ends, -1).alias("begin"), held["size"].alias("end"))
        kept = F.concat(F.filter(gaps, lambda gap: gap["begin"] <= gap["end"]), F.array(last))
        return F.array_join(F.transform(kept, lambda gap: between(held["blocks"], gap["begin"], gap["end"])), mask)

    # An array of one value: the function sees blocks and ends worked out once, not once for each span.
    held = F.struct(
        spans.alias("spans"),
        running(F.transform(spans, lambda span: span["to"]), F.greatest).alias("ends"),
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)).alias("blocks"),
        F.char_length(text).alias("size"),
    )
    return F.transform(F.array(held), fill)[0]


def mask_secrets(docs: DataFrame, mask: str = "<secret>") -> DataFrame:
    """``docs`` with every span replaced by ``mask``; overlapping spans become one."""
    text = F.when(F.size("spans") > 0, masked_text(F.col("row.text"), F.col("spans"), mask)).otherwise(F.col("row.text"))
    return find_secrets(docs).select(F.col("row").withField("text", text).alias("row")).select("row.*")
