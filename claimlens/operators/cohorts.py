"""Cohort builders: label every claim with the cohorts of the 13 claim dimensions.

A *dimension* is one way of labelling claims (diagnosis group, drug class,
provider, age bracket ...) and a *cohort* is one label.  The output of every
builder is a multiset of cohort claims ``(eg_nid, dimension, cohort_name,
claim_date, claim_amount)``.

Each source is projected to the columns that define it and de-duplicated on
exactly those columns before it is joined, which is what removes
re-delivered rows.  A claim line with several labels counts in full for each.

Plan shape: dimensions that share a source table are labelled in one scan,
and a row carries all its labels in one string until its costs are known, so
that no row crosses the network or is sorted once per label.  In that string
a frequent label is one character (see :func:`frequent_labels`), because label
texts would be most of what is shuffled and sorted.  Both sides of
each join are hash-partitioned on the join key and sorted *before* copies are
dropped, so each side is shuffled and sorted exactly once: the copies lie next
to each other, and the sort-merge join needs no further exchange or sort.
The number of tasks follows the number of rows, so that a task's sorts stay in
memory however large the tables grow.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.dates import age_bracket
from claimlens.functions.text import normalized, parse_label_list, status_kept

# The 13 dimensions, in report order.
DIMENSIONS = (
    "icd_level_1",
    "icd_level_2",
    "chronic",
    "trigger",
    "procedure",
    "facility",
    "drug_class",
    "age",
    "gender",
    "relationship",
    "medical_provider",
    "speciality",
    "prescriber",
)

DIAGNOSIS_DIMENSIONS = ("icd_level_1", "icd_level_2", "chronic", "trigger")
LINE_DIMENSIONS = DIAGNOSIS_DIMENSIONS + ("procedure",)
MEMBER_DIMENSIONS = ("facility", "age", "gender", "relationship")
PROVIDER_DIMENSIONS = ("medical_provider", "speciality")
RX_DIMENSIONS = ("drug_class", "prescriber")

# Administrative diagnosis groups left out of the diagnosis cohorts: the
# level-1 label is matched exactly, the level-2 label after trimming and
# lower-casing.
EXCLUDED_LEVEL_1 = "Factors influencing health status and contact with health services"
EXCLUDED_LEVEL_2 = "persons encountering health services for examinations"

# The cohort that a missing label falls into.
MISSING_LABEL = "None"

# The dimensions that each claim table is read for.
SOURCES = {
    "medical_diagnosis": DIAGNOSIS_DIMENSIONS,
    "medical_procedure": ("procedure",),
    "medical_cost": LINE_DIMENSIONS + MEMBER_DIMENSIONS + PROVIDER_DIMENSIONS,
    "medical_provider": PROVIDER_DIMENSIONS,
    "rx_diagnosis": ("drug_class",),
    "rx_provider": ("prescriber",),
    "rx_drug_and_cost": RX_DIMENSIONS,
}

# Where each dimension's labels are, but for the age brackets, which are made of birth dates.
LABEL_COLUMNS = {
    "icd_level_1": ("medical_diagnosis", "condition_1_level1_desc"),
    "icd_level_2": ("medical_diagnosis", "condition_1_level2_desc"),
    "chronic": ("medical_diagnosis", "chronic_disease__1"),
    "trigger": ("medical_diagnosis", "trigger_level2_1"),
    "procedure": ("medical_procedure", "type_of_service"),
    "facility": ("medical_cost", "pos_desc"),
    "drug_class": ("rx_diagnosis", "atc_level2_name"),
    "gender": ("medical_cost", "gender_source_value"),
    "relationship": ("medical_cost", "relationship_desc"),
    "medical_provider": ("medical_provider", "provider_name"),
    "speciality": ("medical_provider", "provider_speciality_desc"),
    "prescriber": ("rx_provider", "prescriber_name"),
}
# Dimensions whose column holds a printed list of labels.
LISTED_DIMENSIONS = ("chronic", "drug_class")

# Rows, of all claim tables together, that a task sorts: a few hundred MB at most.
ROWS_PER_TASK = 2_000_000

# Labels, of all dimensions together, that travel as one character, and about how many rows are
# looked at to choose them.
FREQUENT_LABELS = 512
ROWS_LOOKED_AT = 200_000

# A row's labels are entries, each ended by a line break: the character of a frequent label,
# or the dimension, a mark that no dimension contains, and the label.
_MARK = ":"
_END = "\n"
_FIRST_CHARACTER = 0x100
_ESCAPES = (("\\", "\\-"), (_END, "\\n"))

# (dimension, label) pairs; the place of a pair gives its character.
Frequent = Sequence[tuple[str, str]]


def _entry(dimension: str, label: Column, frequent: Frequent = ()) -> Column:
    """A dimension and its label in one string; a missing label leaves the dimension alone."""
    text = label.cast("string")
    places = [F.lit(x) for i, (d, name) in enumerate(frequent) if d == dimension for x in (name, chr(_FIRST_CHARACTER + i))]
    escaped = text
    for plain, escape in _ESCAPES:
        escaped = F.replace(escaped, F.lit(plain), F.lit(escape))
    short = [F.try_element_at(F.create_map(*places), text)] if places else []
    return F.coalesce(*short, F.concat(F.lit(dimension + _MARK), escaped), F.lit(dimension))


def _dimension_and_label(entry: Column, frequent: Frequent = ()) -> tuple[Column, Column]:
    """What :func:`_entry` put together."""
    dimension = F.substring_index(entry, _MARK, 1)
    label = F.when(F.contains(entry, F.lit(_MARK)), F.substring(entry, F.length(dimension) + 2, F.length(entry)))
    for plain, escape in reversed(_ESCAPES):
        label = F.replace(label, F.lit(escape), F.lit(plain))
    if frequent:
        place = F.ascii(entry) - _FIRST_CHARACTER
        dimensions, labels = (F.array(*map(F.lit, values)) for values in zip(*frequent))
        dimension, label = F.coalesce(F.get(dimensions, place), dimension), F.coalesce(F.get(labels, place), label)
    return dimension, label


def _labels(entries: list[Column]) -> Column:
    """All entries of a row, single ones and arrays, in one string; NULL is no entry."""
    return F.concat_ws(_END, *entries).alias("labels")


def _entries(labels: Column) -> Column:
    """Each different entry of a row's labels."""
    return F.array_distinct(F.split(labels, _END))


def _wanted(dimensions: Iterable[str], group: tuple[str, ...]) -> list[str]:
    return [d for d in group if d in set(dimensions)]


def _row_count(tables, dimensions: Iterable[str]) -> int:
    """Rows of all tables read for ``dimensions``, which Parquet tables answer from their footers."""
    wanted = set(dimensions)
    read = [getattr(tables, name).select(F.lit(1)) for name, group in SOURCES.items() if wanted & set(group)]
    return reduce(DataFrame.union, read).count()


def sorting_tasks(tables, dimensions: Iterable[str] = DIMENSIONS) -> int | None:
    """How many tasks share the rows of ``dimensions``; None where the session's shuffle partitions are enough."""
    tasks = -(-_row_count(tables, dimensions) // ROWS_PER_TASK)
    session = tables.medical_cost.sparkSession
    return tasks if tasks > int(session.conf.get("spark.sql.shuffle.partitions")) else None


def _once(rows: DataFrame, keys: Sequence[str], tasks: int | None = None) -> DataFrame:
    """One row for each combination of ``keys``, with the ``labels`` of all its rows, if they have any.

    Rows are dealt out by the first key, to ``tasks`` tasks if given, and sorted; a combination's rows
    are then merged as they pass.
    """
    group = Window.partitionBy(*keys).orderBy(keys[0])
    dealt = rows.repartition(tasks, keys[0]) if tasks else rows.repartition(keys[0])
    if "labels" in rows.columns:
        whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        dealt = dealt.withColumn("labels", F.array_join(F.collect_set("labels").over(whole), _END))
    return dealt.withColumn("_copy", F.row_number().over(group)).where("_copy = 1").drop("_copy")


# ---------------------------------------------------------------- cost sides


def line_costs(medical_cost: DataFrame, tasks: int | None = None) -> DataFrame:
    """LC: distinct (claim_line_id, eg_nid, benifit_amount); no status test."""
    keys = ("claim_line_id", "eg_nid", "benifit_amount")
    return _once(medical_cost.where(F.col("claim_line_id").isNotNull()).select(*keys), keys, tasks)


def claim_costs(medical_cost: DataFrame, tasks: int | None = None) -> DataFrame:
    """CC: distinct (claim_id, eg_nid, claim_status, benifit_amount, start date) of kept statuses."""
    keys = ("claim_id", "eg_nid", "claim_status", "benifit_amount", "service_period_start_date")
    return _once(medical_cost.where(status_kept(F.col("claim_status"))).select(*keys), keys, tasks)


def rx_costs(rx_drug_and_cost: DataFrame, tasks: int | None = None) -> DataFrame:
    """RC: distinct (claim_id, eg_nid, paid_amount, paid_date)."""
    keys = ("claim_id", "eg_nid", "paid_amount", "paid_date")
    return _once(rx_drug_and_cost.select(*keys), keys, tasks)


# ------------------------------------------------------------- label sides


def diagnosis_labels(
    medical_diagnosis: DataFrame, dimensions: Iterable[str] = DIAGNOSIS_DIMENSIONS, frequent: Frequent = ()
) -> DataFrame:
    """(claim_line_id, claim_status, claim_date, labels) with the labels of the diagnosis dimensions."""
    dims = _wanted(dimensions, DIAGNOSIS_DIMENSIONS)
    entries = []
    if "icd_level_1" in dims:
        l1 = F.col("condition_1_level1_desc")
        entries.append(F.when(~F.coalesce(l1 == EXCLUDED_LEVEL_1, F.lit(False)), _entry("icd_level_1", l1, frequent)))
    if "icd_level_2" in dims:
        l2 = F.col("condition_1_level2_desc")
        kept = ~F.coalesce(normalized(l2) == EXCLUDED_LEVEL_2, F.lit(False))
        entries.append(F.when(kept, _entry("icd_level_2", l2, frequent)))
    if "chronic" in dims:
        diseases = parse_label_list(F.col("chronic_disease__1"))
        entries.append(F.transform(diseases, lambda x: _entry("chronic", x, frequent)))
    if "trigger" in dims:
        t = F.col("trigger_level2_1")
        entries.append(F.when(t != MISSING_LABEL, _entry("trigger", t, frequent)))
    return medical_diagnosis.where(status_kept(F.col("claim_status"))).select(
        "claim_line_id", "claim_status", F.col("service_period_start_date").alias("claim_date"), _labels(entries)
    )


def procedure_labels(medical_procedure: DataFrame, frequent: Frequent = ()) -> DataFrame:
    """(claim_line_id, claim_status, claim_date, labels) with the type of service."""
    return medical_procedure.where(status_kept(F.col("claim_status"))).select(
        "claim_line_id",
        "claim_status",
        F.col("service_period_start_date").alias("claim_date"),
        _labels([_entry("procedure", F.col("type_of_service"), frequent)]),
    )


# ------------------------------------------------------------ labelled claims
#
# Each builder returns (eg_nid, claim_date, claim_amount, labels).


def line_cohorts(
    medical_diagnosis: DataFrame | None,
    medical_procedure: DataFrame | None,
    medical_cost: DataFrame,
    dimensions: Iterable[str] = LINE_DIMENSIONS,
    tasks: int | None = None,
    frequent: Frequent = (),
) -> DataFrame:
    """Diagnosis and procedure labels: distinct labelled lines joined to LC on claim_line_id."""
    dims = _wanted(dimensions, LINE_DIMENSIONS)
    parts = []
    if medical_diagnosis is not None and any(d in DIAGNOSIS_DIMENSIONS for d in dims):
        parts.append(diagnosis_labels(medical_diagnosis, dims, frequent))
    if medical_procedure is not None and "procedure" in dims:
        parts.append(procedure_labels(medical_procedure, frequent))
    labels = parts[0]
    for p in parts[1:]:
        labels = labels.unionByName(p)
    labels = _once(labels.where(F.col("labels") != ""), ("claim_line_id", "claim_status", "claim_date"), tasks)
    return labels.join(line_costs(medical_cost, tasks), "claim_line_id").select(
        "eg_nid", "claim_date", F.col("benifit_amount").alias("claim_amount"), "labels"
    )


def member_labels(
    medical_cost: DataFrame,
    dimensions: Iterable[str] = MEMBER_DIMENSIONS,
    tasks: int | None = None,
    frequent: Frequent = (),
) -> DataFrame:
    """Facility, age, gender and relationship labels, straight from the cost lines (no join).

    A line's age entry holds the birth date, so two birth dates in one bracket stay two rows.
    """
    dims = _wanted(dimensions, MEMBER_DIMENSIONS)
    entries = []
    if "facility" in dims:
        entries.append(_entry("facility", F.col("pos_desc"), frequent))
    if "age" in dims:
        entries.append(F.when(F.col("date_of_birth").isNotNull(), _entry("age", F.col("date_of_birth"), frequent)))
    if "gender" in dims:
        entries.append(_entry("gender", F.col("gender_source_value"), frequent))
    if "relationship" in dims:
        entries.append(_entry("relationship", F.col("relationship_desc"), frequent))
    # A row without a line id gets a key from the columns that its copies share, so
    # copies still meet and such rows spread over all tasks.
    stand_in = F.xxhash64("eg_nid", "benifit_amount", "claim_status", "service_period_start_date").cast("string")
    lines = medical_cost.where(status_kept(F.col("claim_status"))).select(
        F.coalesce("claim_line_id", stand_in).alias("claim_line_id"),
        F.col("claim_line_id").isNotNull().alias("has_line"),
        "eg_nid",
        "claim_status",
        F.col("service_period_start_date").alias("claim_date"),
        F.col("benifit_amount").alias("claim_amount"),
        _labels(entries),
    )
    keys = [name for name in lines.columns if name != "labels"]
    return _once(lines.where(F.col("labels") != ""), keys, tasks).select("eg_nid", "claim_date", "claim_amount", "labels")


def member_cohorts(medical_cost: DataFrame, dimensions: Iterable[str] = MEMBER_DIMENSIONS) -> DataFrame:
    """Facility, age, gender and relationship cohort claims."""
    return cohort_rows(member_labels(medical_cost, dimensions))


def provider_cohorts(
    medical_provider: DataFrame,
    medical_cost: DataFrame,
    dimensions: Iterable[str] = PROVIDER_DIMENSIONS,
    tasks: int | None = None,
    frequent: Frequent = (),
) -> DataFrame:
    """Provider and speciality labels: distinct (claim_id, label) joined to CC on claim_id."""
    dims = _wanted(dimensions, PROVIDER_DIMENSIONS)
    entries = []
    if "medical_provider" in dims:
        entries.append(_entry("medical_provider", F.col("provider_name"), frequent))
    if "speciality" in dims:
        entries.append(_entry("speciality", F.col("provider_speciality_desc"), frequent))
    labels = _once(medical_provider.select("claim_id", _labels(entries)), ("claim_id",), tasks)
    return labels.join(claim_costs(medical_cost, tasks), "claim_id").select(
        "eg_nid",
        F.col("service_period_start_date").alias("claim_date"),
        F.col("benifit_amount").alias("claim_amount"),
        "labels",
    )


def rx_cohorts(
    rx_diagnosis: DataFrame | None,
    rx_provider: DataFrame | None,
    rx_drug_and_cost: DataFrame,
    dimensions: Iterable[str] = RX_DIMENSIONS,
    tasks: int | None = None,
    frequent: Frequent = (),
) -> DataFrame:
    """Drug-class and prescriber labels: distinct labelled claims joined to RC on claim_id."""
    dims = _wanted(dimensions, RX_DIMENSIONS)
    parts = []
    if rx_diagnosis is not None and "drug_class" in dims:
        classes = F.transform(parse_label_list(F.col("atc_level2_name")), lambda x: _entry("drug_class", x, frequent))
        parts.append(
            rx_diagnosis.where(status_kept(F.col("claim_status"))).select("claim_id", "claim_status", _labels([classes]))
        )
    if rx_provider is not None and "prescriber" in dims:
        prescriber = _entry("prescriber", F.col("prescriber_name"), frequent)
        parts.append(
            rx_provider.where(status_kept(F.col("claim_status"))).select("claim_id", "claim_status", _labels([prescriber]))
        )
    labels = parts[0]
    for p in parts[1:]:
        labels = labels.unionByName(p)
    labels = _once(labels.where(F.col("labels") != ""), ("claim_id", "claim_status"), tasks)
    return labels.join(rx_costs(rx_drug_and_cost, tasks), "claim_id").select(
        "eg_nid", F.col("paid_date").alias("claim_date"), F.col("paid_amount").alias("claim_amount"), "labels"
    )


def labelled_claims(
    tables, dimensions: Iterable[str] = DIMENSIONS, tasks: int | None = None, frequent: Frequent = ()
) -> DataFrame:
    """Claims with all their labels of the requested dimensions: (eg_nid, claim_date, claim_amount, labels).

    ``tables`` is anything with the claim tables as attributes (see
    :class:`claimlens.sources.tables.Tables`).  Only the sources that the
    requested dimensions need are scanned.  ``tasks`` is the number of tasks that sort
    the claims, as :func:`sorting_tasks` gives it; without it the session decides.
    ``frequent`` are labels to shorten, as :func:`frequent_labels` gives them.
    """
    dims = [d for d in DIMENSIONS if d in set(dimensions)]
    unknown = set(dimensions) - set(DIMENSIONS)
    if unknown:
        raise ValueError(f"unknown dimensions: {sorted(unknown)}")
    parts = []
    if any(d in LINE_DIMENSIONS for d in dims):
        needs_dx = any(d in DIAGNOSIS_DIMENSIONS for d in dims)
        parts.append(
            line_cohorts(
                tables.medical_diagnosis if needs_dx else None,
                tables.medical_procedure if "procedure" in dims else None,
                tables.medical_cost,
                dims,
                tasks,
                frequent,
            )
        )
    if any(d in MEMBER_DIMENSIONS for d in dims):
        parts.append(member_labels(tables.medical_cost, dims, tasks, frequent))
    if any(d in PROVIDER_DIMENSIONS for d in dims):
        parts.append(provider_cohorts(tables.medical_provider, tables.medical_cost, dims, tasks, frequent))
    if any(d in RX_DIMENSIONS for d in dims):
        parts.append(
            rx_cohorts(
                tables.rx_diagnosis if "drug_class" in dims else None,
                tables.rx_provider if "prescriber" in dims else None,
                tables.rx_drug_and_cost,
                dims,
                tasks,
                frequent,
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cohort_rows(labelled: DataFrame, frequent: Frequent = ()) -> DataFrame:
    """One cohort claim for each label of :func:`labelled_claims`, made with the same ``frequent`` labels."""
    dimension, label = _dimension_and_label(F.col("entry"), frequent)
    return (
        labelled.select("eg_nid", F.explode(_entries(F.col("labels"))).alias("entry"), "claim_date", "claim_amount")
        .select("eg_nid", dimension.alias("dimension"), label.alias("label"), "claim_date", "claim_amount")
        .select(
            "eg_nid",
            "dimension",
            F.when(F.col("dimension") == "age", age_bracket(F.col("claim_date"), F.col("label").cast("date")))
            .otherwise(F.coalesce("label", F.lit(MISSING_LABEL)))
            .alias("cohort_name"),
            "claim_date",
            "claim_amount",
        )
    )


def frequent_labels(tables, dimensions: Iterable[str] = DIMENSIONS) -> Frequent:
    """The labels to shorten: the most frequent ones in a part of the rows.

    They only decide how labels travel.  Every other label travels as its text, so the
    cohort claims are the same whichever labels are chosen.
    """
    wanted = {d: LABEL_COLUMNS[d] for d in DIMENSIONS if d in set(dimensions) and d in LABEL_COLUMNS}
    share = min(1.0, ROWS_LOOKED_AT / max(_row_count(tables, wanted), 1)) if wanted else 0.0

    def labels(dimension: str, column: str) -> Column:
        found = parse_label_list(F.col(column)) if dimension in LISTED_DIMENSIONS else F.array(column)
        return F.transform(found, lambda x: F.struct(F.lit(dimension).alias("dimension"), x.alias("label")))

    parts = []
    for name in dict.fromkeys(table for table, _ in wanted.values()):
        each = [labels(d, column) for d, (table, column) in wanted.items() if table == name]
        parts.append(getattr(tables, name).sample(share, seed=0).select(F.inline(F.concat(*each))))
    if not parts:
        return ()
    found = reduce(DataFrame.union, parts).where(F.col("label").isNotNull()).groupBy("dimension", "label").count()
    chosen = found.orderBy(F.desc("count"), "dimension", "label").limit(FREQUENT_LABELS).collect()
    return [(row.dimension, row.label) for row in chosen]


def cohort_claims(
    tables, dimensions: Iterable[str] = DIMENSIONS, tasks: int | None = None, frequent: Frequent = ()
) -> DataFrame:
    """All cohort claims of the requested dimensions, tagged with tenant and dimension."""
    return cohort_rows(labelled_claims(tables, dimensions, tasks, frequent), frequent)


def cohort(tables, dimension: str) -> DataFrame:
    """The cohort claims of one dimension, without the dimension column."""
    return cohort_claims(
        tables, [dimension], sorting_tasks(tables, [dimension]), frequent_labels(tables, [dimension])
    ).drop("dimension")
