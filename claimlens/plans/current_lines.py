"""The current state of every medical claim line, kept up to date delivery by delivery.

A line is delivered again and again, and later rows may lack values that earlier ones had.
Its current state holds, column by column, the newest value that was ever known.  That is a
maximum over (load time, value) pairs, so deliveries can be folded in one by one and in any
order, and a line's state is all that has to be kept of its history.

Lines are stored by a hash of their id in ``parts``.  A delivery reads the parts that its
lines fall into and writes them anew beside the old ones; other parts are not touched.  Only
when that is done is the delivery entered in the list of who wrote each part last.
A value known since the line's latest row is stored without a time of its own.
A run that fails before leaves the table as it was, and a delivery of a name already
entered changes nothing, so it can be repeated safely.  One delivery is folded in at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.schemas import MEDICAL_COST

LINE = "claim_line_id"
LOADED = "ingested_at"
VALUES = tuple(name for name in MEDICAL_COST.fieldNames() if name not in (LINE, LOADED))
#: The source's misspelt amount column, and the name it is published under.
RENAMED = {"benifit_amount": "benefit_amount"}
#: Rows of a first delivery for each part; one task folds a part.
ROWS_PER_PART = 500_000

_DELIVERIES = "delivery string, number int, parts int, part int, run string"


def _known(c: str) -> Column:
    """A row's ``(at, value)`` pair of one column, NULL without a value."""
    return F.when(F.col(c).isNotNull(), F.struct(F.col(LOADED).alias("at"), F.col(c).alias("value")))


def line_states(rows: DataFrame, key: str = LINE, values: Sequence[str] = VALUES) -> DataFrame:
    """Each delivered row as the state of its line: a ``(at, value)`` pair for every known value, and a count of one."""
    return rows.select(key, *(_known(c).alias(c) for c in values), LOADED, F.lit(1).cast("long").alias("deliveries"))


def fold(states: DataFrame, *keys: str) -> DataFrame:
    """One state for each line: the newest pair of each column, the larger value where times are equal."""
    newest = [F.max(c).alias(c) for c in states.columns if c not in (*keys, "deliveries")]
    return states.groupBy(*keys).agg(*newest, F.sum("deliveries").alias("deliveries"))


def fold_rows(rows: DataFrame, *keys: str, values: Sequence[str] = VALUES) -> DataFrame:
    """The folded states of delivered rows, which are shuffled and sorted as delivered, without a time for each value."""
    newest = [F.max(_known(c)).alias(c) for c in values]
    return rows.groupBy(*keys).agg(*newest, F.max(LOADED).alias(LOADED), F.count(F.lit(1)).alias("deliveries"))


def _with_times(states: DataFrame, at: Callable[[Column], Column]) -> DataFrame:
    """``states`` with another time in each pair."""
    pairs = {c: F.when(F.col(c).isNotNull(), F.struct(at(F.col(c)["at"]).alias("at"), F.col(c)["value"].alias("value"))) for c in VALUES}
    return states.withColumns(pairs)


def newest_values(rows: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """``key`` and the newest known value of each of the ``values``, without a stored table."""
    return fold_rows(rows, key, values=values).select(key, *(F.col(c)["value"].alias(c) for c in values))


def current_lines(states: DataFrame) -> DataFrame:
    """The current lines in the delivered columns' order, with the number of rows each was delivered in."""
    columns = [F.col(c) if c in (LINE, LOADED) else F.col(c)["value"].alias(RENAMED.get(c, c)) for c in MEDICAL_COST.fieldNames()]
    return states.select(*columns, "deliveries")


class CurrentLines:
    """The stored table of current lines in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def _entered(self) -> DataFrame:
        try:
            return self.spark.read.schema(_DELIVERIES).parquet(f"{self.folder}/deliveries")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _DELIVERIES)

    def _states(self, runs: dict[int, str]) -> DataFrame | None:
        """The states of each part that the given run wrote."""
        paths = [f"{self.folder}/lines/run={run}/part={part}" for part, run in sorted(runs.items())]
        return self.spark.read.option("basePath", f"{self.folder}/lines").parquet(*paths) if paths else None

    def _newest(self) -> dict[int, str]:
        """The run that wrote each part last; parts are few, whatever the number of lines."""
        newest = self._entered().groupBy("part").agg(F.max_by("run", "number").alias("run"))
        return {row.part: row.run for row in newest.collect()}

    def merge(self, rows: DataFrame, delivery: str, parts: int | None = None) -> None:
        """Fold the rows of a delivery into the table; ``parts`` sets the number of parts of a new table."""
        entered = self._entered()
        before = entered.agg(F.max("number").alias("number"), F.max("parts").alias("parts")).first()
        if not entered.where(F.col("delivery") == delivery).isEmpty():
            return
        number, run = (before.number or 0) + 1, uuid.uuid4().hex
        parts = before.parts or parts or 1 + rows.count() // ROWS_PER_PART
        part = F.pmod(F.xxhash64(LINE), F.lit(parts)).cast("int").alias("part")
        touched = [r.part for r in rows.select(part).distinct().collect()]
        if not touched:
            return
        newest = self._newest()
        stored = self._states({p: newest[p] for p in touched if p in newest})
        # A part's rows meet in one task, which folds its lines and writes them.
        if stored is None:
            folded = fold_rows(rows.select("*", part).repartition("part"), "part", LINE)
        else:
            stored = _with_times(stored.drop("run"), lambda at: F.coalesce(at, LOADED))
            folded = fold(line_states(rows).select("*", part).unionByName(stored).repartition("part"), "part", LINE)
        folded = _with_times(folded, lambda at: F.nullif(at, F.col(LOADED)))
        folded.write.partitionBy("part").parquet(f"{self.folder}/lines/run={run}")
        done = self.spark.createDataFrame([(delivery, number, parts, p, run) for p in touched], _DELIVERIES)
        done.coalesce(1).write.mode("append").parquet(f"{self.folder}/deliveries")

    def lines(self) -> DataFrame:
        """The current lines; none before the first delivery."""
        states = self._states(self._newest())
        if states is None:
            states = fold_rows(self.spark.createDataFrame([], MEDICAL_COST), LINE)
        return current_lines(states)
