"""Top cohorts kept up to date as claim files arrive, without opening earlier files again.

Every run loads the files that no earlier run took in and stores their rows.  A label and
its cost may come in different runs, so new rows change the cohorts of earlier claims.
But cohort claims are formed claim by claim: only claim lines and claims that the new rows
name can change.  Their cohort claims are formed twice, from the rows before the run and
from all rows, and the difference is what the run adds to each cohort's spend.  Spend after
a run is the sum of all differences so far, a table that grows with the cohorts, not the claims.
"""

from __future__ import annotations

import uuid
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.operators import cohorts as C
from claimlens.schemas import TABLES
from claimlens.sources.deliveries import FAMILIES
from claimlens.sources.held_files import loaded_rows, named_files, rejected_files
from claimlens.sources.ledger import FileLedger

COHORT = ("eg_nid", "dimension", "cohort_name")
#: Dimensions whose cohort claims are formed together: the key that holds a claim's rows together, and the tables read.
GROUPS = (
    ("claim_line_id", C.LINE_DIMENSIONS + C.MEMBER_DIMENSIONS, ("medical_cost", "medical_diagnosis", "medical_procedure")),
    ("claim_id", C.PROVIDER_DIMENSIONS, ("medical_cost", "medical_provider")),
    ("claim_id", C.RX_DIMENSIONS, ("rx_drug_and_cost", "rx_diagnosis", "rx_provider")),
)


class CohortRefresh:
    """Stored claim rows, cohort spend and top lists of all runs, in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str, k: int = 3) -> None:
        self.spark, self.folder, self.k = spark, folder.rstrip("/"), k
        self.ledger = FileLedger(spark, f"{self.folder}/ledger")

    def _stored(self, what: str, runs: list[str], schema: object) -> DataFrame:
        paths = [f"{self.folder}/{what}/run={run}" for run in runs]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame, what: str, run: str) -> DataFrame:
        path = f"{self.folder}/{what}/run={run}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def take_in(self, files: DataFrame, month: object) -> None:
        """Load the ``files (file_path, content)`` of a run that are new, and store the top lists after it.

        ``month``, a date, names the run in the lists.  Without new files nothing changes.
        """
        paths = self._write(self.ledger.unseen(files.select("file_path")).distinct(), "paths", run := uuid.uuid4().hex)
        if paths.isEmpty():
            return
        new = files.join(paths, "file_path", "left_semi")
        rejects = self._write(rejected_files(new), "rejects", run)
        good = new.join(rejects, "file_path", "left_anti")
        for family in FAMILIES:
            self._write(loaded_rows(good, family).drop("file_path"), family, run)
        earlier = self.ledger.runs()
        changes = self._write(self._changes(earlier, run), "changes", run)
        so_far = self._stored("changes", earlier, changes.schema).withColumn("added", F.col("added") * 0).unionByName(changes)
        self._write(self._top(so_far, month), "lists", run)
        self.ledger.enter(paths, run)

    def _changes(self, earlier: list[str], run: str) -> DataFrame:
        """``eg_nid, dimension, cohort_name, spend, added``: how much the run changes each cohort's spend."""
        parts = []
        for key, dimensions, families in GROUPS:
            new = {f: self._stored(f, [run], TABLES[f]) for f in families}
            keys = [rows.select(F.col(key).alias("key")) for rows in new.values()]
            touched = keys[0]
            for more in keys[1:]:
                touched = touched.union(more)
            touched = touched.distinct()
            before = {}
            for family in families if earlier else ():
                rows = self._stored(family, earlier, TABLES[family])
                before[family] = rows.join(touched, rows[key].eqNullSafe(touched["key"]), "left_semi")
            after = {f: before[f].unionByName(new[f]) if earlier else new[f] for f in families}
            for sign, tables in ((1, after), (-1, before)):
                if tables:
                    claims = C.cohort_claims(SimpleNamespace(**tables), dimensions)
                    parts.append(claims.select(*COHORT, (F.coalesce("claim_amount", F.lit(0)) * sign).alias("amount")))
        changes = parts[0]
        for part in parts[1:]:
            changes = changes.unionByName(part)
        spend = F.sum("amount").cast("decimal(28,4)")
        return changes.groupBy(*COHORT).agg(spend.alias("spend"), spend.alias("added"))

    def _top(self, changes: DataFrame, month: object) -> DataFrame:
        """The cohorts with the largest spend per tenant and dimension, and what the last run added to it."""
        sums = changes.groupBy(*COHORT).agg(*(F.sum(c).cast("decimal(28,4)").alias(c) for c in ("spend", "added")))
        order = Window.partitionBy("eg_nid", "dimension").orderBy(F.desc("spend"), "cohort_name")
        ranked = sums.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= self.k)
        columns = ("eg_nid", "dimension", "rank", "cohort_name", "spend", "added")
        return ranked.select(F.lit(month).cast("date").alias("run_month"), *columns)

    def lists(self) -> DataFrame:
        """The top cohorts after every run: ``run_month, eg_nid, dimension, rank, cohort_name, spend, added``."""
        schema = "run_month date, eg_nid string, dimension string, rank int, cohort_name string, spend decimal(28,4), added decimal(28,4)"
        return self._stored("lists", self.ledger.runs(), schema)

    def rejects(self) -> DataFrame:
        """The files that could not be loaded, of all runs, with the reason."""
        return self._stored("rejects", self.ledger.runs(), "file_path string, eg_nid string, family string, reason string, bad_columns array<string>")


def refresh_by_month(files: DataFrame, table: CohortRefresh) -> None:
    """Take in ``files`` month by month as their names give it, oldest first."""
    dated = named_files(files)
    for (month,) in sorted(dated.select("month").where("month IS NOT NULL").distinct().collect()):
        table.take_in(dated.where(F.col("month") == F.lit(month)).select("file_path", "content"), month)
