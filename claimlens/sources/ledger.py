"""A ledger of the delivered files that have been taken in, so that each is opened once.

An entry is made when all that a run stored is complete.  What a run stored is found
through its entries, so the leavings of a run that failed are never read, and a run that
is repeated finds nothing new.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ENTRIES = "file_path string, run string, number int"


class FileLedger:
    """The ledger kept in ``folder``, which all executors share."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def entries(self) -> DataFrame:
        """``file_path, run, number`` of every file taken in; runs are numbered from 1."""
        try:
            return self.spark.read.schema(_ENTRIES).parquet(self.folder)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _ENTRIES)

    def runs(self) -> list[str]:
        """The runs that took in files, oldest first."""
        rows = self.entries().select("run", "number").distinct().collect()
        return [row.run for row in sorted(rows, key=lambda row: row.number)]

    def unseen(self, files: DataFrame) -> DataFrame:
        """The rows of ``files`` whose ``file_path`` no run has taken in."""
        return files.join(self.entries().select("file_path"), "file_path", "left_anti")

    def enter(self, files: DataFrame, run: str) -> None:
        """Enter the ``files`` that ``run`` took in, rejected ones included."""
        number = len(self.runs()) + 1
        entries = files.select("file_path", F.lit(run).alias("run"), F.lit(number).alias("number"))
        entries.coalesce(1).write.mode("append").parquet(self.folder)
