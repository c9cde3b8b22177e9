"""Cohort insight jobs: cohort claims, spend rankings, reports and the top-mover line.

Every job takes ``(spark, base_dir, **parameters)``, where ``base_dir`` holds
one ``<table>.parquet`` per input table, and returns a DataFrame.  Jobs whose
purpose includes writing (cohort claims, snapshots, the mover report) write
under the shared job folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.dates import as_date
from claimlens.operators import cohorts as C
from claimlens.operators import completion, spend
from claimlens.plans import insights as P
from claimlens.plans.snapshots import snapshot_history
from claimlens.schemas import COHORT_CLAIMS
from claimlens.session import job_folder
from claimlens.sources.results import append_text, read_growth_results, write_growth_results
from claimlens.sources.tables import Tables

DEFAULT_REFERENCE_DATE = "2026-03-31"
DEFAULT_SNAPSHOT_DATES = ("2025-09-30", "2025-12-31", "2026-03-31")
DEFAULT_MOVER_DATES = ("2025-12-31", "2026-03-31")


def _dimension(spark: SparkSession, base_dir: str, dimension: str) -> DataFrame:
    return C.cohort(Tables(spark, base_dir), dimension)


def cohort_icd_level_1(spark, base_dir):
    """Cohort claims labelled by the level-1 diagnosis group of each medical claim line."""
    return _dimension(spark, base_dir, "icd_level_1")


def cohort_icd_level_2(spark, base_dir):
    """Cohort claims labelled by the level-2 diagnosis group of each medical claim line."""
    return _dimension(spark, base_dir, "icd_level_2")


def cohort_chronic(spark, base_dir):
    """Cohort claims labelled by each chronic disease listed on a medical claim line."""
    return _dimension(spark, base_dir, "chronic")


def cohort_trigger(spark, base_dir):
    """Cohort claims labelled by the trigger level-2 label of each medical claim line."""
    return _dimension(spark, base_dir, "trigger")


def cohort_procedure(spark, base_dir):
    """Cohort claims labelled by the type of service of each medical claim line."""
    return _dimension(spark, base_dir, "procedure")


def cohort_facility(spark, base_dir):
    """Cohort claims labelled by the place of service of each medical claim line."""
    return _dimension(spark, base_dir, "facility")


def cohort_drug_class(spark, base_dir):
    """Cohort claims labelled by each drug class listed on a pharmacy claim."""
    return _dimension(spark, base_dir, "drug_class")


def cohort_age(spark, base_dir):
    """Cohort claims labelled by the member's age bracket at service."""
    return _dimension(spark, base_dir, "age")


def cohort_gender(spark, base_dir):
    """Cohort claims labelled by the member's gender value."""
    return _dimension(spark, base_dir, "gender")


def cohort_relationship(spark, base_dir):
    """Cohort claims labelled by the member's relationship to the subscriber."""
    return _dimension(spark, base_dir, "relationship")


def cohort_medical_provider(spark, base_dir):
    """Cohort claims labelled by each provider named on a medical claim."""
    return _dimension(spark, base_dir, "medical_provider")


def cohort_speciality(spark, base_dir):
    """Cohort claims labelled by each provider speciality on a medical claim."""
    return _dimension(spark, base_dir, "speciality")


def cohort_prescriber(spark, base_dir):
    """Cohort claims labelled by the prescriber of each pharmacy claim."""
    return _dimension(spark, base_dir, "prescriber")


def cohort_claims(spark, base_dir, output: str | None = None):
    """All cohort claims of the 13 dimensions, written partitioned by tenant and dimension.

    Downstream analyses can read this table instead of re-deriving the
    cohorts; its partitions let them prune to one tenant or dimension.
    """
    output = output or job_folder(spark, "cohort_claims")
    # Rebalance lets adaptive execution size the files of each tenant and split those of a
    # tenant that holds a large share of claims; a claim travels once, with all its labels.
    tables = Tables(spark, base_dir)
    frequent = C.frequent_labels(tables)
    labelled = C.labelled_claims(tables, tasks=C.sorting_tasks(tables), frequent=frequent)
    claims = C.cohort_rows(labelled.hint("rebalance", "eg_nid"), frequent)
    claims.write.mode("overwrite").partitionBy("eg_nid", "dimension").parquet(
        output
    )
    return spark.read.schema(COHORT_CLAIMS).parquet(output).select(*COHORT_CLAIMS.fieldNames())


def _claims(spark, base_dir, dimensions=C.DIMENSIONS):
    tables = Tables(spark, base_dir)
    return C.cohort_claims(tables, dimensions, C.sorting_tasks(tables, dimensions), C.frequent_labels(tables, dimensions))


def top_spending(spark, base_dir, reference_date=DEFAULT_REFERENCE_DATE, k: int = 3):
    """Per tenant and dimension, the k cohorts with the highest spend over the 24 months to R."""
    return spend.top_spending(_claims(spark, base_dir), reference_date, k)


def surge(spark, base_dir, reference_date=DEFAULT_REFERENCE_DATE, k: int = 3, include_infinity: bool = True):
    """Cohorts whose last-3-month average spend most exceeds their 3-year monthly average."""
    return spend.ranked(_claims(spark, base_dir), "surge", reference_date, k, include_infinity)


def emerging(spark, base_dir, reference_date=DEFAULT_REFERENCE_DATE, k: int = 3, include_infinity: bool = False):
    """Cohorts whose last-year average monthly spend most exceeds their 3-year monthly average."""
    return spend.ranked(_claims(spark, base_dir), "emerging", reference_date, k, include_infinity)


def surge_monthly(spark, base_dir, reference_date=DEFAULT_REFERENCE_DATE, k: int = 3, include_infinity: bool = False):
    """Cohorts whose last-30-day spend grew most against their 24-month monthly average."""
    return spend.ranked(_claims(spark, base_dir), "surge_monthly", reference_date, k, include_infinity)


def emerging_quarterly(
    spark, base_dir, reference_date=DEFAULT_REFERENCE_DATE, k: int = 3, include_infinity: bool = False
):
    """Cohorts whose last-3-month average spend grew most against their 24-month monthly average."""
    return spend.ranked(_claims(spark, base_dir), "emerging_quarterly", reference_date, k, include_infinity)


def cohort_monthly_series(spark, base_dir):
    """Per tenant, dimension, cohort and month: exact spend and claim rows of the cohort claims."""
    return spend.monthly_series(_claims(spark, base_dir))


def history_gate(spark, base_dir, reference_date=DEFAULT_REFERENCE_DATE):
    """Whether each tenant's and dimension's claims reach back two years before R."""
    return spend.history_gate(_claims(spark, base_dir), reference_date)


def leaderboard(spark, base_dir, reference_date=DEFAULT_REFERENCE_DATE, analysis_type: str = "top spending", n: int = 3):
    """Per tenant, the n top cohorts of one analysis across all 13 dimensions."""
    return P.leaderboard(_claims(spark, base_dir), reference_date, analysis_type, n)


def leaderboard_all_types(spark, base_dir, reference_date=DEFAULT_REFERENCE_DATE, n: int = 3):
    """Per tenant and analysis type, the n top cohorts across all 13 dimensions, in one pass."""
    return P.leaderboards(_claims(spark, base_dir), reference_date, n)


def cohort_insights_report(spark, base_dir, reference_date=DEFAULT_REFERENCE_DATE):
    """Per tenant, the three top cohorts for top spending, surge and emerging spending."""
    return P.insights_report(_claims(spark, base_dir, P.REPORT_DIMENSIONS), reference_date)


def dimension_sweep(spark, base_dir, reference_date=DEFAULT_REFERENCE_DATE):
    """Per tenant, top-10 lists of every dimension under three analyses, with and without infinite growth."""
    return P.dimension_sweep(_claims(spark, base_dir), reference_date)


def spending_snapshot_history(spark, base_dir, run_dates=DEFAULT_SNAPSHOT_DATES, history_path: str | None = None):
    """Store the insights report as dated snapshots and mark each cohort's rank trend."""
    history_path = history_path or job_folder(spark, "spending_snapshots")
    claims = _claims(spark, base_dir, P.REPORT_DIMENSIONS)
    return snapshot_history(spark, claims, run_dates, history_path)


def top_mover_report(
    spark, base_dir, old_date=DEFAULT_MOVER_DATES[0], new_date=DEFAULT_MOVER_DATES[1], folder: str | None = None
):
    """The cohort with the highest monthly surge across two reference dates, appended to a text report.

    Each date's monthly-surge result is written as a CSV result file, the two
    files are read back with a declared schema (a missing one is empty), and
    the winning line is appended to ``<folder>/report``.
    """
    folder = folder or job_folder(spark, "top_mover")
    claims = _claims(spark, base_dir)
    both = spend.ranked_analyses(
        claims, [old_date, new_date], [("surge_monthly", "surge_monthly", False)], k=10
    ).withColumn("result", F.when(F.col("reference_date") == F.lit(old_date).cast("date"), "old").otherwise("new"))
    write_growth_results(both, f"{folder}/results")
    old = read_growth_results(spark, f"{folder}/results/result=old")
    new = read_growth_results(spark, f"{folder}/results/result=new")
    mover = P.top_mover(old.unionByName(new)).cache()
    append_text(mover.select("line"), f"{folder}/report")
    return mover


def claim_completion(spark, base_dir, reference_date=DEFAULT_REFERENCE_DATE):
    """Per tenant and service month, spend so far and its estimate once all claims have arrived.

    ``reference_date`` is a month's last day; claims loaded after it are not known yet.
    """
    return completion.claim_completion(Tables(spark, base_dir).medical_cost, as_date(reference_date))
