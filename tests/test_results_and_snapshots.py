"""Result files keep names as they are; snapshots refuse malformed dates and warn of unknown analyses.

All rows here are made up for the tests.
"""

import os

import pytest

from claimlens.plans.snapshots import read_history, snapshot_history, store_snapshot
from claimlens.sources.results import read_growth_results, write_growth_results

NAMES = [" Padded ", "Two\nlines", 'With "quotes", and comma', "Plain", "Back\\slash", None]


def test_names_survive_the_result_file(spark, scratch):
    rows = [("monthly", "T1", "gender", i + 1, name, 10.0 * i, 5.0, 1.5) for i, name in enumerate(NAMES)]
    columns = (
        "result string, eg_nid string, dimension string, rank int, cohort_name string, "
        "value_recent double, value_baseline double, pct_increase double"
    )
    path = os.path.join(scratch, "growth")
    write_growth_results(spark.createDataFrame(rows, columns), path)
    back = read_growth_results(spark, f"{path}/result=monthly").orderBy("rank").collect()
    assert [r.cohort_name for r in back] == NAMES
    assert {r.pct_increase for r in back} == {1.5}


def _report(spark, analysis_type, tenant="T1"):
    columns = "eg_nid string, analysis_type string, rank int, cohort_name string, value double"
    return spark.createDataFrame([(tenant, analysis_type, 1, "A", 2.0)], columns)


def test_snapshot_dates_are_written_in_full(spark, scratch):
    spark.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    path = os.path.join(scratch, "history")
    report = _report(spark, "top spending")
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        store_snapshot(spark, report, "20250331", path)
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        snapshot_history(spark, report, ["20250331"], path)
    with pytest.raises(Exception, match="non-blank tenant"):
        store_snapshot(spark, _report(spark, "top spending", " "), "2025-03-31", path)


def test_unknown_analysis_type_warns_and_is_stored(spark, scratch):
    spark.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    path = os.path.join(scratch, "history")
    with pytest.warns(UserWarning, match="falling spending"):
        store_snapshot(spark, _report(spark, "falling spending"), "2025-03-31", path)
    assert [r.analysis_type for r in read_history(spark, path).collect()] == ["falling spending"]
