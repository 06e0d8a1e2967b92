"""Physical-plan properties: pushdown, pruning, no per-row Python, partition-count invariance."""

import pytest

from conftest import tables_dir
from vigila.plans import dashboard as D
from vigila.plans import forecast_reports as FR
from vigila.plans import ingest as I
from vigila.plans import places as P
from vigila.plans import weather_features as WF


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_both_scans(spark):
    from vigila.operators import rates as R
    from vigila.sources.tables import Tables
    t = Tables(spark, tables_dir("sf0.01"))
    plan = _plan(R.attack_rates(t.case_records, t.population, [2026]))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 2 and all("year,2026" in s for s in scans), scans


@pytest.mark.parametrize("job", [D.classify_area_risk, FR.map_risk, WF.feature_table,
                                 I.validate_upload_files, P.facilities_in_box, WF.weekly_weather])
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_do_not_depend_on_partition_count(spark):
    d = tables_dir("sf0.01")
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(sorted(map(tuple, D.classify_area_risk(spark, d).collect()), key=repr))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
