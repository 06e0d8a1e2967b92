import tempfile

import pytest

from conftest import assert_same, tables_dir
from vigila.plans import ingest as P

CASES = [
    (P.parse_upload_lines, P.PARSE_UPLOAD_LINES_SQL),
    (P.validate_upload_files, P.VALIDATE_UPLOAD_FILES_SQL),
    (P.validate_manifest, P.VALIDATE_MANIFEST_SQL),
    (P.new_batches, P.NEW_BATCHES_SQL),
    (P.stamp_case_records, P.STAMP_CASE_RECORDS_SQL),
    (P.population_rows, P.POPULATION_ROWS_SQL),
    (P.ingest_uploads, P.INGEST_UPLOADS_SQL),
    (P.bulk_load_legacy_rates, P.BULK_LOAD_LEGACY_RATES_SQL),
    (P.refresh_summary_tables, P.REFRESH_SUMMARY_TABLES_SQL),
    (P.delete_slice, P.DELETE_SLICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_same(job(spark, tables_dir(scale)), sql, scale)


def test_reclassify_years(spark):
    assert_same(P.reclassify_years(spark, tables_dir("sf0.01")), P.RECLASSIFY_YEARS_SQL, "sf0.01")


def _store_snapshot(store):
    out = {}
    for name in ("case_records", "population", "area_rates", "weather", "ingest_log"):
        out[name] = sorted(map(tuple, store.read(name).collect()), key=repr)
    return out


def test_ingest_rerun_changes_nothing(spark):
    from vigila.sources.tables import Tables
    d = tables_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="store-")
    store = P.bootstrap_store(spark, d, root)
    t = Tables(spark, d)
    P.ingest(store, t.upload_batches, t.upload_files, t.area_shapes, t.weather_responses)
    first = _store_snapshot(store)
    P.ingest(store, t.upload_batches, t.upload_files, t.area_shapes, t.weather_responses)
    assert _store_snapshot(store) == first
    accepted = [r for r in first["ingest_log"] if r[1] == "accepted"]
    assert accepted, "the sample holds accepted uploads"


def test_failed_publish_changes_nothing(spark):
    from pyspark.sql import functions as F
    from vigila.sources.tables import Tables
    d = tables_dir("sf0.001")
    store = P.bootstrap_store(spark, d, tempfile.mkdtemp(prefix="store-"))
    before = _store_snapshot(store)
    t = Tables(spark, d)
    broken = t.case_records.withColumn("cases", F.raise_error(F.lit("injected failure")).cast("bigint"))
    with pytest.raises(Exception):
        store.publish(appends={"population": t.population, "case_records": broken})
    assert _store_snapshot(store) == before


def test_delete_everything_needs_flag(spark):
    store = P.bootstrap_store(spark, tables_dir("sf0.001"), tempfile.mkdtemp(prefix="store-"))
    with pytest.raises(ValueError):
        P.delete_rows(store, ["All"], ["All"], ["All"])


def test_delete_rewrites_only_the_slice(spark):
    d = tables_dir("sf0.01")
    store = P.bootstrap_store(spark, d, tempfile.mkdtemp(prefix="store-"))
    before = store.read("case_records").count()
    counts = {r.table_name: (r.deleted, r.kept) for r in
              P.delete_rows(store, ["All"], [2025], list(range(1, 27))).collect()}
    assert counts["case_records"][0] + counts["case_records"][1] == before
    after = store.read("case_records")
    assert after.count() == counts["case_records"][1]
    assert after.where("year = 2025 AND week BETWEEN 1 AND 26").count() == 0
    assert store.read("population").count() == counts["population"][1]
