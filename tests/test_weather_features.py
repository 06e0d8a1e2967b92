import pytest

from conftest import assert_same, tables_dir
from vigila.plans import weather_features as P

CASES = [
    (P.read_weather_json, P.READ_WEATHER_JSON_SQL),
    (P.weekly_weather, P.WEEKLY_WEATHER_SQL),
    (P.ingest_weather, P.INGEST_WEATHER_SQL),
    (P.weather_climatology, P.WEATHER_CLIMATOLOGY_SQL),
    (P.missing_weather_weeks, P.MISSING_WEATHER_WEEKS_SQL),
    (P.feature_table, P.FEATURE_TABLE_SQL),
    (P.citywide_weekly, P.CITYWIDE_WEEKLY_SQL),
    (P.classify_city_risk, P.CLASSIFY_CITY_RISK_SQL),
    (P.latest_population, P.LATEST_POPULATION_SQL),
    (P.citywide_population, P.CITYWIDE_POPULATION_SQL),
    (P.future_grid, P.FUTURE_GRID_SQL),
    (P.future_features, P.FUTURE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_same(job(spark, tables_dir(scale)), sql, scale)
