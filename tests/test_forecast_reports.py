import pytest

from conftest import assert_same, tables_dir
from vigila.plans import forecast_reports as P

CASES = [
    (P.forecast_for_areas, P.FORECAST_FOR_AREAS_SQL),
    (P.forecast_for_week, P.FORECAST_FOR_WEEK_SQL),
    (P.forecast_risk_by_week, P.FORECAST_RISK_BY_WEEK_SQL),
    (P.forecast_areas, P.FORECAST_AREAS_SQL),
    (P.forecast_weeks, P.FORECAST_WEEKS_SQL),
    (P.forecast_by_severity, P.FORECAST_BY_SEVERITY_SQL),
    (P.risk_scores, P.RISK_SCORES_SQL),
    (P.map_risk, P.MAP_RISK_SQL),
    (P.map_forecast, P.MAP_FORECAST_SQL),
    (P.export_forecast_csv, P.EXPORT_FORECAST_CSV_SQL),
    (P.read_area_features, P.READ_AREA_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_same(job(spark, tables_dir(scale)), sql, scale)
