import pytest

from conftest import assert_same, tables_dir
from vigila.plans import dashboard as D

CASES = [
    (D.latest_week_risk, D.LATEST_WEEK_RISK_SQL),
    (D.weekly_cases, D.WEEKLY_CASES_SQL),
    (D.attack_rates, D.ATTACK_RATES_SQL),
    (D.classify_area_risk, D.CLASSIFY_AREA_RISK_SQL),
    (D.week_snapshot, D.WEEK_SNAPSHOT_SQL),
    (D.latest_period, D.LATEST_PERIOD_SQL),
    (D.latest_risk_per_area, D.LATEST_RISK_PER_AREA_SQL),
    (D.available_weeks, D.AVAILABLE_WEEKS_SQL),
    (D.available_years, D.AVAILABLE_YEARS_SQL),
    (D.week_calendar, D.WEEK_CALENDAR_SQL),
    (D.area_rate_trend, D.AREA_RATE_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_same(job(spark, tables_dir(scale)), sql, scale)


def test_rank_areas_positions(spark):
    df = D.rank_areas(spark, tables_dir("sf0.01")).orderBy("position").collect()
    assert [r.position for r in df] == list(range(1, len(df) + 1))
    rates = [r.attack_rate for r in df if r.attack_rate is not None]
    assert rates == sorted(rates, reverse=True)
    for r in df:
        if r.attack_rate is None:
            assert r.rate_text == ""
        else:
            assert r.rate_text == f"{r.attack_rate:.2f}" or abs(float(r.rate_text) - r.attack_rate) <= 0.005 + 1e-9
