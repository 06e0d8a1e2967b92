import glob
import json

import pytest

from conftest import assert_same, duck, tables_dir
from vigila.plans import forecast_reports, studies

CASES = [
    (studies.risk_episodes, studies.RISK_EPISODES_SQL),
    (studies.forecast_accuracy, studies.FORECAST_ACCURACY_SQL),
    (studies.weather_lags, studies.WEATHER_LAGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_same(job(spark, tables_dir(scale)), sql, scale)


def written(folder, name):
    files = sorted(glob.glob(f"{folder}/{name}_*.json/part-*"))
    return [line for file in files for line in open(file, encoding="utf-8").read().splitlines()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_written_forecasts_are_json_records(spark, tmp_path, scale):
    rows = forecast_reports.export_forecast_json(spark, tables_dir(scale), str(tmp_path)).collect()
    stored = duck(scale).execute("SELECT id, area, week_range, predicted_risk FROM forecast_results ORDER BY id").fetchall()
    for name, kept in (("barangay", [r for r in stored if r[1]]), ("citywide", [r for r in stored if not r[1]])):
        want = [({"Barangay": a} if a else {}) | {"week_range": w, "predicted_risk": p} for _, a, w, p in kept]
        own = sorted((r for r in rows if r.document == name), key=lambda r: r.position)
        assert [r.position for r in own] == list(range(1, len(kept) + 1))
        assert [json.loads(r.json) for r in own] == want == [json.loads(x) for x in written(tmp_path, f"{name}-forecast")]
