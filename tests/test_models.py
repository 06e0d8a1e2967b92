"""Splits, oversampling and the classifiers on made-up rows and on the stored tables."""

import math
import random
import time

import pytest

from conftest import assert_same, tables_dir
from vigila.plans import models as M


def test_label_codes(spark):
    assert_same(M.encode_labels(spark, tables_dir("sf0.01")), M.ENCODE_LABELS_SQL)
    assert_same(M.class_distribution(spark, tables_dir("sf0.01")), M.CLASS_DISTRIBUTION_SQL)


def _classes(spark, sizes):
    rows = [(f"{label[0]}{i:05d}", label) for label, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "id string, risk string")


def test_planted_signal_is_learned(spark):
    # Made-up weekly rows whose label is a step function of rainfall.
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        rain = rnd.random() * 100
        risk = "High Risk" if rain > 80 else ("Moderate Risk" if rain > 50 else "Low Risk")
        rows.append((2020 + i // 53, i % 53 + 1, 1000 + i, 27.0, 80.0, rain, 10.0, 180.0, risk))
    df = spark.createDataFrame(rows, "year int, week int, population long, temperature double, humidity double, "
                                     "rainfall double, wind_speed double, wind_direction double, risk string")
    model, split = M.fit_city_model(df, rounds=20)
    test = split.where("split = 'test'")
    scored = model.transform(test).collect()
    acc = sum(r.risk == r.predicted_risk for r in scored) / len(scored)
    train = split.where("split = 'train'").groupBy("risk").count().collect()
    majority = max(r["count"] for r in train) / sum(r["count"] for r in train)
    assert acc > majority


def test_log_loss_of_a_class_absent_from_training(spark):
    rows = [("Low Risk", [0.75, 0.25]), ("High Risk", [0.75, 0.25])]
    scored = spark.createDataFrame(rows, "risk string, shares array<double>")
    found = M.log_loss(scored, ["Low Risk", "Moderate Risk"]).first()
    assert found.rows == 2 and found.log_loss == pytest.approx((-math.log(0.75) - math.log(1e-15)) / 2)


def test_model_queries_end_to_end(spark, tmp_path):
    source, rounds = tables_dir("sf0.001"), 5
    for name in ("case_records", "population", "weather_responses"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    tables = str(tmp_path)
    counts = {r.model: r for r in M.refresh_models(spark, tables, rounds).collect()}
    assert all(r.train_rows + r.validation_rows + r.test_rows == r.labelled_rows for r in counts.values())
    for name, job in (("area", M.train_area_model), ("city", M.train_city_model)):
        scored = job(spark, tables, rounds).collect()
        assert len(scored) == counts[name].test_rows and {r.predicted_risk for r in scored} <= {"Low Risk", "Moderate Risk", "High Risk"}
    losses = {r.model: r for r in M.validation_log_loss(spark, tables, rounds).collect()}
    assert all(losses[n].rows == counts[n].validation_rows and 0 <= losses[n].log_loss < 3 for n in counts)
    trip = M.model_round_trip(spark, tables, rounds).collect()
    assert len(trip) == counts["area"].labelled_rows and all(r.before == r.after for r in trip)
    areas = {r.area for r in trip}
    ahead = M.forecast_area_risk(spark, tables, n=3, rounds=rounds).collect()
    assert {(r.area, r.step) for r in ahead} == {(a, k) for a in areas for k in range(3)}
    assert [r.step for r in M.forecast_city_risk(spark, tables, n=4, rounds=rounds).orderBy("step").collect()] == [0, 1, 2, 3]


def test_changed_tables_have_their_own_models(spark, tmp_path):
    source = tables_dir("sf0.001")
    for name in ("case_records", "population", "weather_responses"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = M.registry_for(spark, str(tmp_path)).root
    assert M.registry_for(spark, str(tmp_path)).root == before
    spark.read.parquet(f"{source}/population.parquet").limit(1).write.mode("append").parquet(f"{tmp_path}/population.parquet")
    assert M.registry_for(spark, str(tmp_path)).root != before
