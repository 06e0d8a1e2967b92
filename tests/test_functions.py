"""Hand-computed cases for the column functions and small operators."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigila.functions import calendar
from vigila.functions.geo import fixed2, haversine_km
from vigila.operators import facilities as FA
from vigila.operators import features as FT
from vigila.operators import rates as R
from vigila.operators import weather as W


def _labels(spark, rates, by_year=True):
    rows = [("a%02d" % i, 2024, i + 1, float(r)) for i, r in enumerate(rates)]
    df = spark.createDataFrame(rows, "area string, year int, week int, attack_rate double")
    if by_year:
        out = R.classify_by_year(df)
    else:
        out = FT.classify_city(df.withColumnRenamed("area", "k"))
    return [r.risk for r in out.orderBy("week").collect()]


@pytest.mark.parametrize("rates,population_sd,sample_sd", [
    ([1] * 8 + [6, 10], ["Low Risk"] * 8 + ["Moderate Risk", "High Risk"],
     ["Low Risk"] * 8 + ["Moderate Risk", "High Risk"]),
    ([1, 1, 1, 1, 2, 5], ["Low Risk"] * 5 + ["High Risk"], ["Low Risk"] * 5 + ["Moderate Risk"]),
    ([0, 0, 0, 0, 5], ["Low Risk"] * 4 + ["Moderate Risk"], ["Low Risk"] * 4 + ["Moderate Risk"]),
    ([3], ["Low Risk"], ["Low Risk"]),
    ([2, 2, 2], ["Low Risk"] * 3, ["Low Risk"] * 3),
])
def test_risk_rules(spark, rates, population_sd, sample_sd):
    assert _labels(spark, rates) == population_sd
    assert _labels(spark, rates, by_year=False) == sample_sd


@pytest.mark.parametrize("year,week,monday,sunday,month", [
    (2025, 1, dt.date(2024, 12, 30), dt.date(2025, 1, 5), "January"),
    (2025, 5, dt.date(2025, 1, 27), dt.date(2025, 2, 2), "January"),
    (2025, 6, dt.date(2025, 2, 3), dt.date(2025, 2, 9), "February"),
    (2021, 1, dt.date(2021, 1, 4), dt.date(2021, 1, 10), "January"),
    (2020, 53, dt.date(2020, 12, 28), dt.date(2021, 1, 3), "December"),
])
def test_iso_calendar(spark, year, week, monday, sunday, month):
    df = spark.createDataFrame([(year, week)], "year int, week int")
    row = calendar.with_calendar(df).collect()[0]
    assert (row.monday, row.sunday, row.month) == (monday, sunday, month)
    assert row.label == f"{monday} to {sunday}"


def test_week_53_only_where_it_exists(spark):
    df = spark.createDataFrame([(2020, 53), (2021, 53), (2026, 53), (2025, 0), (2025, 54)], "year int, week int")
    got = [r[0] for r in df.select(calendar.is_iso_week("year", "week")).collect()]
    assert got == [True, False, True, False, False]


def test_future_weeks_roll_over_by_date(spark):
    rows = calendar.future_weeks(spark, dt.date(2025, 12, 10), 56).orderBy("step").collect()
    assert (rows[0].year, rows[0].week) == (2025, 50)
    assert (rows[55].year, rows[55].week) == (2026, 53)


@pytest.mark.parametrize("a,b,km", [
    ((0, 0), (0, 1), "111.19"), ((14, 121), (14.05, 121), "5.56"),
    ((14, 121), (14, 121.08), "8.63"), ((0, 0), (0, 180), "20015.09"),
])
def test_haversine(spark, a, b, km):
    df = spark.createDataFrame([tuple(float(x) for x in (*a, *b))], "la double, lo double, lb double, lob double")
    d = haversine_km(F.col("la"), F.col("lo"), F.col("lb"), F.col("lob"))
    assert df.select(fixed2(d)).collect()[0][0] == km


def test_addresses(spark):
    df = spark.createDataFrame([(1, "North Clinic, Main St, Riverside, Province, 1000, Country"),
                                (2, "Clinic, Town, Province, Country")], "place_id long, display_name string")
    got = {r.place_id: (r.name, r.address) for r in FA.addresses(df).collect()}
    assert got == {1: ("North Clinic", "Main St, Riverside"), 2: ("Clinic", "")}


def test_weekly_weather_hand_case(spark):
    # A made-up two-day daily answer and a three-hour hourly answer for one week.
    daily = {"daily": {"time": ["2025-01-06", "2025-01-07"], "temperature_2m_max": [30, 32],
                       "temperature_2m_min": [22, 24], "precipitation_sum": [1.5, 2.5],
                       "wind_speed_10m_max": [10, 14], "wind_direction_10m_dominant": [350, 10]}}
    hourly = {"hourly": {"time": ["2025-01-06T00:00", "2025-01-06T01:00", "2025-01-06T02:00"],
                         "relative_humidity_2m": [70, 80, 90]}}
    at = dt.datetime(2025, 1, 13)
    rows = [(1, "daily", dt.date(2025, 1, 6), dt.date(2025, 1, 12), at, json.dumps(daily)),
            (2, "hourly", dt.date(2025, 1, 6), dt.date(2025, 1, 12), at, json.dumps(hourly))]
    df = spark.createDataFrame(rows, "response_id long, kind string, start_date date, end_date date, "
                                     "fetched_at timestamp, body string")
    r = W.weekly_weather(df).collect()[0]
    assert (r.year, r.week) == (2025, 2)
    assert (r.temperature, r.rainfall, r.wind_speed, r.wind_direction, r.humidity) == (27.0, 4.0, 12.0, 180.0, 80.0)


def test_weather_rows_with_short_and_null_readings(spark):
    # A made-up daily answer: one reading array is shorter than the days, another holds a null.
    daily = {"daily": {"time": ["2025-01-06", "2025-01-07", "2025-01-08"], "temperature_2m_max": [30, None, 32],
                       "temperature_2m_min": [20, 21], "precipitation_sum": [1, 2, 3],
                       "wind_speed_10m_max": [10, 10, 10], "wind_direction_10m_dominant": [90, 90, 90]}}
    at = dt.datetime(2025, 1, 13)
    rows = [(7, "daily", dt.date(2025, 1, 6), dt.date(2025, 1, 12), at, json.dumps(daily))]
    df = spark.createDataFrame(rows, "response_id long, kind string, start_date date, end_date date, "
                                     "fetched_at timestamp, body string")
    days = W.daily_rows(df).orderBy("day").collect()
    assert [(r.day.day, r.temp_max, r.temp_min) for r in days] == [(6, 30.0, 20.0), (7, None, 21.0), (8, 32.0, None)]
    week = W.weekly_weather(df).collect()[0]
    # Nulls add nothing but still count: (62 / 3 + 41 / 3) / 2 = 17.1666... -> 17.17; no hourly answer.
    assert (week.temperature, week.rainfall, week.humidity) == (17.17, 6.0, None)


def test_future_grid_crosses_week_53(spark):
    latest = spark.createDataFrame([("North", 2026, 44, 1200)], "area string, year int, week int, population long")
    rows = FT.future_grid(latest, "2026-12-24", 4).orderBy("step").collect()
    assert [(r.year, r.week) for r in rows] == [(2026, 52), (2026, 53), (2027, 1), (2027, 2)]
    assert all(r.population == 1200 for r in rows)
