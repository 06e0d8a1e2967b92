"""Landed weather-archive answers to weekly weather.

Each answer covers one ISO week.  The earliest fetched daily and hourly
answer of each week win (ties: smaller response_id), picked with one
``min_by`` whose partial aggregation keeps a single body per week in each
task before the shuffle.  Readings are parsed as decimals, so the weekly
sums and the half-up rounding to two places are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigila.functions import calendar

READING = T.DecimalType(18, 6)
DAILY_MEASURES = ["temperature_2m_max", "temperature_2m_min", "precipitation_sum",
                  "wind_speed_10m_max", "wind_direction_10m_dominant"]
DAILY_SCHEMA = T.StructType([T.StructField("daily", T.StructType(
    [T.StructField("time", T.ArrayType(T.StringType()))]
    + [T.StructField(m, T.ArrayType(READING)) for m in DAILY_MEASURES]))])
HOURLY_SCHEMA = T.StructType([T.StructField("hourly", T.StructType([
    T.StructField("time", T.ArrayType(T.StringType())),
    T.StructField("relative_humidity_2m", T.ArrayType(READING))]))])
MEASURES = ["temperature", "humidity", "rainfall", "wind_speed", "wind_direction"]


def daily_rows(responses: DataFrame) -> DataFrame:
    """One row per day of every daily answer: response_id, day and the five readings."""
    parsed = (responses.where(F.col("kind") == "daily")
                       .select("response_id", F.from_json("body", DAILY_SCHEMA).alias("j")))
    d = parsed.select("response_id", "j.daily.*")

    def at(col: str, i) -> Column:
        return F.try_element_at(F.col(col), i + 1).cast("double")

    days = F.transform(F.coalesce(F.col("time"), F.array().cast("array<string>")), lambda t, i: F.struct(
        F.try_to_date(t).alias("day"),
        at("temperature_2m_max", i).alias("temp_max"),
        at("temperature_2m_min", i).alias("temp_min"),
        at("precipitation_sum", i).alias("rain"),
        at("wind_speed_10m_max", i).alias("wind_speed"),
        at("wind_direction_10m_dominant", i).alias("wind_dir")))
    return d.select("response_id", F.inline(days))


def first_answers(responses: DataFrame, kind: str) -> DataFrame:
    """The earliest fetched answer of ``kind`` per ISO week of start_date: year, week, body."""
    keyed = (responses.where(F.col("kind") == kind)
                      .select("response_id", "fetched_at", "body",
                              calendar.iso_year("start_date").cast("int").alias("year"),
                              calendar.iso_week("start_date").cast("int").alias("week")))
    # Partial aggregation keeps one body per week in each task before the shuffle.
    return (keyed.groupBy("year", "week")
                 .agg(F.min_by("body", F.struct("fetched_at", "response_id")).alias("body")))


def _sum(arr: str) -> Column:
    """Sum of a decimal array, nulls adding 0."""
    zero = F.lit(0).cast(T.DecimalType(28, 6))
    return F.aggregate(F.coalesce(F.col(arr), F.array().cast(T.ArrayType(READING))), zero,
                       lambda acc, x: (acc + F.coalesce(x, F.lit(0).cast(READING))).cast(T.DecimalType(28, 6)))


def _r2(c: Column) -> Column:
    return F.round(c, 2).cast("double")


def weekly_weather(responses: DataFrame) -> DataFrame:
    """Weekly temperature, humidity, rainfall, wind speed and plain-mean direction per ISO year-week."""
    daily = first_answers(responses, "daily").select(
        "year", "week", F.from_json("body", DAILY_SCHEMA).alias("j")).select("year", "week", "j.daily.*")
    n = F.size(F.col("time"))
    daily = daily.select(
        "year", "week",
        F.when(n > 0, _r2((_sum("temperature_2m_max") / n + _sum("temperature_2m_min") / n) / 2)).alias("temperature"),
        _r2(_sum("precipitation_sum")).alias("rainfall"),
        F.when(n > 0, _r2(_sum("wind_speed_10m_max") / n)).alias("wind_speed"),
        F.when(n > 0, _r2(_sum("wind_direction_10m_dominant") / n)).alias("wind_direction"))
    hourly = first_answers(responses, "hourly").select(
        "year", "week", F.from_json("body", HOURLY_SCHEMA).alias("j")).select(
        "year", "week", F.col("j.hourly.relative_humidity_2m").alias("rh"))
    m = F.size(F.col("rh"))
    hourly = hourly.select("year", "week", F.when(m > 0, _r2(_sum("rh") / m)).alias("humidity"))
    return (daily.join(F.broadcast(hourly), ["year", "week"], "left")
                 .select("year", "week", *MEASURES))


def with_month(weekly: DataFrame) -> DataFrame:
    return weekly.select("year", "week", calendar.week_month("year", "week").alias("month"), *MEASURES)


def climatology(weekly: DataFrame) -> DataFrame:
    """Mean of each weekly measure per ISO week number across years (nulls skipped)."""
    return weekly.groupBy("week").agg(*[F.avg(m).alias(m) for m in MEASURES])


def missing_weeks(batches: DataFrame, responses: DataFrame) -> DataFrame:
    """Valid (year, week) of upload batches with no daily answer starting on that Monday."""
    weeks = (batches.where(F.col("year").isNotNull() & F.col("week").isNotNull())
                    .select("year", "week").distinct()
                    .where(calendar.is_iso_week("year", "week"))
                    .withColumn("week_start", calendar.iso_monday("year", "week")))
    have = responses.where(F.col("kind") == "daily").select(F.col("start_date").alias("week_start")).distinct()
    return (weeks.join(have, "week_start", "left_anti")
                 .select("year", "week", "week_start", F.date_add("week_start", 6).alias("week_end")))
