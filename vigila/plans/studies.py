"""Studies of the reported history: outbreaks, forecast accuracy, and weather that goes ahead of case rates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigila.functions import calendar
from vigila.operators import rates as R
from vigila.operators import weather as W
from vigila.plans.dashboard import LABELLED_RATES_SQL
from vigila.plans.weather_features import CITY_CTE, citywide_weekly
from vigila.sources.tables import Tables

LABELS = ["Low Risk", "Moderate Risk", "High Risk"]

# Reference SQL (DuckDB).  A week's Monday follows from the Monday of week 1, which holds 4 January.
_MONDAY = "CAST(make_date(year, 1, 4) - INTERVAL (isodow(make_date(year, 1, 4)) - 1) DAY + INTERVAL (7 * (week - 1)) DAY AS DATE)"
_REAL_WEEK = "week BETWEEN 1 AND CAST(strftime(make_date(year, 12, 28), '%V') AS INTEGER)"

RISK_EPISODES_SQL = LABELLED_RATES_SQL + f"""
, risky AS (SELECT *, {_MONDAY} AS monday FROM labelled WHERE risk IN ('Moderate Risk', 'High Risk') AND {_REAL_WEEK}),
runs AS (SELECT *, monday - CAST(7 * row_number() OVER (PARTITION BY area ORDER BY monday) AS INTEGER) AS run FROM risky)
SELECT area, min(monday) AS first_week, max(monday) AS last_week, CAST(count(*) AS INTEGER) AS weeks,
       CAST(count(*) FILTER (risk = 'High Risk') AS INTEGER) AS high_weeks, CAST(sum(cases) AS BIGINT) AS cases,
       max(attack_rate) AS peak_rate, first(monday ORDER BY attack_rate DESC, monday) AS peak_week
FROM runs GROUP BY area, run
"""

FORECAST_ACCURACY_SQL = LABELLED_RATES_SQL + f"""
, made AS (
  SELECT id, made_on, lower(trim(area)) AS place, predicted_risk, TRY_CAST(left(week_range, 10) AS DATE) AS monday
  FROM past_forecasts
  WHERE area IS NOT NULL AND predicted_risk IN ('Low Risk', 'Moderate Risk', 'High Risk')
    AND regexp_matches(week_range, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
counting AS (
  SELECT made_on, place, monday, arg_min(predicted_risk, id) AS predicted,
         CAST((monday - CAST(date_trunc('week', made_on) AS DATE)) // 7 AS INTEGER) AS weeks_ahead
  FROM made WHERE isodow(monday) = 1 AND monday >= CAST(date_trunc('week', made_on) AS DATE)
  GROUP BY made_on, place, monday),
reported AS (
  SELECT lower(trim(area)) AS place, {_MONDAY} AS monday, arg_min(risk, area) AS risk
  FROM labelled WHERE attack_rate IS NOT NULL AND {_REAL_WEEK} GROUP BY 1, 2)
SELECT weeks_ahead, count(*) AS forecasts, count(risk) AS scored, count(*) FILTER (risk = predicted) AS correct,
       CASE WHEN count(risk) > 0 THEN count(*) FILTER (risk = predicted) / count(risk) END AS accuracy,
       count(*) FILTER (risk = 'High Risk') AS high_reported,
       count(*) FILTER (risk = 'High Risk' AND predicted = 'High Risk') AS high_found
FROM counting LEFT JOIN reported USING (place, monday) GROUP BY weeks_ahead
"""

WEATHER_LAGS_SQL = CITY_CTE + f"""
, rated AS (SELECT {_MONDAY} AS monday, attack_rate FROM city_rates WHERE attack_rate IS NOT NULL AND {_REAL_WEEK}),
readings AS (
  SELECT {_MONDAY} AS monday, measure, reading
  FROM (UNPIVOT weekly_weather ON temperature, humidity, rainfall, wind_speed, wind_direction INTO NAME measure VALUE reading)),
grid AS (SELECT measure, CAST(lag AS INTEGER) AS lag
         FROM (VALUES ('temperature'), ('humidity'), ('rainfall'), ('wind_speed'), ('wind_direction')) m(measure), range(13) l(lag)),
paired AS (SELECT measure, lag, attack_rate, reading FROM grid JOIN readings USING (measure)
           JOIN rated ON rated.monday = readings.monday + 7 * lag)
SELECT measure, lag, count(reading) AS pairs,
       CASE WHEN count(DISTINCT attack_rate) > 1 AND count(DISTINCT reading) > 1 THEN corr(attack_rate, reading) END AS correlation
FROM grid LEFT JOIN paired USING (measure, lag) GROUP BY measure, lag
"""


def _place(area: str):
    return F.lower(F.trim(area))


def risk_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's outbreaks: unbroken runs of weeks at Moderate or High Risk, with length, cases and peak.

    Runs go on across years.  A week at Low Risk or without a rate ends one.  The window holds one
    row per risky week of an area, so the calendar bounds it.
    """
    t = Tables(spark, tables_dir)
    monday = calendar.iso_monday("year", "week")
    risky = (R.classified_rates(t.case_records, t.population).where(F.col("risk").isin(LABELS[1:]))
              .withColumn("monday", monday).where("monday is not null"))
    number = F.row_number().over(Window.partitionBy("area").orderBy("monday"))
    peak = F.max_by("monday", F.struct("attack_rate", -F.unix_date("monday")))
    return (risky.withColumn("run", F.date_sub("monday", 7 * number)).groupBy("area", "run")
                 .agg(F.min("monday").alias("first_week"), F.max("monday").alias("last_week"), F.count("*").cast("int").alias("weeks"),
                      F.count_if(F.col("risk") == "High Risk").cast("int").alias("high_weeks"), F.sum("cases").alias("cases"),
                      F.max("attack_rate").alias("peak_rate"), peak.alias("peak_week"))
                 .drop("run"))


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often stored forecasts met the risk reported later, by how many weeks ahead they were made.

    Areas match without regard to case and outer spaces.  Repeated forecasts of one run count once,
    by the smallest id.
    """
    t = Tables(spark, tables_dir)
    dated = F.when(F.col("week_range").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_date(F.substring("week_range", 1, 10), "yyyy-MM-dd"))
    ahead = F.datediff("monday", calendar.week_start("made_on"))
    made = (t.past_forecasts.where(F.col("area").isNotNull() & F.col("predicted_risk").isin(LABELS))
             .select("id", "made_on", _place("area").alias("place"), "predicted_risk", dated.alias("monday"))
             .where((F.weekday("monday") == 0) & (ahead >= 0))
             .groupBy("made_on", "place", "monday").agg(F.min_by("predicted_risk", "id").alias("predicted"))
             .withColumn("weeks_ahead", (ahead / 7).cast("int")))
    reported = (R.classified_rates(t.case_records, t.population).where("attack_rate is not null")
                 .withColumn("monday", calendar.iso_monday("year", "week")).where("monday is not null")
                 .groupBy(_place("area").alias("place"), "monday").agg(F.min_by("risk", "area").alias("risk")))
    high = F.col("risk") == "High Risk"
    counts = made.join(reported, ["place", "monday"], "left").groupBy("weeks_ahead").agg(
        F.count("*").alias("forecasts"), F.count("risk").alias("scored"), F.count_if(F.col("risk") == F.col("predicted")).alias("correct"),
        F.count_if(high).alias("high_reported"), F.count_if(high & (F.col("predicted") == "High Risk")).alias("high_found"))
    return counts.select("weeks_ahead", "forecasts", "scored", "correct", F.try_divide("correct", "scored").alias("accuracy"),
                         "high_reported", "high_found")


def weather_lags(spark: SparkSession, tables_dir: str, max_lag: int = 12) -> DataFrame:
    """Correlation of the city's weekly attack rate with each weather measure up to ``max_lag`` weeks earlier."""
    monday = calendar.iso_monday("year", "week")
    rated = (citywide_weekly(spark, tables_dir).where("attack_rate is not null").select(monday.alias("monday"), "attack_rate")
             .where("monday is not null"))
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag)))
    weather = W.weekly_weather(Tables(spark, tables_dir).weather_responses).select(monday.alias("seen"), *W.MEASURES)
    later = weather.withColumn("lag", lags).withColumn("monday", F.date_add("seen", 7 * F.col("lag")))
    paired = later.join(rated, "monday")
    every = spark.range(1).select(lags.alias("lag"))

    def against(measure: str) -> DataFrame:
        rate = F.when(F.col(measure).isNotNull(), F.col("attack_rate"))
        varied = (F.min(rate) < F.max(rate)) & (F.min(measure) < F.max(measure))
        found = paired.groupBy("lag").agg(F.count(measure).alias("pairs"), F.when(varied, F.corr(rate, measure)).alias("correlation"))
        return every.join(found, "lag", "left").select(F.lit(measure).alias("measure"), "lag", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "correlation")

    return reduce(DataFrame.unionAll, map(against, W.MEASURES))
