"""Weather ingest and model-feature jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from vigila import schemas
from vigila.operators import features as FT
from vigila.operators import rates as R
from vigila.operators import weather as W
from vigila.session import work_dir
from vigila.sources.store import TableStore
from vigila.sources.tables import Tables
from vigila.plans.dashboard import LABELLED_RATES_SQL

DEFAULT_AS_OF = _dt.date(2027, 1, 4)

# Reference SQL (DuckDB) for the jobs below.  Readings become integers in
# millionths so sums and half-up rounding to two places are exact.
WEEKLY_WEATHER_CTE = """
weather_keyed AS (
  SELECT response_id, kind, fetched_at, body,
         CAST(strftime(start_date, '%G') AS INTEGER) AS year, CAST(strftime(start_date, '%V') AS INTEGER) AS week
  FROM weather_responses),
weather_first AS (
  SELECT year, week, kind, arg_min(body, (fetched_at, response_id)) AS body
  FROM weather_keyed GROUP BY year, week, kind),
weather_daily AS (
  SELECT year, week, len(CAST(json_extract(body, '$.daily.time') AS VARCHAR[])) AS n,
    coalesce(list_sum(list_transform(CAST(json_extract(body, '$.daily.temperature_2m_max') AS DECIMAL(18,6)[]),
      lambda x: CAST(coalesce(x, 0) * 1000000 AS BIGINT))), 0) AS tmax,
    coalesce(list_sum(list_transform(CAST(json_extract(body, '$.daily.temperature_2m_min') AS DECIMAL(18,6)[]),
      lambda x: CAST(coalesce(x, 0) * 1000000 AS BIGINT))), 0) AS tmin,
    coalesce(list_sum(list_transform(CAST(json_extract(body, '$.daily.precipitation_sum') AS DECIMAL(18,6)[]),
      lambda x: CAST(coalesce(x, 0) * 1000000 AS BIGINT))), 0) AS rain,
    coalesce(list_sum(list_transform(CAST(json_extract(body, '$.daily.wind_speed_10m_max') AS DECIMAL(18,6)[]),
      lambda x: CAST(coalesce(x, 0) * 1000000 AS BIGINT))), 0) AS wspd,
    coalesce(list_sum(list_transform(CAST(json_extract(body, '$.daily.wind_direction_10m_dominant') AS DECIMAL(18,6)[]),
      lambda x: CAST(coalesce(x, 0) * 1000000 AS BIGINT))), 0) AS wdir
  FROM weather_first WHERE kind = 'daily'),
weather_hourly AS (
  SELECT year, week, len(CAST(json_extract(body, '$.hourly.relative_humidity_2m') AS DECIMAL(18,6)[])) AS m,
    coalesce(list_sum(list_transform(CAST(json_extract(body, '$.hourly.relative_humidity_2m') AS DECIMAL(18,6)[]),
      lambda x: CAST(coalesce(x, 0) * 1000000 AS BIGINT))), 0) AS rh
  FROM weather_first WHERE kind = 'hourly'),
weekly_weather AS (
  SELECT d.year, d.week,
    CASE WHEN n > 0 THEN CAST((2 * (tmax + tmin) + 2 * n * 10000) // (4 * n * 10000) AS DOUBLE) / 100 END AS temperature,
    CASE WHEN m > 0 THEN CAST((2 * rh + m * 10000) // (2 * m * 10000) AS DOUBLE) / 100 END AS humidity,
    CAST((2 * rain + 10000) // 20000 AS DOUBLE) / 100 AS rainfall,
    CASE WHEN n > 0 THEN CAST((2 * wspd + n * 10000) // (2 * n * 10000) AS DOUBLE) / 100 END AS wind_speed,
    CASE WHEN n > 0 THEN CAST((2 * wdir + n * 10000) // (2 * n * 10000) AS DOUBLE) / 100 END AS wind_direction
  FROM weather_daily d LEFT JOIN weather_hourly h ON d.year = h.year AND d.week = h.week)
"""

WEEKLY_WEATHER_SQL = "WITH " + WEEKLY_WEATHER_CTE + """
SELECT year, week, temperature, humidity, rainfall, wind_speed, wind_direction FROM weekly_weather
"""

INGEST_WEATHER_SQL = "WITH " + WEEKLY_WEATHER_CTE + """
SELECT year, week,
  CASE WHEN year(CAST(make_date(year, 1, 4) - INTERVAL (isodow(make_date(year, 1, 4)) - 1) DAY
                      + INTERVAL (7 * (week - 1)) DAY AS DATE)) < year THEN 'January'
       ELSE monthname(CAST(make_date(year, 1, 4) - INTERVAL (isodow(make_date(year, 1, 4)) - 1) DAY
                      + INTERVAL (7 * (week - 1)) DAY AS DATE)) END AS month,
  temperature, humidity, rainfall, wind_speed, wind_direction FROM weekly_weather
"""

WEATHER_CLIMATOLOGY_SQL = "WITH " + WEEKLY_WEATHER_CTE + """
SELECT week, avg(temperature) AS temperature, avg(humidity) AS humidity, avg(rainfall) AS rainfall,
       avg(wind_speed) AS wind_speed, avg(wind_direction) AS wind_direction
FROM weekly_weather GROUP BY week
"""

READ_WEATHER_JSON_SQL = """
WITH d AS (
  SELECT response_id,
    CAST(json_extract(body, '$.daily.time') AS VARCHAR[]) AS t,
    CAST(json_extract(body, '$.daily.temperature_2m_max') AS DOUBLE[]) AS a,
    CAST(json_extract(body, '$.daily.temperature_2m_min') AS DOUBLE[]) AS b,
    CAST(json_extract(body, '$.daily.precipitation_sum') AS DOUBLE[]) AS c,
    CAST(json_extract(body, '$.daily.wind_speed_10m_max') AS DOUBLE[]) AS e,
    CAST(json_extract(body, '$.daily.wind_direction_10m_dominant') AS DOUBLE[]) AS f
  FROM weather_responses WHERE kind = 'daily')
SELECT response_id, CAST(t[i] AS DATE) AS day, a[i] AS temp_max, b[i] AS temp_min, c[i] AS rain,
       e[i] AS wind_speed, f[i] AS wind_dir
FROM d, range(1, len(t) + 1) r(i)
"""

MISSING_WEATHER_WEEKS_SQL = """
WITH k AS (SELECT DISTINCT year, week FROM upload_batches WHERE year IS NOT NULL AND week IS NOT NULL
           AND year BETWEEN 1 AND 9998),
c AS (SELECT year, week,
        CAST(make_date(year, 1, 4) - INTERVAL (isodow(make_date(year, 1, 4)) - 1) DAY
             + INTERVAL (7 * (week - 1)) DAY AS DATE) AS week_start,
        CAST(strftime(make_date(year, 12, 28), '%V') AS INTEGER) AS wy
      FROM k)
SELECT year, week, week_start, CAST(week_start + INTERVAL 6 DAY AS DATE) AS week_end FROM c
WHERE week BETWEEN 1 AND wy
  AND week_start NOT IN (SELECT start_date FROM weather_responses WHERE kind = 'daily' AND start_date IS NOT NULL)
"""

FEATURES_CTE = LABELLED_RATES_SQL.rstrip() + ",\n" + WEEKLY_WEATHER_CTE + """,
features AS (
  SELECT l.area, l.year, l.week, l.population, w.temperature, w.humidity, w.rainfall, w.wind_speed,
         w.wind_direction, l.attack_rate, l.risk, l.cases
  FROM labelled l LEFT JOIN weekly_weather w ON l.year = w.year AND l.week = w.week)
"""

FEATURE_TABLE_SQL = FEATURES_CTE + """
SELECT area, year, week, population, temperature, humidity, rainfall, wind_speed, wind_direction, attack_rate, risk
FROM features
"""

CITY_CTE = FEATURES_CTE + """
, city AS (
  SELECT year, week, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(population) AS BIGINT) AS population,
         avg(temperature) AS temperature, avg(humidity) AS humidity, avg(rainfall) AS rainfall,
         avg(wind_speed) AS wind_speed, avg(wind_direction) AS wind_direction
  FROM features GROUP BY year, week),
city_rates AS (
  SELECT *, CASE WHEN population > 0 THEN cases / population * 100 END AS attack_rate FROM city),
city_stats AS (SELECT avg(attack_rate) AS m, coalesce(stddev_samp(attack_rate), 0) AS s
               FROM city_rates WHERE attack_rate IS NOT NULL)
"""

CITYWIDE_WEEKLY_SQL = CITY_CTE + """
SELECT year, week, cases, population, temperature, humidity, rainfall, wind_speed, wind_direction, attack_rate
FROM city_rates
"""

CLASSIFY_CITY_RISK_SQL = CITY_CTE + """
SELECT year, week, attack_rate,
       CASE WHEN attack_rate > m + 2 * s + 1e-12 THEN 'High Risk'
            WHEN attack_rate > m + s + 1e-12 THEN 'Moderate Risk' ELSE 'Low Risk' END AS risk
FROM city_rates, city_stats
"""

LATEST_POPULATION_CTE = """
WITH latest AS (
  SELECT area, arg_max({'year': year, 'week': week, 'population': population}, (year, week, -population_id)) AS r
  FROM population WHERE area IS NOT NULL AND year IS NOT NULL AND week IS NOT NULL GROUP BY area),
lp AS (SELECT area, r.year AS year, r.week AS week, r.population AS population FROM latest)
"""

LATEST_POPULATION_SQL = LATEST_POPULATION_CTE + "SELECT area, year, week, population FROM lp"

CITYWIDE_POPULATION_SQL = LATEST_POPULATION_CTE + """
SELECT (SELECT CAST(sum(population) AS BIGINT) FROM lp) AS latest_sum,
       (SELECT CAST(sum(population) AS BIGINT) FROM population) AS history_sum
"""

FUTURE_GRID_CTE = LATEST_POPULATION_CTE + """
, steps AS (SELECT CAST(s AS INTEGER) AS step, CAST(DATE '2027-01-04' + INTERVAL (7 * s) DAY AS DATE) AS monday
            FROM range(0, 10) t(s)),
grid AS (
  SELECT lp.area, steps.step, CAST(strftime(steps.monday, '%G') AS INTEGER) AS year,
         CAST(strftime(steps.monday, '%V') AS INTEGER) AS week, lp.population
  FROM lp, steps)
"""

FUTURE_GRID_SQL = FUTURE_GRID_CTE + "SELECT area, step, year, week, population FROM grid"

FUTURE_FEATURES_SQL = FUTURE_GRID_CTE + ", " + WEEKLY_WEATHER_CTE + """,
clim AS (SELECT week, avg(temperature) AS temperature, avg(humidity) AS humidity, avg(rainfall) AS rainfall,
                avg(wind_speed) AS wind_speed, avg(wind_direction) AS wind_direction
         FROM weekly_weather GROUP BY week)
SELECT g.area, g.step, g.year, g.week, g.population, c.temperature, c.humidity, c.rainfall, c.wind_speed,
       c.wind_direction
FROM grid g LEFT JOIN clim c ON g.week = c.week
"""


def read_weather_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per day of every landed daily weather answer."""
    return W.daily_rows(Tables(spark, tables_dir).weather_responses)


def weekly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly weather per ISO week from the first landed answers."""
    return W.weekly_weather(Tables(spark, tables_dir).weather_responses)


def ingest_weather(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Append weekly weather for weeks not yet in the store's weather table; return the table."""
    root = store_root or work_dir(spark, "weather")
    store = TableStore(spark, root, {"weather": schemas.WEATHER})
    weekly = W.with_month(W.weekly_weather(Tables(spark, tables_dir).weather_responses))
    new = weekly.join(store.read("weather").select("year", "week"), ["year", "week"], "left_anti")
    store.publish(appends={"weather": new})
    return store.read("weather")


def weather_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical weather per ISO week number across years."""
    return W.climatology(W.weekly_weather(Tables(spark, tables_dir).weather_responses))


def missing_weather_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload weeks that still lack a daily weather answer, with Monday and Sunday."""
    t = Tables(spark, tables_dir)
    return W.missing_weeks(t.upload_batches, t.weather_responses)


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows with cases: labelled area-week rates, population and weekly weather."""
    t = Tables(spark, tables_dir)
    return FT.feature_table(R.classified_rates(t.case_records, t.population), W.weekly_weather(t.weather_responses))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-week model features with the yearly risk label."""
    return features(spark, tables_dir).drop("cases")


def citywide_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-wide weekly cases, population, mean weather and unrounded rate."""
    return FT.citywide_weekly(features(spark, tables_dir))


def classify_city_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City weeks labelled against the mean and sample sd of all weeks."""
    return FT.classify_city(citywide_weekly(spark, tables_dir)).select("year", "week", "attack_rate", "risk")


def latest_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's population at its last reported week."""
    return FT.latest_population(Tables(spark, tables_dir).population)


def citywide_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City population as the sum of latest area populations, and as the sum of all rows."""
    pop = Tables(spark, tables_dir).population
    return FT.city_population(pop)


def future_grid(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """Every area with a population row for each of the next n weeks."""
    return FT.future_grid(FT.latest_population(Tables(spark, tables_dir).population), as_of, n)


def future_features(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """The future grid with week-number climatology."""
    t = Tables(spark, tables_dir)
    grid = FT.future_grid(FT.latest_population(t.population), as_of, n)
    return FT.future_features(grid, W.climatology(W.weekly_weather(t.weather_responses)))
