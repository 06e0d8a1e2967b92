"""Dashboard jobs over the weekly rate panel.

Every job takes ``(spark, tables_dir)`` plus its own parameters and returns a
lazy DataFrame.  Only scalars that steer a plan (such as the newest week) are
collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigila.functions import calendar
from vigila.functions.ordering import with_positions
from vigila.functions.geo import fixed2
from vigila.operators import rates as R
from vigila.sources.tables import Tables

# Reference SQL (DuckDB) for the rate rows with yearly labels, shared by the
# dashboard reports below: one row per area-week of population, cases summed,
# population from the smallest population_id, the rate rounded to 6 places and
# the label from the year's mean and population standard deviation.
LABELLED_RATES_SQL = """
WITH pop AS (
  SELECT area, year, week, arg_min(population, population_id) AS population
  FROM population
  WHERE area IS NOT NULL AND year IS NOT NULL AND week IS NOT NULL
  GROUP BY area, year, week),
wk AS (
  SELECT area, year, week, sum(cases) AS cases FROM case_records GROUP BY area, year, week),
rates AS (
  SELECT p.area, p.year, p.week, CAST(coalesce(w.cases, 0) AS BIGINT) AS cases, p.population,
         CASE WHEN p.population > 0 THEN round(coalesce(w.cases, 0) / p.population * 100, 6) END AS attack_rate
  FROM pop p LEFT JOIN wk w ON p.area = w.area AND p.year = w.year AND p.week = w.week),
stats AS (
  SELECT year, avg(attack_rate) AS m, coalesce(stddev_pop(attack_rate), 0) AS s
  FROM rates WHERE attack_rate IS NOT NULL GROUP BY year),
labelled AS (
  SELECT r.*, CASE WHEN r.attack_rate > m + 2 * s + 1e-12 THEN 'High Risk'
                   WHEN r.attack_rate > m + s + 1e-12 THEN 'Moderate Risk'
                   ELSE 'Low Risk' END AS risk
  FROM rates r LEFT JOIN stats USING (year))
"""

LATEST_WEEK_RISK_SQL = LABELLED_RATES_SQL + """
, latest AS (SELECT max(year * 100 + week) AS k FROM labelled)
SELECT area, year, week, cases, attack_rate, risk,
       CAST(row_number() OVER (ORDER BY attack_rate DESC NULLS LAST, area) AS INTEGER) AS rank
FROM labelled WHERE year * 100 + week = (SELECT k FROM latest)
"""

ATTACK_RATES_SQL = LABELLED_RATES_SQL + """
SELECT area, year, week, cases, population, attack_rate FROM rates
"""

CLASSIFY_AREA_RISK_SQL = LABELLED_RATES_SQL + """
SELECT area, year, week, attack_rate, risk FROM labelled
"""

WEEKLY_CASES_SQL = """
SELECT area, year, week, CAST(coalesce(sum(cases), 0) AS BIGINT) AS cases, count(*) AS rows
FROM case_records GROUP BY area, year, week
"""

WEEK_SNAPSHOT_SQL = LABELLED_RATES_SQL + """
SELECT area, cases, attack_rate, risk FROM labelled WHERE year = 2026 AND week = 40
"""

LATEST_PERIOD_SQL = """
WITH k AS (SELECT DISTINCT area, year, week FROM population
           WHERE area IS NOT NULL AND year IS NOT NULL AND week IS NOT NULL)
SELECT 'year' AS scope, year, max(week) AS week FROM k GROUP BY year
UNION ALL
SELECT 'all', year, week FROM (SELECT year, week FROM k ORDER BY year DESC, week DESC LIMIT 1)
"""

LATEST_RISK_PER_AREA_SQL = LABELLED_RATES_SQL + """
SELECT area, week, attack_rate, risk FROM (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY week DESC) AS rn
  FROM labelled WHERE year = 2026) WHERE rn = 1
"""

AVAILABLE_WEEKS_SQL = """
SELECT DISTINCT week FROM population WHERE year = 2026 AND week BETWEEN 1 AND 52
"""

AVAILABLE_YEARS_SQL = """
SELECT year,
       CAST(row_number() OVER (ORDER BY year DESC) AS INTEGER) AS map_order,
       CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS summary_order
FROM (SELECT DISTINCT year FROM case_records WHERE year IS NOT NULL)
"""

WEEK_CALENDAR_SQL = """
WITH k AS (SELECT DISTINCT year, week FROM case_records WHERE year IS NOT NULL AND week IS NOT NULL),
c AS (SELECT year, week,
             CAST(strftime(make_date(year, 12, 28), '%V') AS INTEGER) AS weeks_in_year,
             CAST(make_date(year, 1, 4) - INTERVAL (isodow(make_date(year, 1, 4)) - 1) DAY
                  + INTERVAL (7 * (week - 1)) DAY AS DATE) AS monday
      FROM k)
SELECT year, week, monday, CAST(monday + INTERVAL 6 DAY AS DATE) AS sunday,
       strftime(monday, '%Y-%m-%d') || ' to ' || strftime(monday + INTERVAL 6 DAY, '%Y-%m-%d') AS label,
       weeks_in_year,
       CASE WHEN year(monday) < year THEN 'January' ELSE monthname(monday) END AS month
FROM c WHERE week BETWEEN 1 AND weeks_in_year
"""


AREA_RATE_TREND_SQL = LABELLED_RATES_SQL + """
SELECT area, year, week, attack_rate,
       avg(attack_rate) OVER w AS rate_avg_4w,
       CAST(sum(cases) OVER w AS BIGINT) AS cases_4w
FROM rates
WINDOW w AS (PARTITION BY area ORDER BY year, week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""


def _rates(spark: SparkSession, tables_dir: str, years=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.classified_rates(t.case_records, t.population, years)


def latest_week_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas of the newest reported week with cases, rate and yearly label, ranked by rate.

    The newest week is read first from population's key columns, so the rate
    job then reads only that year's rows.
    """
    key = R.latest_week(Tables(spark, tables_dir).population)
    if key is None:
        latest = _rates(spark, tables_dir).limit(0)
    else:
        latest = _rates(spark, tables_dir, [key[0]]).where(F.col("week") == key[1])
    ranked = with_positions(latest, [F.col("attack_rate").desc_nulls_last(), F.col("area").asc()], "rank")
    return ranked.select("area", "year", "week", "cases", "attack_rate", "risk",
                         F.col("rank").cast("int").alias("rank"))


def area_rate_trend(spark: SparkSession, tables_dir: str, span: int = 4) -> DataFrame:
    """Each area-week rate with the mean rate and total cases of the area's last ``span`` reported weeks.

    The window is per area and holds one row per reported week, so its size is
    bounded by the calendar, not by the number of case records.
    """
    from pyspark.sql import Window
    t = Tables(spark, tables_dir)
    rates = R.attack_rates(t.case_records, t.population)
    w = Window.partitionBy("area").orderBy("year", "week").rowsBetween(-(span - 1), 0)
    return rates.select("area", "year", "week", "attack_rate",
                        F.avg("attack_rate").over(w).alias(f"rate_avg_{span}w"),
                        F.sum("cases").over(w).cast("bigint").alias(f"cases_{span}w"))


def weekly_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cases and record count per area and ISO week."""
    return R.weekly_cases(Tables(spark, tables_dir).case_records)


def attack_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per hundred residents for every area-week with a population row."""
    t = Tables(spark, tables_dir)
    return R.attack_rates(t.case_records, t.population)


def classify_area_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area-week rate labelled against its year's mean and population sd."""
    return _rates(spark, tables_dir).select("area", "year", "week", "attack_rate", "risk")


def week_snapshot(spark: SparkSession, tables_dir: str, year: int = 2026, week: int = 40) -> DataFrame:
    """Cases, rate and risk of every area in one year-week."""
    return (_rates(spark, tables_dir, [year]).where(F.col("week") == week)
            .select("area", "cases", "attack_rate", "risk"))


def rank_areas(spark: SparkSession, tables_dir: str, year: int = 2026, week: int = 40) -> DataFrame:
    """One week's areas by rate, descending, ties in Unicode collation order; rate text at 2 places."""
    snap = week_snapshot(spark, tables_dir, year, week)
    order = [F.col("attack_rate").desc_nulls_last(), F.collate(F.col("area"), "UNICODE").asc(), F.col("area").asc()]
    return (with_positions(snap, order)
            .select(F.col("position").cast("int").alias("position"), "area", "attack_rate",
                    fixed2("attack_rate").alias("rate_text"), "risk"))


def _rate_keys(population: DataFrame) -> DataFrame:
    return (population.where(F.col("area").isNotNull() & F.col("year").isNotNull() & F.col("week").isNotNull())
                      .select("year", "week"))


def latest_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest year-week overall (scope 'all') and within each year (scope 'year')."""
    from pyspark.sql import Window
    keys = _rate_keys(Tables(spark, tables_dir).population)
    per_year = keys.groupBy("year").agg(F.max("week").alias("week"))
    # One row per year: the window over them is bounded by the calendar.  The newest
    # year's row also yields the 'all' row, so population is read once.
    marked = per_year.withColumn("_newest", F.col("year") == F.max("year").over(Window.partitionBy()))
    scopes = F.when(F.col("_newest"), F.array(F.lit("year"), F.lit("all"))).otherwise(F.array(F.lit("year")))
    return marked.select(F.explode(scopes).alias("scope"), "year", "week")


def latest_risk_per_area(spark: SparkSession, tables_dir: str, year: int = 2026) -> DataFrame:
    """Each area's rate and label at its own last reported week of ``year``."""
    rows = _rates(spark, tables_dir, [year])
    last = rows.groupBy("area").agg(F.max_by(F.struct("week", "attack_rate", "risk"), "week").alias("r"))
    return last.select("area", "r.week", "r.attack_rate", "r.risk")


def available_weeks(spark: SparkSession, tables_dir: str, year: int = 2026, max_week: int = 52) -> DataFrame:
    """Distinct weeks 1..max_week of ``year`` that have population rows."""
    weeks = spark.range(1, max_week + 1).select(F.col("id").cast("int").alias("week"))
    have = Tables(spark, tables_dir).population.where(F.col("year") == year).select("week")
    return have.intersect(weeks)


def available_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct case years numbered newest-first for the map and oldest-first for the summary.

    Distinct years are bounded by the calendar, so a single ordered window is fine.
    """
    years = Tables(spark, tables_dir).case_records.where(F.col("year").isNotNull()).select("year").distinct()
    from pyspark.sql import Window
    return years.select(
        "year",
        F.row_number().over(Window.orderBy(F.desc("year"))).cast("int").alias("map_order"),
        F.row_number().over(Window.orderBy("year")).cast("int").alias("summary_order"))


def week_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monday, Sunday, label, weeks in the year and month of every reported ISO week."""
    keys = (Tables(spark, tables_dir).case_records
            .where(F.col("year").isNotNull() & F.col("week").isNotNull())
            .select("year", "week").distinct()
            .where(calendar.is_iso_week("year", "week")))
    return calendar.with_calendar(keys).select("year", "week", "monday", "sunday", "label", "weeks_in_year", "month")
