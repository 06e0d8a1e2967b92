"""Weekly totals, attack rates and yearly risk labels.

Shuffles: one partial+final aggregate of case records per area-week (the
partial step collapses a hot area's many rows before they move), one per
area-week of population, and a join of the two aggregates on the area-week
key.  Yearly statistics are one row per year, so they are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigila.functions.risk import risk_label
from vigila.session import checkpointed

KEY = ["area", "year", "week"]


def weekly_cases(records: DataFrame) -> DataFrame:
    """Cases and row count per (area, year, week); null keys form their own groups."""
    return (records.groupBy(*KEY)
                   .agg(F.coalesce(F.sum("cases"), F.lit(0)).cast("bigint").alias("cases"),
                        F.count(F.lit(1)).alias("rows")))


def area_week_population(population: DataFrame) -> DataFrame:
    """One population per area-week with non-null keys: the row with the smallest population_id."""
    return (population.where(F.col("area").isNotNull() & F.col("year").isNotNull() & F.col("week").isNotNull())
                      .groupBy(*KEY)
                      .agg(F.min_by("population", "population_id").alias("population")))


def rate_expr(cases, population):
    """round(cases / population * 100, 6); null for a null or non-positive population."""
    c = F.col(cases) if isinstance(cases, str) else cases
    p = F.col(population) if isinstance(population, str) else population
    return F.when(p > 0, F.round(c / p * 100, 6))


def _in_years(df: DataFrame, years) -> DataFrame:
    return df if years is None else df.where(F.col("year").isin(list(years)))


def attack_rates(records: DataFrame, population: DataFrame, years=None) -> DataFrame:
    """One rate row per area-week of population: cases, population and attack_rate.

    ``years`` limits both inputs before any shuffle, so the filter reaches
    both Parquet scans.
    """
    records, population = _in_years(records, years), _in_years(population, years)
    weekly = (records.where(F.col("area").isNotNull() & F.col("year").isNotNull() & F.col("week").isNotNull())
                     .groupBy(*KEY).agg(F.sum("cases").alias("cases")))
    pop = area_week_population(population)
    return (pop.join(weekly, KEY, "left")
               .withColumn("cases", F.coalesce(F.col("cases"), F.lit(0)).cast("bigint"))
               .select(*KEY, "cases", "population", rate_expr("cases", "population").alias("attack_rate")))


def yearly_rate_stats(rates: DataFrame, by: str = "year") -> DataFrame:
    """Mean and population sd of non-null rates per year: one small row per year."""
    return (rates.where(F.col("attack_rate").isNotNull())
                 .groupBy(by)
                 .agg(F.avg("attack_rate").alias("_mean"), F.stddev_pop("attack_rate").alias("_sd")))


def classify_by_year(rates: DataFrame) -> DataFrame:
    """Add ``risk``: each rate against its year's mean and population standard deviation.

    The statistics have one row per calendar year, a size fixed by the span of
    the history, so they are broadcast instead of shuffling the rate rows by
    year (a window per year would put a whole year in one task).  The rate
    rows are checkpointed first, so the statistics and the labels read them
    once instead of aggregating the case records twice.
    """
    rates = checkpointed(rates)
    stats = F.broadcast(yearly_rate_stats(rates))
    return (rates.join(stats, "year", "left")
                 .withColumn("risk", risk_label("attack_rate", "_mean", "_sd"))
                 .drop("_mean", "_sd"))


def classified_rates(records: DataFrame, population: DataFrame, years=None) -> DataFrame:
    """Rate rows with their yearly risk label: area, year, week, cases, population, attack_rate, risk.

    Labels depend only on rows of the same year, so restricting ``years``
    gives the same labels for those years while reading only their rows.
    """
    return classify_by_year(attack_rates(records, population, years)).select(
        *KEY, "cases", "population", "attack_rate", "risk")


def latest_week(population: DataFrame) -> tuple[int, int] | None:
    """The greatest (year, week) among rate rows (area-weeks of population), as Python values."""
    row = (population.where(F.col("area").isNotNull() & F.col("year").isNotNull() & F.col("week").isNotNull())
                     .agg(F.max(F.struct("year", "week")).alias("k")).collect()[0]["k"])
    return None if row is None else (row["year"], row["week"])
