"""Model features: area-week rates with population and weather, the city
series, latest populations and the future grid.

Weekly weather and week-number climatology have one row per calendar week,
a size fixed by the calendar rather than the data, so they are broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigila.functions import calendar
from vigila.functions.risk import risk_label
from vigila.session import checkpointed
from vigila.operators.weather import MEASURES

FEATURE_COLUMNS = ["year", "week", "population", *MEASURES]


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row aggregate to every row of ``df`` (broadcast, constant key)."""
    return (df.withColumn("_k", F.lit(1))
              .join(F.broadcast(one_row.withColumn("_k", F.lit(1))), "_k", "left")
              .drop("_k"))


def feature_table(labelled_rates: DataFrame, weekly: DataFrame) -> DataFrame:
    """Rate rows (with population and yearly label) joined with their week's weather."""
    return (labelled_rates.join(F.broadcast(weekly.select("year", "week", *MEASURES)), ["year", "week"], "left")
            .select("area", "year", "week", "population", *MEASURES, "attack_rate", "risk", "cases"))


def citywide_weekly(features: DataFrame) -> DataFrame:
    """Per week: summed cases and population, mean weather, unrounded city attack rate."""
    agg = features.groupBy("year", "week").agg(
        F.sum("cases").cast("bigint").alias("cases"),
        F.sum("population").cast("bigint").alias("population"),
        *[F.avg(m).alias(m) for m in MEASURES])
    rate = F.when(F.col("population") > 0, F.col("cases") / F.col("population") * 100)
    return agg.select("year", "week", "cases", "population", *MEASURES, rate.alias("attack_rate"))


def classify_city(citywide: DataFrame) -> DataFrame:
    """Label each week against the mean and sample sd of all weeks' rates (one stats row, broadcast).

    The city series (one row per week) is checkpointed so the statistics and
    the labels read it once.
    """
    citywide = checkpointed(citywide)
    stats = citywide.where(F.col("attack_rate").isNotNull()).agg(
        F.avg("attack_rate").alias("_mean"), F.stddev_samp("attack_rate").alias("_sd"))
    return (attach_row(citywide, stats)
                    .withColumn("risk", risk_label("attack_rate", "_mean", "_sd"))
                    .drop("_mean", "_sd"))


def latest_population(population: DataFrame) -> DataFrame:
    """Each area's row at its greatest (year, week), ties by smallest population_id."""
    rows = population.where(F.col("area").isNotNull() & F.col("year").isNotNull() & F.col("week").isNotNull())
    best = rows.groupBy("area").agg(F.max_by(F.struct("year", "week", "population"),
                                             F.struct("year", "week", (-F.col("population_id")).alias("p"))).alias("r"))
    return best.select("area", "r.year", "r.week", "r.population")


def city_population(population: DataFrame) -> DataFrame:
    """latest_sum over each area's latest population and history_sum over every stored row, in one pass.

    Per area, the latest population (greatest year-week, ties smallest
    population_id, over rows with full keys) and the sum of all its rows are
    aggregated together; both city sums then add up the per-area values.
    """
    keyed = F.col("area").isNotNull() & F.col("year").isNotNull() & F.col("week").isNotNull()
    order = F.when(keyed, F.struct("year", "week", (-F.col("population_id")).alias("p")))
    per_area = population.groupBy("area").agg(F.max_by("population", order).alias("_latest"),
                                              F.sum("population").alias("_all"))
    return per_area.agg(F.sum(F.when(F.col("area").isNotNull(), F.col("_latest"))).cast("bigint").alias("latest_sum"),
                        F.sum("_all").cast("bigint").alias("history_sum"))


def future_grid(latest: DataFrame, as_of: _dt.date | str, n: int = 10) -> DataFrame:
    """Every area of ``latest`` for ``n`` ISO weeks from as_of's week: area, step, year, week, population.

    Steps are generated per row with ``explode(sequence)`` - a fixed fan-out of
    ``n`` per area computed in place, with no join.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    as_of = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    start = calendar.week_start(F.lit(as_of))
    grid = latest.select("area", "population", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("step"))
    monday = F.date_add(start, F.col("step") * 7)
    return grid.select("area", F.col("step").cast("int").alias("step"),
                       calendar.iso_year(monday).cast("int").alias("year"),
                       calendar.iso_week(monday).cast("int").alias("week"), "population")


def future_features(grid: DataFrame, climate: DataFrame) -> DataFrame:
    """The future grid with typical weather of its week number (null where none)."""
    return grid.join(F.broadcast(climate), "week", "left").select(
        *grid.columns, *[c for c in MEASURES])
