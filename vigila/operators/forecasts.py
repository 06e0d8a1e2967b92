"""Reports over stored forecasts and map matching.

Forecast weeks are few (the forecast horizon), so the list of distinct week
ranges is small and its numbering runs in one task by design.  Everything
per area stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigila.functions.risk import risk_score


def numbered_weeks(forecasts: DataFrame) -> DataFrame:
    """Distinct week ranges in ascending text order, numbered from 1 (week_no)."""
    weeks = forecasts.select("week_range").distinct()
    return weeks.withColumn("week_no", F.row_number().over(Window.orderBy("week_range")).cast("int"))


def rows_of_week(forecasts: DataFrame, n: int) -> DataFrame:
    """Forecast rows whose week_range is the n-th forecast week."""
    nth = numbered_weeks(forecasts).where(F.col("week_no") == n).select("week_range")
    return forecasts.join(F.broadcast(nth), "week_range", "left_semi")


def for_areas(forecasts: DataFrame, areas: DataFrame) -> DataFrame:
    """Rows whose area equals one of ``areas.area`` exactly; the list may be long, so it is a semi join."""
    return forecasts.join(areas.select("area").distinct(), "area", "left_semi")


def risk_by_week(forecasts: DataFrame) -> DataFrame:
    return (forecasts.groupBy("week_range")
                     .agg(F.sum(risk_score("predicted_risk")).cast("bigint").alias("score"),
                          F.count(F.lit(1)).alias("rows")))


def week_bounds(forecasts: DataFrame) -> DataFrame:
    """Numbered weeks with the two dates read from the 'YYYY-MM-DD to YYYY-MM-DD' label."""
    nw = numbered_weeks(forecasts)
    return nw.select("week_no", "week_range",
                     F.try_to_date(F.substring("week_range", 1, 10), "yyyy-MM-dd").alias("week_start"),
                     F.try_to_date(F.substring("week_range", 15, 10), "yyyy-MM-dd").alias("week_end"))


def match_key(col: str):
    """Map matching key: trimmed, lower-cased name."""
    return F.lower(F.trim(F.col(col)))


def match_features(features: DataFrame, values: DataFrame, value: str, order: str, default: str) -> DataFrame:
    """Give each feature ``value`` of the matching row with the smallest ``order``, else ``default``.

    ``values`` has ``area``, ``value`` and ``order``; one winner per match key
    is picked with a partial+final ``min_by`` before the join.
    """
    winners = (values.where(F.col("area").isNotNull())
                     .groupBy(match_key("area").alias("_key"))
                     .agg(F.min_by(F.struct(F.col(value).alias("v")), order).alias("_w")))
    joined = features.withColumn("_key", match_key("name")).join(winners, "_key", "left")
    return joined.select("feature_id", "name",
                         F.when(F.col("_w").isNull(), F.lit(default)).otherwise(F.col("_w.v")).alias(value))
