"""Mending case records that were loaded without the checks of an upload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigila.functions import calendar
from vigila.operators.joins import sized_join
from vigila.operators.summaries import AGE_GROUPS, GENDERS
from vigila.operators.uploads import MAX_YEAR, MIN_YEAR


def _label(col: str, labels: list[str]) -> Column:
    """The label that a value equals when trimmed and ignoring case, else null."""
    known = F.create_map(*[F.lit(x) for label in labels for x in (label.lower(), label)])
    return F.try_element_at(known, F.lower(F.trim(F.coalesce(F.col(col), F.lit("")))))


def area_spellings(records: DataFrame) -> DataFrame:
    """The most used spelling of each area name among those that differ only in case: _key, _area."""
    used = (records.where(F.trim("area") != "").groupBy(F.trim("area").alias("_spelling"))
                   .agg(F.count(F.lit(1)).alias("_rows")))
    return used.groupBy(F.lower("_spelling").alias("_key")).agg(
        F.min_by("_spelling", F.struct(-F.col("_rows"), "_spelling")).alias("_area"))


def repaired(records: DataFrame) -> DataFrame:
    """Every case record with ``reason``: null if it is right or was mended, else the first check that it fails.

    Gender, age group and area get their usual spelling and month that of the week.  Rows with a reason stay as stored.
    Repeated rows and negative cases are left alone.  Repairing repaired rows changes nothing.
    """
    gender, age = _label("gender", GENDERS), _label("age_group", AGE_GROUPS)
    reason = (F.when(F.coalesce(F.trim("area"), F.lit("")) == "", "area")
               .when(~F.coalesce(F.col("year").between(MIN_YEAR, MAX_YEAR), F.lit(False)), "year")
               .when(~calendar.is_iso_week("year", "week"), "week")
               .when(gender.isNull(), "gender").when(age.isNull(), "age_group").when(F.col("cases").isNull(), "cases"))
    rows = records.withColumn("reason", reason).withColumn("_key", F.lower(F.trim("area")))
    rows = sized_join(rows, area_spellings(records), "_key")
    mended = {"area": F.col("_area"), "month": calendar.week_month("year", "week"), "gender": gender, "age_group": age}
    return rows.select(*[F.when(F.col("reason").isNull(), mended[c]).otherwise(F.col(c)).alias(c) if c in mended else c
                         for c in records.columns], "reason")
