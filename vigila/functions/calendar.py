"""ISO-week calendar expressions.

All are Catalyst column expressions, so they run inside whole-stage codegen.
ISO week 1 is the week holding 4 January; weeks start on Monday.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# English month names in calendar order, as stored in the month columns.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _safe_year(year) -> Column:
    """The year where make_date accepts it, else null (keeps ANSI mode quiet)."""
    y = _col(year)
    return F.when(y.between(1, 9998), y)


def weeks_in_year(year) -> Column:
    """52 or 53: the ISO week number of 28 December."""
    return F.weekofyear(F.make_date(_safe_year(year), F.lit(12), F.lit(28)))


def is_iso_week(year, week) -> Column:
    """True when ``week`` exists in ISO ``year``; null keys give false."""
    w = _col(week)
    return F.coalesce(w.between(F.lit(1), weeks_in_year(year)), F.lit(False))


def arithmetic_monday(year, week) -> Column:
    """Monday of week 1 of ``year`` plus ``week - 1`` weeks, whether or not that week exists."""
    jan4 = F.make_date(_safe_year(year), F.lit(1), F.lit(4))
    return F.date_add(jan4, (_col(week) - 1) * 7 - F.weekday(jan4))


def iso_monday(year, week) -> Column:
    """Monday of ISO ``year``-``week`` (null for weeks that do not exist)."""
    return F.when(is_iso_week(year, week), arithmetic_monday(year, week))


def iso_sunday(year, week) -> Column:
    return F.date_add(iso_monday(year, week), 6)


def week_label(monday) -> Column:
    """'YYYY-MM-DD to YYYY-MM-DD', Monday to Sunday."""
    m = _col(monday)
    return F.concat(F.date_format(m, "yyyy-MM-dd"), F.lit(" to "), F.date_format(F.date_add(m, 6), "yyyy-MM-dd"))


def week_month(year, week) -> Column:
    """English month of the week's Monday; 'January' when that Monday is in the year before."""
    monday = arithmetic_monday(year, week)
    return F.when(F.year(monday) < _col(year), F.lit("January")).otherwise(F.date_format(monday, "MMMM"))


def iso_year(date) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), _col(date))


def iso_week(date) -> Column:
    return F.weekofyear(_col(date))


def week_start(date) -> Column:
    """Monday of the ISO week that holds ``date``."""
    d = _col(date)
    return F.date_sub(d, F.weekday(d))


def with_calendar(df: DataFrame, year: str = "year", week: str = "week") -> DataFrame:
    """Add monday, sunday, label, weeks_in_year and month for each year-week row."""
    monday = iso_monday(year, week)
    return (df.withColumn("monday", monday)
              .withColumn("sunday", F.date_add(F.col("monday"), 6))
              .withColumn("label", week_label("monday"))
              .withColumn("weeks_in_year", weeks_in_year(year))
              .withColumn("month", week_month(year, week)))


def future_weeks(spark: SparkSession, as_of: _dt.date | str, n: int = 10) -> DataFrame:
    """``n`` ISO weeks starting with the week holding ``as_of``: step, year, week, monday.

    Steps advance by date arithmetic, so rollovers into week 53 and across
    years name real weeks.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    as_of = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    start = F.date_sub(F.lit(as_of), F.weekday(F.lit(as_of)))
    steps = spark.range(n).select(F.col("id").cast("int").alias("step"))
    monday = F.date_add(start, F.col("step") * 7)
    return steps.select(
        "step",
        iso_year(monday).cast("int").alias("year"),
        iso_week(monday).cast("int").alias("week"),
        monday.alias("monday"),
    )
