"""Case summaries behind the public dashboard and the staff screens.

All of these are partial+final aggregates: each task pre-aggregates its rows
before the shuffle, so a hot area costs one row per task, not one per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigila.functions.calendar import MONTH_NAMES

GENDERS = ["Male", "Female"]
# The seven accepted age-group labels, youngest first, with their summary column names.
AGE_GROUPS = ["0 to 10", "11 to 20", "21 to 30", "31 to 40", "41 to 50", "51 to 60", "61 and above"]
AGE_COLUMNS = ["age_0_10", "age_11_20", "age_21_30", "age_31_40", "age_41_50", "age_51_60", "age_61_above"]
DEMOGRAPHIC_GROUPS = GENDERS + AGE_GROUPS


def _sum_where(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("cases"))), F.lit(0)).cast("bigint")


def total_cases() -> Column:
    return F.coalesce(F.sum("cases"), F.lit(0)).cast("bigint")


def in_list(col: str, values) -> Column | None:
    """``col IN values``; None (no filter) when the list holds 'All'."""
    values = list(values)
    if any(isinstance(v, str) and v == "All" for v in values):
        return None
    return F.col(col).isin(values)


def filter_lists(df: DataFrame, areas, years, weeks) -> DataFrame:
    """Keep rows whose area, year and week are in their lists; a list with 'All' is skipped."""
    for col, values in (("area", areas), ("year", years), ("week", weeks)):
        cond = in_list(col, values)
        if cond is not None:
            df = df.where(cond)
    return df


def yearly_summary(records: DataFrame) -> DataFrame:
    """Per year: total, Male and Female totals and the seven age-group totals."""
    aggs = [total_cases().alias("cases"),
            _sum_where(F.col("gender") == "Male").alias("male"),
            _sum_where(F.col("gender") == "Female").alias("female")]
    aggs += [_sum_where(F.col("age_group") == g).alias(c) for g, c in zip(AGE_GROUPS, AGE_COLUMNS)]
    return records.where(F.col("year").isNotNull()).groupBy("year").agg(*aggs)


def area_yearly_summary(records: DataFrame) -> DataFrame:
    """Cases per (year, area); a null area is its own group."""
    return (records.where(F.col("year").isNotNull())
                   .groupBy("year", "area").agg(total_cases().alias("total_cases")))


def scope_total(records: DataFrame, year: int | None) -> DataFrame:
    """One row: total cases in ``year`` (or all years), 0 when there are none."""
    scoped = records if year is None else records.where(F.col("year") == year)
    return scoped.agg(total_cases().alias("total"))


def month_spine(spark: SparkSession) -> DataFrame:
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return spark.range(1, 13).select(F.col("id").cast("int").alias("month_no"),
                                     F.element_at(names, F.col("id").cast("int")).alias("month"))


def monthly_cases(records: DataFrame, year: int) -> DataFrame:
    """Twelve zero-filled month totals of ``year`` by the stored month name."""
    spark = records.sparkSession
    totals = (records.where((F.col("year") == year) & F.col("month").isin(MONTH_NAMES))
                     .groupBy("month").agg(F.sum("cases").alias("total")))
    return (month_spine(spark).join(F.broadcast(totals), "month", "left")
            .select("month_no", "month", F.coalesce("total", F.lit(0)).cast("bigint").alias("total")))


def year_trend(records: DataFrame, year: int, n: int = 5) -> DataFrame:
    """Zero-filled totals of the ``n`` years ending at ``year``."""
    spark = records.sparkSession
    spine = spark.range(year - n + 1, year + 1).select(F.col("id").cast("int").alias("year"))
    totals = (records.where(F.col("year").between(year - n + 1, year))
                     .groupBy("year").agg(F.sum("cases").alias("total")))
    return (spine.join(F.broadcast(totals), "year", "left")
            .select("year", F.coalesce("total", F.lit(0)).cast("bigint").alias("total")))


def demographic_totals(records: DataFrame) -> DataFrame:
    """Per (year, group) and per group over all years (year null), zero-filled over the nine groups.

    One ``rollup`` over the records with a year gives the yearly rows and the
    all-years row in a single pass.
    """
    aggs = [_sum_where(F.col("gender") == "Male").alias("male"),
            _sum_where(F.col("gender") == "Female").alias("female")]
    aggs += [_sum_where(F.col("age_group") == g).alias(c) for g, c in zip(AGE_GROUPS, AGE_COLUMNS)]
    totals = records.where(F.col("year").isNotNull()).rollup("year").agg(*aggs)
    cols = ["male", "female"] + AGE_COLUMNS
    stacked = F.stack(F.lit(len(cols)), *[x for g, c in zip(DEMOGRAPHIC_GROUPS, cols) for x in (F.lit(g), F.col(c))])
    return totals.select("year", stacked.alias("group_name", "total"))


def area_totals(records: DataFrame, year: int | None) -> DataFrame:
    """Cases per area for one year, or over all years with null/blank areas merged as 'Unknown'."""
    if year is None:
        area = F.when(F.col("area").isNull() | (F.trim(F.col("area")) == ""), F.lit("Unknown")).otherwise(F.col("area"))
        scoped = records.withColumn("area", area)
    else:
        scoped = records.where(F.col("year") == year)
    return scoped.groupBy("area").agg(total_cases().alias("total"))


def with_thousands(total: str) -> Column:
    """Integer text with a comma every three digits."""
    return F.format_number(F.col(total), 0)


def area_demographics(records: DataFrame, year: int, week: int, text: str) -> DataFrame:
    """Totals by gender and age group over one week's records whose area contains ``text``.

    Male and Female are always reported when anything matches; age groups
    appear when present.  Every row also carries the smallest matching area
    and the number of distinct matching areas.  One aggregate over the
    matching rows gives at most ten groups; a window over those few rows
    spreads the area summary to each of them.
    """
    from pyspark.sql import Window
    needle = F.lower(F.lit(text.strip()))
    rows = records.where((F.col("year") == year) & (F.col("week") == week)
                         & F.lower(F.col("area")).contains(needle))
    parts = F.array(
        F.struct(F.lit("Male").alias("g"), F.when(F.col("gender") == "Male", F.col("cases")).alias("v")),
        F.struct(F.lit("Female").alias("g"), F.when(F.col("gender") == "Female", F.col("cases")).alias("v")),
        F.struct(F.when(F.col("age_group").isin(AGE_GROUPS), F.col("age_group")).alias("g"), F.col("cases").alias("v")),
        F.struct(F.lit("").alias("g"), F.lit(None).cast("bigint").alias("v")))
    per_group = (rows.select("area", F.explode(parts).alias("p"))
                     .where(F.col("p.g").isNotNull())
                     .groupBy(F.col("p.g").alias("group_name"))
                     .agg(F.coalesce(F.sum("p.v"), F.lit(0)).cast("bigint").alias("total"),
                          F.min("area").alias("_area"), F.count_distinct("area").alias("_matches")))
    everything = Window.partitionBy()
    summary_row = F.col("group_name") == ""
    return (per_group.select("group_name", "total",
                             F.max(F.when(summary_row, F.col("_area"))).over(everything).alias("area"),
                             F.max(F.when(summary_row, F.col("_matches"))).over(everything).alias("matches"))
                     .where(~summary_row))
