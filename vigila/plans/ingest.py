"""Upload ingest and table maintenance jobs.

A ``TableStore`` holds case records, population, rates, weekly weather and
the ingest log, and publishes each job's changes together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigila import schemas
from vigila.functions import calendar
from vigila.functions.text import to_double
from vigila.operators import rates as R
from vigila.operators import summaries as S
from vigila.operators import uploads as U
from vigila.operators import weather as W
from vigila.operators.summaries import filter_lists
from vigila.session import checkpointed, work_dir
from vigila.sources.store import TableStore
from vigila.sources.tables import Tables, table_path
from vigila.plans.dashboard import LABELLED_RATES_SQL

DECISION_COLUMNS = ["batch_id", "status", "error_line", "cases", "attack_rate"]

# Reference SQL (DuckDB) for the jobs below.  _trim(x) trims spaces, tabs,
# CR and byte-order marks; lines are the non-blank trimmed lines of a body.
_TRIM = r"regexp_replace({x}, '^[ \t\r\x{{FEFF}}]+|[ \t\r\x{{FEFF}}]+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


_LINES = ("list_filter(list_transform(string_split(body, chr(10)), lambda x: " + _trim("x")
          + "), lambda x: x <> '')")
_GENDERS = "('Male', 'Female')"
_AGES = "('0 to 10', '11 to 20', '21 to 30', '31 to 40', '41 to 50', '51 to 60', '61 and above')"
_LEAD_INT = "TRY_CAST(NULLIF(regexp_extract({x}, '^[+-]?[0-9]+'), '') AS BIGINT)"
_MONTH = """CASE WHEN year(CAST(make_date({y}, 1, 4) - INTERVAL (isodow(make_date({y}, 1, 4)) - 1) DAY
                      + INTERVAL (7 * ({w} - 1)) DAY AS DATE)) < {y} THEN 'January'
       ELSE monthname(CAST(make_date({y}, 1, 4) - INTERVAL (isodow(make_date({y}, 1, 4)) - 1) DAY
                      + INTERVAL (7 * ({w} - 1)) DAY AS DATE)) END"""
_VALID_WEEK = ("({w} BETWEEN 1 AND CAST(strftime(make_date(CASE WHEN {y} BETWEEN 1 AND 9998 THEN {y} END, 12, 28), "
               "'%V') AS INTEGER))")

FILE_CHECKS_CTE = f"""
first_copy AS (SELECT file_name, arg_min(body, (landed_at, body)) AS body FROM upload_files GROUP BY file_name),
file_lines AS (SELECT file_name, {_LINES} AS lines FROM first_copy),
file_rows AS (
  SELECT file_name, i AS line_no,
         {_trim("string_split(lines[i], ',')[1]")} AS g,
         {_trim("string_split(lines[i], ',')[2]")} AS a,
         {_trim("string_split(lines[i], ',')[3]")} AS c
  FROM (SELECT file_name, lines, unnest(generate_series(2, len(lines))) AS i FROM file_lines)),
row_checks AS (
  SELECT file_name, line_no, {_LEAD_INT.format(x="c")} AS n,
         CASE WHEN NOT coalesce(g IN {_GENDERS}, false) THEN 'gender'
              WHEN NOT coalesce(a IN {_AGES}, false) THEN 'age_group'
              WHEN {_LEAD_INT.format(x="c")} IS NULL THEN 'cases' END AS err
  FROM file_rows),
row_summary AS (
  SELECT file_name, count(*) AS rows, min(line_no) FILTER (WHERE err IS NOT NULL) AS bad_line,
         arg_min(err, line_no) FILTER (WHERE err IS NOT NULL) AS bad, sum(n) AS total
  FROM row_checks GROUP BY file_name),
file_checks AS (
  SELECT l.file_name,
         coalesce(list_transform(string_split(lines[1], ','), lambda x: {_trim("x")})
                  = ['Gender', 'Age_Group', 'Cases'], false) AS hok,
         coalesce(s.rows, 0) AS rows, s.bad, s.bad_line, coalesce(s.total, 0) AS total
  FROM file_lines l LEFT JOIN row_summary s USING (file_name)),
file_result AS (
  SELECT file_name, CASE WHEN NOT hok THEN 'header' ELSE bad END AS error,
         CASE WHEN hok THEN bad_line END AS error_line, rows,
         CASE WHEN hok AND bad IS NULL THEN total END AS cases
  FROM file_checks)
"""

PARSE_UPLOAD_LINES_SQL = f"""
WITH f AS (SELECT DISTINCT file_name, body FROM upload_files),
l AS (SELECT file_name, {_LINES} AS lines FROM f),
d AS (SELECT file_name, lines, unnest(generate_series(2, len(lines))) AS i FROM l)
SELECT file_name, CAST(i AS INTEGER) AS line_no,
       {_trim("string_split(lines[i], ',')[1]")} AS gender,
       {_trim("string_split(lines[i], ',')[2]")} AS age_group,
       {_trim("string_split(lines[i], ',')[3]")} AS cases_text
FROM d
"""

VALIDATE_UPLOAD_FILES_SQL = "WITH " + FILE_CHECKS_CTE + """
SELECT file_name, error, CAST(error_line AS INTEGER) AS error_line, CAST(rows AS BIGINT) AS rows,
       CAST(cases AS BIGINT) AS cases
FROM file_result
"""

MANIFEST_CTE = f"""
known AS (SELECT DISTINCT lower(trim(name)) AS k FROM area_shapes WHERE name IS NOT NULL),
manifest AS (
  SELECT b.batch_id, b.file_name, trim(b.area) AS area, b.year, b.week, b.population, b.submitted_at,
    CASE WHEN b.area IS NULL OR lower(trim(b.area)) NOT IN (SELECT k FROM known) THEN 'area'
         WHEN NOT coalesce(b.year BETWEEN 2000 AND 2100, false) THEN 'year'
         WHEN NOT coalesce({_VALID_WEEK.format(y="b.year", w="b.week")}, false) THEN 'week'
         WHEN NOT coalesce(b.population > 0, false) THEN 'population' END AS error
  FROM upload_batches b)
"""

VALIDATE_MANIFEST_SQL = "WITH " + MANIFEST_CTE + """
SELECT batch_id, area, year, week, error FROM manifest
"""

STORED_CTE = """
stored AS (
  SELECT DISTINCT trim(area) AS area, year, week FROM case_records
  WHERE area IS NOT NULL AND year IS NOT NULL AND week IS NOT NULL
  UNION
  SELECT DISTINCT trim(area), year, week FROM population
  WHERE area IS NOT NULL AND year IS NOT NULL AND week IS NOT NULL)
"""

NEW_BATCHES_SQL = "WITH " + STORED_CTE + """
, b AS (SELECT batch_id, trim(area) AS area, year, week, submitted_at FROM upload_batches
        WHERE area IS NOT NULL AND year IS NOT NULL AND week IS NOT NULL),
fresh AS (SELECT * FROM b WHERE NOT EXISTS (
  SELECT 1 FROM stored s WHERE s.area = b.area AND s.year = b.year AND s.week = b.week))
SELECT arg_min(batch_id, (submitted_at, batch_id)) AS batch_id, area, year, week
FROM fresh GROUP BY area, year, week
"""

STAMP_CASE_RECORDS_SQL = "WITH " + FILE_CHECKS_CTE + f"""
SELECT b.batch_id, CAST(r.line_no AS INTEGER) AS line_no, trim(b.area) AS area, b.year,
       {_MONTH.format(y="b.year", w="b.week")} AS month, b.week,
       r.g AS gender, r.a AS age_group, {_LEAD_INT.format(x="r.c")} AS cases
FROM upload_batches b
JOIN file_result f ON f.file_name = b.file_name AND f.error IS NULL
JOIN file_rows r ON r.file_name = b.file_name
WHERE b.year IS NOT NULL AND b.week IS NOT NULL
"""

POPULATION_ROWS_SQL = f"""
SELECT batch_id, trim(area) AS area, year, {_MONTH.format(y="year", w="week")} AS month, week, population
FROM upload_batches
WHERE coalesce(year BETWEEN 2000 AND 2100, false) AND coalesce({_VALID_WEEK.format(y="year", w="week")}, false)
  AND coalesce(population > 0, false)
"""

DECISIONS_CTE = FILE_CHECKS_CTE + "," + MANIFEST_CTE + "," + STORED_CTE + """
, b AS (
  SELECT m.*, f.error AS file_error, f.error_line, f.rows, f.cases,
         s.area IS NOT NULL AS is_stored,
         f.file_name IS NOT NULL AND f.error IS NULL AS file_ok
  FROM manifest m
  LEFT JOIN file_result f ON f.file_name = m.file_name
  LEFT JOIN stored s ON s.area = m.area AND s.year = m.year AND s.week = m.week),
w AS (SELECT area, year, week, min((submitted_at, batch_id)) AS first_ok FROM b
      WHERE error IS NULL AND NOT is_stored AND file_ok GROUP BY area, year, week),
d AS (
  SELECT b.*, CASE WHEN error IS NOT NULL THEN 'rejected'
                   WHEN is_stored THEN 'refused'
                   WHEN w.first_ok IS NOT NULL AND (submitted_at, batch_id) > w.first_ok THEN 'refused'
                   WHEN NOT file_ok THEN 'rejected'
                   ELSE 'accepted' END AS status
  FROM b LEFT JOIN w ON w.area = b.area AND w.year = b.year AND w.week = b.week)
"""

INGEST_UPLOADS_SQL = "WITH " + DECISIONS_CTE + """
SELECT batch_id, status,
       CAST(CASE WHEN status = 'rejected' AND error IS NULL THEN error_line END AS INTEGER) AS error_line,
       CAST(CASE WHEN status = 'accepted' THEN cases END AS BIGINT) AS cases,
       CASE WHEN status = 'accepted' THEN round(cases / population * 100, 6) END AS attack_rate
FROM d
"""

BULK_LOAD_LEGACY_RATES_SQL = """
WITH l AS (SELECT file_name, string_split(body, chr(10)) AS lines FROM legacy_rate_files),
r AS (SELECT file_name, i - 1 AS line, regexp_replace(lines[i], '\r$', '') AS raw
      FROM (SELECT file_name, lines, unnest(generate_series(2, len(lines))) AS i FROM l)),
f AS (SELECT file_name, line,
        list_transform(string_split(raw, ','), lambda x: NULLIF(regexp_replace(x, '^"(.*)"$', '\\1'), '')) AS v
      FROM r WHERE raw <> '')
SELECT file_name, CAST(line AS INTEGER) AS line, v[1] AS area, TRY_CAST(trim(v[2]) AS INTEGER) AS year,
       v[3] AS month, TRY_CAST(trim(v[4]) AS INTEGER) AS week, TRY_CAST(trim(v[5]) AS BIGINT) AS cases,
       TRY_CAST(trim(v[6]) AS DOUBLE) AS attack_rate, v[7] AS risk
FROM f
"""

REFRESH_SUMMARY_TABLES_SQL = """
SELECT 'yearly_summary' AS table_name, count(DISTINCT year) AS rows,
       CAST(coalesce(sum(cases), 0) AS BIGINT) AS total_cases
FROM case_records WHERE year IS NOT NULL
UNION ALL
SELECT 'area_yearly_summary', (SELECT count(*) FROM (SELECT DISTINCT year, area FROM case_records
                                                     WHERE year IS NOT NULL)),
       CAST(coalesce(sum(cases), 0) AS BIGINT)
FROM case_records WHERE year IS NOT NULL
"""

RECLASSIFY_YEARS_SQL = LABELLED_RATES_SQL + """
SELECT area, year, week, attack_rate, risk FROM labelled
WHERE year IN (SELECT DISTINCT year FROM upload_batches WHERE year IS NOT NULL)
"""

DELETE_SLICE_SQL = """
SELECT 'case_records' AS table_name,
       count(*) FILTER (WHERE year = 2025 AND week BETWEEN 1 AND 26) AS deleted,
       count(*) FILTER (WHERE NOT coalesce(year = 2025 AND week BETWEEN 1 AND 26, false)) AS kept
FROM case_records
UNION ALL
SELECT 'population',
       count(*) FILTER (WHERE year = 2025 AND week BETWEEN 1 AND 26),
       count(*) FILTER (WHERE NOT coalesce(year = 2025 AND week BETWEEN 1 AND 26, false))
FROM population
"""


def rate_table(records: DataFrame, population: DataFrame) -> DataFrame:
    """The stored rate table: labelled rate rows with their month."""
    return R.classified_rates(records, population).withColumn("month", calendar.week_month("year", "week"))


def open_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root, schemas.STORE_TABLES)


def bootstrap_store(spark: SparkSession, tables_dir: str, root: str) -> TableStore:
    """The store at ``root``; what it lacks comes from the case records and population, with derived rates and weather.

    Case records and population are read where they are, not copied.  The
    weather table starts with the weeks that already have population rows,
    as earlier uploads would have fetched them.
    """
    t = Tables(spark, tables_dir)

    def reported_weather() -> DataFrame:
        weekly = W.with_month(W.weekly_weather(t.weather_responses))
        have = t.population.where(F.col("year").isNotNull() & F.col("week").isNotNull()).select("year", "week").distinct()
        return weekly.join(have, ["year", "week"], "left_semi")

    return TableStore.open(spark, root, schemas.STORE_TABLES,
                           given={name: table_path(tables_dir, name) for name in ("case_records", "population")},
                           derived={"area_rates": lambda: rate_table(t.case_records, t.population),
                                    "weather": reported_weather})


def rate_store(spark: SparkSession, tables_dir: str, root: str) -> TableStore:
    """The store at ``root``, with at least its rate table; derived from case records and population if missing."""
    t = Tables(spark, tables_dir)
    return TableStore.open(spark, root, schemas.STORE_TABLES,
                           derived={"area_rates": lambda: rate_table(t.case_records, t.population)})


def years_of(df: DataFrame) -> list[int]:
    """Distinct non-null years of ``df`` - a list bounded by the calendar."""
    return sorted(r[0] for r in df.where(F.col("year").isNotNull()).select("year").distinct().collect())


def ingest(store: TableStore, batches: DataFrame, files: DataFrame, shapes: DataFrame,
           responses: DataFrame) -> None:
    """Decide every batch not yet in the ingest log and publish all resulting changes together.

    Accepted batches append their case rows, one population row and one rate
    row; every rate of each year that received data is relabelled; weekly
    weather is appended for accepted weeks the store lacks.  Decisions of all
    batches go to the ingest log, so a rerun with the same input changes
    nothing.
    """
    todo = checkpointed(batches.join(store.read("ingest_log").select("batch_id"), "batch_id", "left_anti"))
    # Only the years named by pending batches can collide with stored data, so the
    # stored key scan reads just those years (a list bounded by the calendar).
    batch_years = years_of(todo)
    stored = U.stored_area_weeks(store.read("case_records").where(F.col("year").isin(batch_years)),
                                 store.read("population").where(F.col("year").isin(batch_years)))
    files = files.join(todo.select("file_name").distinct(), "file_name", "left_semi")
    decisions = checkpointed(U.decide(todo, files, shapes, stored))
    accepted = decisions.where(F.col("status") == "accepted")

    accepted_batches = todo.join(accepted.select("batch_id"), "batch_id", "left_semi")
    accepted_files = files.join(accepted.select("file_name"), "file_name", "left_semi")
    new_records = (U.stamped_rows(accepted_batches, accepted_files, validated=True)
                   .withColumn("record_id", U.upload_record_id()))
    new_population = accepted.select(U.upload_population_id().alias("population_id"), "area", "year",
                                     calendar.week_month("year", "week").alias("month"), "week", "population")
    new_rates = accepted.select("area", "year", calendar.week_month("year", "week").alias("month"), "week",
                                "cases", "population", "attack_rate")

    years = years_of(accepted)
    replace_years = {}
    if years:
        old = store.read("area_rates").where(F.col("year").isin(years)).drop("risk")
        relabelled = R.classify_by_year(old.unionByName(new_rates))
        replace_years["area_rates"] = (years, relabelled)

    weeks = accepted.select("year", "week").distinct().join(
        store.read("weather").select("year", "week"), ["year", "week"], "left_anti")
    new_weather = W.with_month(W.weekly_weather(responses)).join(weeks, ["year", "week"], "left_semi")

    log = decisions.select(*DECISION_COLUMNS, "reason", "year")
    store.publish(
        appends={"case_records": new_records, "population": new_population, "weather": new_weather,
                 "ingest_log": log},
        replace_years=replace_years)


def ingest_uploads(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Validate and ingest every manifest batch; the decision of each batch."""
    t = Tables(spark, tables_dir)
    root = store_root or work_dir(spark, "store")
    store = bootstrap_store(spark, tables_dir, root)
    ingest(store, t.upload_batches, t.upload_files, t.area_shapes, t.weather_responses)
    return store.read("ingest_log").select(*DECISION_COLUMNS)


def parse_upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered data cells of every landed upload file."""
    return U.parse_lines(Tables(spark, tables_dir).upload_files)


def validate_upload_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First error or parsed total of every landed upload file."""
    return U.validate_files(Tables(spark, tables_dir).upload_files)


def validate_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first failing manifest check of every upload batch."""
    t = Tables(spark, tables_dir)
    return U.manifest_errors(t.upload_batches, t.area_shapes).select("batch_id", "area", "year", "week", "error")


def new_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches for area-weeks with no stored data, one per area-week."""
    t = Tables(spark, tables_dir)
    return U.new_batches(t.upload_batches, U.stored_area_weeks(t.case_records, t.population))


def stamp_case_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case rows of every fully valid upload, stamped with area, year, month and week."""
    t = Tables(spark, tables_dir)
    return U.stamped_rows(t.upload_batches, t.upload_files)


def population_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One population row per batch with a valid year-week and positive population."""
    return U.population_rows(Tables(spark, tables_dir).upload_batches)


def reclassify_years(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Relabel every rate of each year named by the upload batches and replace those years in the store."""
    t = Tables(spark, tables_dir)
    root = store_root or work_dir(spark, "store")
    store = rate_store(spark, tables_dir, root)
    years = years_of(t.upload_batches)
    if years:
        current = store.read("area_rates").where(F.col("year").isin(years)).drop("risk")
        store.publish(replace_years={"area_rates": (years, R.classify_by_year(current))})
    return (store.read("area_rates").where(F.col("year").isin(years))
            .select("area", "year", "week", "attack_rate", "risk"))


def delete_rows(store: TableStore, areas, years, weeks, delete_everything: bool = False,
                reclassify: bool = False) -> DataFrame:
    """Delete one slice from case records, population and rates together; weather stays.

    Only the years the slice can touch are rewritten; with ``reclassify``, years that lose a rate are relabelled.
    Returns deleted and kept counts for case_records and population.
    """
    if all(any(isinstance(v, str) and v == "All" for v in lst) for lst in (areas, years, weeks)) \
            and not delete_everything:
        raise ValueError("deleting every row needs delete_everything=True")
    year_filter = S.in_list("year", years)
    touched = None if year_filter is None else [int(y) for y in years]
    before = {}
    replace = {}
    for name in ("case_records", "population", "area_rates"):
        table = store.read(name)
        scope = table if touched is None else table.where(F.col("year").isin(touched))
        scope_years = touched if touched is not None else years_of(table) + [None]
        matched = filter_lists(scope, areas, years, weeks)
        match_cond = F.lit(True)
        for col, values in (("area", areas), ("year", years), ("week", weeks)):
            c = S.in_list(col, values)
            if c is not None:
                match_cond = match_cond & c
        keep = scope.where(~F.coalesce(match_cond, F.lit(False)))
        if name == "area_rates" and reclassify:
            changed = F.coalesce(F.col("year").isin(years_of(matched)), F.lit(False))
            keep = R.classify_by_year(keep.where(changed).drop("risk")).unionByName(keep.where(~changed))
        replace[name] = (scope_years, keep)
        if name != "area_rates":
            before[name] = (table.count(), matched.count())
    store.publish(replace_years=replace)
    rows = [(name, deleted, total - deleted) for name, (total, deleted) in before.items()]
    return store.spark.createDataFrame(rows, "table_name string, deleted bigint, kept bigint")


def delete_slice(spark: SparkSession, tables_dir: str, areas=("All",), years=(2025,), weeks=tuple(range(1, 27)),
                 store_root: str | None = None) -> DataFrame:
    """Delete a slice of areas, years and weeks from records, population and rates together."""
    root = store_root or work_dir(spark, "store")
    store = bootstrap_store(spark, tables_dir, root)
    return delete_rows(store, list(areas), list(years), list(weeks))


def parse_legacy_rates(files: DataFrame) -> DataFrame:
    """Rows of headed legacy rate CSVs: LF or CRLF lines, comma fields, surrounding quotes dropped."""
    lines = F.split(F.col("body"), "\n")
    rows = files.select("file_name", F.posexplode(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))))
                        .alias("pos", "raw"))
    rows = rows.withColumn("raw", F.regexp_replace("raw", "\r$", "")).where(F.col("raw") != "")

    def field(i: int):
        v = F.regexp_replace(F.try_element_at(F.split("raw", ","), F.lit(i)), '^"(.*)"$', "$1")
        return F.when(v != "", v)

    return rows.select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line"),
        field(1).alias("area"), F.trim(field(2)).try_cast("int").alias("year"), field(3).alias("month"),
        F.trim(field(4)).try_cast("int").alias("week"), F.trim(field(5)).try_cast("bigint").alias("cases"),
        to_double(field(6)).alias("attack_rate"), field(7).alias("risk"))


def bulk_load_legacy_rates(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Append precomputed legacy rate rows to the store's rate table as written, after the rates of the stored cases."""
    rows = parse_legacy_rates(Tables(spark, tables_dir).legacy_rate_files)
    root = store_root or work_dir(spark, "store")
    store = rate_store(spark, tables_dir, root)
    staged = f"{root}/staged/legacy-{uuid.uuid4().hex}"
    rows.write.parquet(staged)
    loaded = spark.read.parquet(staged)
    store.publish(appends={"area_rates": loaded.withColumn("population", F.lit(None).cast("bigint"))})
    return loaded


def refresh_summaries(store: TableStore) -> DataFrame:
    """Rebuild both dashboard summary tables from the store's case records, together."""
    records = store.read("case_records")
    store.publish(replace={"yearly_summary": S.yearly_summary(records),
                           "area_yearly_summary": S.area_yearly_summary(records)})
    yearly = store.read("yearly_summary").agg(
        F.lit("yearly_summary").alias("table_name"), F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("cases"), F.lit(0)).cast("bigint").alias("total_cases"))
    area = store.read("area_yearly_summary").agg(
        F.lit("area_yearly_summary").alias("table_name"), F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("total_cases"), F.lit(0)).cast("bigint").alias("total_cases"))
    return yearly.unionByName(area)


def refresh_summary_tables(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the yearly and area-yearly summaries; one row per table with rows and total cases."""
    root = store_root or work_dir(spark, "store")
    store = TableStore.open(spark, root, schemas.STORE_TABLES,
                            given={"case_records": table_path(tables_dir, "case_records")})
    return refresh_summaries(store)
