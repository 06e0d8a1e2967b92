"""Jobs over the stored forecast table and the area map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigila.functions.ordering import with_positions
from vigila.functions.risk import risk_score
from vigila.operators import exports as X
from vigila.operators import forecasts as FC
from vigila.operators import rates as R
from vigila.session import work_dir
from vigila.sources.tables import Tables
from vigila.plans.dashboard import LABELLED_RATES_SQL

# Reference SQL (DuckDB) for the jobs below.
_NTH_WEEK = "(SELECT week_range FROM (SELECT DISTINCT week_range FROM forecast_results) ORDER BY week_range LIMIT 1)"

FORECAST_FOR_AREAS_SQL = """
SELECT id, area, week_range, predicted_risk FROM forecast_results
WHERE area IN (SELECT name FROM area_shapes WHERE name IS NOT NULL)
"""

FORECAST_FOR_WEEK_SQL = f"""
SELECT id, area, week_range, predicted_risk FROM forecast_results WHERE week_range = {_NTH_WEEK}
"""

FORECAST_RISK_BY_WEEK_SQL = """
SELECT week_range,
       CAST(sum(CASE predicted_risk WHEN 'Low Risk' THEN 1 WHEN 'Moderate Risk' THEN 2
                                    WHEN 'High Risk' THEN 3 ELSE 0 END) AS BIGINT) AS score,
       count(*) AS rows
FROM forecast_results GROUP BY week_range
"""

FORECAST_AREAS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY area COLLATE "binary") AS INTEGER) AS position, area
FROM (SELECT DISTINCT area FROM forecast_results WHERE area IS NOT NULL)
"""

FORECAST_WEEKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY week_range) AS INTEGER) AS week_no, week_range,
       TRY_CAST(substr(week_range, 1, 10) AS DATE) AS week_start,
       TRY_CAST(substr(week_range, 15, 10) AS DATE) AS week_end
FROM (SELECT DISTINCT week_range FROM forecast_results)
"""

FORECAST_BY_SEVERITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY CASE predicted_risk WHEN 'High Risk' THEN 3 WHEN 'Moderate Risk' THEN 2
                                         WHEN 'Low Risk' THEN 1 ELSE 0 END DESC, area COLLATE "binary", id)
            AS INTEGER) AS position,
       id, area, predicted_risk
FROM forecast_results WHERE week_range = {_NTH_WEEK} AND area IS NOT NULL
"""

RISK_SCORES_SQL = """
SELECT id, area, week_range,
       CAST(CASE predicted_risk WHEN 'Low Risk' THEN 1 WHEN 'Moderate Risk' THEN 2
                                WHEN 'High Risk' THEN 3 ELSE 0 END AS INTEGER) AS score
FROM forecast_results
"""

MAP_RISK_SQL = LABELLED_RATES_SQL + """
, snap AS (SELECT lower(trim(area)) AS k, arg_min(risk, area COLLATE "binary") AS risk
           FROM labelled WHERE year = 2026 AND week = 40 GROUP BY 1)
SELECT f.feature_id, f.name, coalesce(snap.risk, 'No data yet') AS risk
FROM area_shapes f LEFT JOIN snap ON lower(trim(f.name)) = snap.k
"""

MAP_FORECAST_SQL = f"""
WITH w AS (SELECT lower(trim(area)) AS k, arg_min(predicted_risk, id) AS r, count(*) AS n
           FROM forecast_results WHERE week_range = {_NTH_WEEK} AND area IS NOT NULL GROUP BY 1)
SELECT f.feature_id, f.name, CASE WHEN w.n IS NULL THEN 'No Forecast' ELSE w.r END AS predicted_risk
FROM area_shapes f LEFT JOIN w ON lower(trim(f.name)) = w.k
"""

EXPORT_FORECAST_CSV_SQL = """
SELECT 0::BIGINT AS line_no, 'Barangay,Week Range,Predicted Risk' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY id),
       CASE WHEN area IS NULL OR area = '' THEN 'City' ELSE area END
       || ',"' || replace(week_range, '"', '""') || '","' || replace(coalesce(predicted_risk, ''), '"', '""') || '"'
FROM forecast_results
"""

READ_AREA_FEATURES_SQL = """
SELECT feature_id, name, lower(trim(name)) AS match_name, geometry FROM area_shapes
"""


def _forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).forecast_results


def forecast_for_areas(spark: SparkSession, tables_dir: str, areas: DataFrame | list[str] | None = None) -> DataFrame:
    """Stored forecast rows of the listed areas (by default every mapped area name)."""
    if areas is None:
        areas = Tables(spark, tables_dir).area_shapes.select(F.col("name").alias("area"))
    elif isinstance(areas, list):
        areas = spark.createDataFrame([(a,) for a in areas], "area string")
    return FC.for_areas(_forecasts(spark, tables_dir), areas).select("id", "area", "week_range", "predicted_risk")


def forecast_for_week(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Stored rows of the n-th forecast week."""
    return FC.rows_of_week(_forecasts(spark, tables_dir), n).select("id", "area", "week_range", "predicted_risk")


def forecast_risk_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed risk scores and row count per forecast week."""
    return FC.risk_by_week(_forecasts(spark, tables_dir))


def forecast_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct areas with a stored forecast."""
    areas = _forecasts(spark, tables_dir).where(F.col("area").isNotNull()).select("area").distinct()
    return with_positions(areas, [F.col("area")]).select(F.col("position").cast("int"), "area")


def forecast_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct forecast weeks numbered in order, with their Monday and Sunday."""
    return FC.week_bounds(_forecasts(spark, tables_dir))


def forecast_by_severity(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """One forecast week's area rows, High first, then Moderate, then Low."""
    rows = FC.rows_of_week(_forecasts(spark, tables_dir), n).where(F.col("area").isNotNull())
    order = [risk_score("predicted_risk").desc(), F.col("area").asc(), F.col("id").asc()]
    return with_positions(rows, order).select(F.col("position").cast("int"), "id", "area", "predicted_risk")


def risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric trend score of every stored forecast row."""
    return _forecasts(spark, tables_dir).select("id", "area", "week_range", risk_score("predicted_risk").alias("score"))


def read_area_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map features with their match key and untouched geometry text."""
    return Tables(spark, tables_dir).area_shapes.select(
        "feature_id", "name", FC.match_key("name").alias("match_name"), "geometry")


def map_risk(spark: SparkSession, tables_dir: str, year: int = 2026, week: int = 40) -> DataFrame:
    """Each map feature with its area's risk in one week, or 'No data yet'."""
    t = Tables(spark, tables_dir)
    week_rows = R.classified_rates(t.case_records, t.population, [year]).where(F.col("week") == week)
    return FC.match_features(t.area_shapes, week_rows, "risk", "area", "No data yet")


def map_forecast(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Each map feature with its forecast risk for the n-th forecast week, or 'No Forecast'."""
    t = Tables(spark, tables_dir)
    rows = FC.rows_of_week(t.forecast_results, n)
    return FC.match_features(t.area_shapes, rows, "predicted_risk", "id", "No Forecast")


def export_forecast_csv(spark: SparkSession, tables_dir: str, city: str = "City",
                        out_dir: str | None = None) -> DataFrame:
    """The stored forecast as CSV lines (area, quoted week range, quoted risk), written as one export."""
    f = _forecasts(spark, tables_dir)
    area = F.when(F.col("area").isNull() | (F.col("area") == ""), F.lit(city)).otherwise(F.col("area"))
    body = F.concat_ws(",", area, X.quoted("week_range"), X.quoted("predicted_risk"))
    lines = with_positions(f.select("id", body.alias("line")), [F.col("id")], "line_no")
    lines = X.with_header(lines, "Barangay,Week Range,Predicted Risk")
    out = out_dir or work_dir(spark, "exports")
    X.write_lines(lines, f"{out}/{X.dated_name('forecast', '.csv')}")
    return lines


def export_forecast_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored forecasts as JSON records, one document for the areas and one for the whole city.

    Each document is written in order of id, one record per line.
    """
    forecasts = _forecasts(spark, tables_dir)
    city = F.coalesce(F.col("area") == "", F.lit(True))
    out, documents = out_dir or work_dir(spark, "exports"), []
    for name, rows, area in (("barangay", forecasts.where(~city), [F.col("area").alias("Barangay")]), ("citywide", forecasts.where(city), [])):
        record = F.to_json(F.struct(*area, "week_range", "predicted_risk"), {"ignoreNullFields": "false"})
        placed = with_positions(rows.select("id", record.alias("json")), [F.col("id")])
        X.write_lines(placed.select(F.col("position").alias("line_no"), F.col("json").alias("line")), f"{out}/{X.dated_name(f'{name}-forecast', '.json')}")
        documents.append(placed.select(F.lit(name).alias("document"), F.col("position").cast("long").alias("position"), "id", "json"))
    return documents[0].unionAll(documents[1])
