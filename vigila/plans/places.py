"""Facility lookup jobs over landed place-search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigila.operators import facilities as FA
from vigila.sources.tables import Tables

# Reference SQL (DuckDB) for the jobs below.
_LATEST_FACILITIES = """
WITH latest AS (
  SELECT place_id, arg_max({'d': display_name, 'lat': lat, 'lon': lon}, (fetched_at, result_id)) AS r
  FROM facility_results GROUP BY place_id),
fac AS (
  SELECT place_id, r.d AS display_name, TRY_CAST(trim(r.lat) AS DOUBLE) AS lat, TRY_CAST(trim(r.lon) AS DOUBLE) AS lon
  FROM latest)
"""

READ_FACILITIES_SQL = _LATEST_FACILITIES + "SELECT place_id, display_name, lat, lon FROM fac"

FACILITIES_IN_BOX_SQL = """
WITH r AS (SELECT search_id, result_id, place_id,
                  TRY_CAST(trim(search_lat) AS DOUBLE) AS clat, TRY_CAST(trim(search_lon) AS DOUBLE) AS clon,
                  TRY_CAST(trim(lat) AS DOUBLE) AS lat, TRY_CAST(trim(lon) AS DOUBLE) AS lon
           FROM facility_results)
SELECT search_id, result_id, place_id, lat, lon FROM r
WHERE abs(lat - clat) <= 0.1 AND abs(lon - clon) <= 0.1
"""

FACILITIES_IN_LOCALITY_SQL = _LATEST_FACILITIES + """
SELECT place_id, display_name FROM fac WHERE contains(lower(display_name), 'kayoba')
"""

FACILITY_ADDRESSES_SQL = _LATEST_FACILITIES + """
SELECT place_id, trim(string_split(display_name, ',')[1]) AS name,
       array_to_string(list_transform(
         CASE WHEN len(string_split(display_name, ',')) > 4
              THEN string_split(display_name, ',')[2:len(string_split(display_name, ',')) - 3] ELSE [] END,
         lambda p: trim(p)), ', ') AS address
FROM fac
"""

NEAREST_FACILITIES_SQL = _LATEST_FACILITIES + """
, pts AS (
  SELECT search_id, min(TRY_CAST(trim(search_lat) AS DOUBLE)) AS lat, min(TRY_CAST(trim(search_lon) AS DOUBLE)) AS lon
  FROM facility_results
  WHERE TRY_CAST(trim(search_lat) AS DOUBLE) IS NOT NULL AND TRY_CAST(trim(search_lon) AS DOUBLE) IS NOT NULL
  GROUP BY search_id),
d AS (
  SELECT p.search_id, f.place_id,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(f.lat - p.lat) / 2), 2)
             + cos(radians(p.lat)) * cos(radians(f.lat)) * pow(sin(radians(f.lon - p.lon) / 2), 2)))) AS km
  FROM pts p, fac f WHERE f.lat IS NOT NULL AND f.lon IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY km, place_id) AS rank FROM d)
SELECT search_id, CAST(rank AS INTEGER) AS rank, place_id, km AS distance_km,
       CAST(CAST(round(CAST(km AS DECIMAL(38, 10)), 2) AS DECIMAL(38, 2)) AS VARCHAR) AS km_text
FROM r WHERE rank <= 5
"""


def _results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).facility_results


def read_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct facilities from their latest search result, coordinates as numbers."""
    return FA.distinct_facilities(_results(spark, tables_dir))


def facilities_in_box(spark: SparkSession, tables_dir: str, half: float = 0.1) -> DataFrame:
    """Results lying within ``half`` degrees of their search centre on both axes."""
    return FA.in_box(_results(spark, tables_dir), half)


def facilities_in_locality(spark: SparkSession, tables_dir: str, locality: str = "kayoba") -> DataFrame:
    """Distinct facilities whose display name mentions ``locality``."""
    return FA.in_locality(FA.distinct_facilities(_results(spark, tables_dir)), locality)


def nearest_facilities(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k closest facilities of every search point."""
    results = _results(spark, tables_dir)
    return FA.nearest(FA.search_points(results), FA.distinct_facilities(results), k)


def facility_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility name and short street address from the display name."""
    return FA.addresses(FA.distinct_facilities(_results(spark, tables_dir)))
