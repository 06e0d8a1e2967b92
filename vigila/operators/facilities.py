"""Health-facility lookups over landed place-search results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigila.functions.geo import fixed2, haversine_km
from vigila.functions.text import to_double
from vigila.operators.neighbours import nearest_rows, unit_sphere


def distinct_facilities(results: DataFrame) -> DataFrame:
    """One row per place_id from its latest fetched result (ties: larger result_id), coordinates as doubles."""
    latest = (results.groupBy("place_id")
                     .agg(F.max_by(F.struct("display_name", "lat", "lon"),
                                   F.struct("fetched_at", "result_id")).alias("r")))
    return latest.select("place_id", "r.display_name",
                         to_double("r.lat").alias("lat"), to_double("r.lon").alias("lon"))


def search_points(results: DataFrame) -> DataFrame:
    """Distinct searches with a numeric centre: search_id, lat, lon."""
    pts = results.select("search_id", to_double("search_lat").alias("lat"), to_double("search_lon").alias("lon"))
    return (pts.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
               .groupBy("search_id").agg(F.min("lat").alias("lat"), F.min("lon").alias("lon")))


def in_box(results: DataFrame, half: float = 0.1) -> DataFrame:
    """Results within ``half`` degrees of their own search centre on both axes (bounds included)."""
    c_lat, c_lon = to_double("search_lat"), to_double("search_lon")
    lat, lon = to_double("lat"), to_double("lon")
    kept = results.where((F.abs(lat - c_lat) <= half) & (F.abs(lon - c_lon) <= half))
    return kept.select("search_id", "result_id", "place_id", lat.alias("lat"), lon.alias("lon"))


def in_locality(facilities: DataFrame, locality: str) -> DataFrame:
    return (facilities.where(F.lower(F.col("display_name")).contains(F.lower(F.lit(locality))))
                      .select("place_id", "display_name"))


def nearest(points: DataFrame, facilities: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` closest facilities of every point by haversine distance (ties by place_id).

    Neighbours are searched on 3-D unit vectors, where straight-line order
    equals great-circle order.
    """
    def vectors(df, id_col):
        x, y, z = unit_sphere("lat", "lon")
        return df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
            id_col, "lat", "lon", x.alias("ux"), y.alias("uy"), z.alias("uz"))

    q = vectors(points, "search_id")
    r = vectors(facilities, "place_id")
    found = nearest_rows(q, r, "search_id", "place_id", ["ux", "uy", "uz"], k)
    pairs = (found.join(q.select("search_id", F.col("lat").alias("qlat"), F.col("lon").alias("qlon")), "search_id")
                  .join(r.select("place_id", F.col("lat").alias("flat"), F.col("lon").alias("flon")), "place_id"))
    dist = haversine_km(F.col("qlat"), F.col("qlon"), F.col("flat"), F.col("flon"))
    return pairs.select("search_id", "rank", "place_id", dist.alias("distance_km"),
                        fixed2(dist).alias("km_text"))


def addresses(facilities: DataFrame) -> DataFrame:
    """Name (first comma part) and address (parts 2 .. n-4, trimmed, joined with ', ')."""
    parts = F.split(F.col("display_name"), ",")
    middle = F.slice(parts, 2, F.greatest(F.size(parts) - 4, F.lit(0)))
    return facilities.select("place_id",
                             F.trim(F.element_at(parts, 1)).alias("name"),
                             F.array_join(F.transform(middle, lambda p: F.trim(p)), ", ").alias("address"))
