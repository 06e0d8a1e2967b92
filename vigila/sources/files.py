"""Readers for landed files: a GeoJSON map of areas and geocoder answers.

Both keep nested JSON they do not interpret as text: a field declared as a
string in the read schema comes back as its raw JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigila.functions.text import to_double

_FEATURES = T.StructType([T.StructField("features", T.ArrayType(T.StructType([
    T.StructField("properties", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("geometry", T.StringType()),
])))])

_PLACES = T.StructType([
    T.StructField("display_name", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
])


def read_area_geojson(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature of GeoJSON FeatureCollection files: source file, position, name, geometry text."""
    collections = (spark.read.schema(_FEATURES).option("multiLine", True).json(path)
                   .select(F.col("_metadata.file_path").alias("source"), "features"))
    return collections.select("source", F.posexplode("features").alias("position", "f")).select(
        "source", "position", F.col("f.properties.name").alias("name"), F.col("f.geometry").alias("geometry"))


def read_facility_json(spark: SparkSession, path: str) -> DataFrame:
    """Places from landed geocoder answers (JSON arrays of objects), coordinates read as numbers."""
    places = spark.read.schema(_PLACES).option("multiLine", True).json(path)
    return places.select(F.col("_metadata.file_path").alias("source"), "display_name",
                         to_double("lat").alias("lat"), to_double("lon").alias("lon"))
