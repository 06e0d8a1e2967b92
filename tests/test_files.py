"""File readers on small made-up files."""

import json
import os
import tempfile

from vigila.sources.files import read_area_geojson, read_facility_json


def test_geojson_features(spark):
    folder = tempfile.mkdtemp()
    # A made-up map with two areas, one without a name.
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"name": " North "},
         "geometry": {"type": "Polygon", "coordinates": [[[1, 2], [3, 4], [1, 2]]]}},
        {"type": "Feature", "properties": {}, "geometry": {"type": "Point", "coordinates": [5, 6]}},
    ]}
    with open(os.path.join(folder, "map.geojson"), "w") as fh:
        json.dump(doc, fh, indent=2)
    rows = read_area_geojson(spark, folder).orderBy("position").collect()
    assert [r.name for r in rows] == [" North ", None]
    assert json.loads(rows[0].geometry) == doc["features"][0]["geometry"]


def test_facility_answers(spark):
    folder = tempfile.mkdtemp()
    # Made-up geocoder answers: coordinates arrive as text, one is not a number.
    places = [{"display_name": "Clinic A, Town, Province, 1000, Country", "lat": "14.1", "lon": " 121.2 "},
              {"display_name": "Clinic B", "lat": "n/a", "lon": "121.3"}]
    with open(os.path.join(folder, "answer.json"), "w") as fh:
        json.dump(places, fh)
    rows = {r.display_name: (r.lat, r.lon) for r in read_facility_json(spark, folder).collect()}
    assert rows == {"Clinic A, Town, Province, 1000, Country": (14.1, 121.2), "Clinic B": (None, 121.3)}
