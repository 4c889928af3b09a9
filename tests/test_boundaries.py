"""Boundaries from GeoJSON; the features are made up for the test."""

from __future__ import annotations

import json

from blockwise.operators.spatial import points_in_zones
from blockwise.sources import boundary_scan

SQUARE = [[0, 0], [4.5, 0], [4.5, 4], [0, 4], [0, 0]]
HOLE = [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]
FAR = [[10, 10, 7.5], [12, 10, 7.5], [12, 12, 7.5], [10, 10, 7.5]]


def feature(zone, kind, coordinates, name='O\'Hara "é", \n'):
    shape = kind and {"type": kind, "coordinates": coordinates}
    return {"type": "Feature", "id": 9, "properties": {"zone_id": zone, "ntaname": name, "other": [1]}, "geometry": shape}


def points(ring):
    return [tuple(map(float, p[:2])) for p in ring]


def test_both_geometry_types_load_and_locate(spark, tmp_out):
    features = [feature(1, "Polygon", [SQUARE, HOLE]), feature(2, "MultiPolygon", [[HOLE], [FAR]]), feature(3, None, None)]
    for name, indent in (("flat", None), ("indented", 2)):
        with open(f"{tmp_out}/{name}.json", "w") as file:
            json.dump({"type": "FeatureCollection", "features": features[:: 1 if indent else -1]}, file, indent=indent)
        zones = boundary_scan(spark, f"{tmp_out}/{name}.json", "zone_id: int, ntaname: string")
        rows = {r["zone_id"]: [[tuple(p) for p in ring] for ring in r["rings"]] for r in zones.collect()}
        assert rows == {1: [points(SQUARE), points(HOLE)], 2: [points(HOLE), points(FAR)], 3: []}
        assert {r["ntaname"] for r in zones.collect()} == {'O\'Hara "é", \n'}
        places = spark.createDataFrame([(0.5, 0.5), (1.5, 1.5), (11.5, 11.0), (7.0, 7.0)], "longitude double, latitude double")
        assert sorted(r["zone_id"] for r in points_in_zones(places, zones).collect()) == [1, 2, 2]
