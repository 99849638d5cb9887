"""Boundary layers: vertex table, projection, simplification and GeoJSON input."""

import json
import os

import pytest
from pyspark.sql import functions as F

from lotledger.functions.projection import lcc_point_python
from lotledger.operators import geometry
from lotledger.sources.boundary_files import import_boundary_files
from lotledger.sources.tables import load_tables


@pytest.fixture(scope="module")
def shapes(spark, sf001):
    return load_tables(spark, sf001, ["zip_shapes"])


def test_origin_projects_to_false_easting(spark):
    x, y = lcc_point_python(40 + 10 / 60, -74.0)
    assert x == pytest.approx(984250.0, abs=1e-6)
    assert y == pytest.approx(0.0, abs=1e-6)
    df = spark.createDataFrame([(40 + 10 / 60, -74.0), (40.75, -73.99)], "latitude double, longitude double")
    got = geometry.project_coordinates(df, 4326).collect()
    assert (got[0].x, got[0].y) == (984250.0, 0.0)
    ex, ey = lcc_point_python(40.75, -73.99)
    assert got[1].x == pytest.approx(ex, abs=1e-3) and got[1].y == pytest.approx(ey, abs=1e-3)


def test_projection_rejects_unknown_srid(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "latitude double, longitude double")
    with pytest.raises(ValueError):
        geometry.project_coordinates(df, 3857)
    assert geometry.project_coordinates(df, 2263) is df


def test_vertex_table_round_trips(shapes):
    verts = geometry.boundary_vertices(shapes)
    rebuilt = geometry.assemble_geometry(verts)
    orig = shapes.zip_shapes.select("feature_id", "geometry")
    diff = orig.join(rebuilt.withColumnRenamed("geometry", "g2"), "feature_id").filter(
        F.col("geometry") != F.col("g2"))
    assert diff.count() == 0
    n = shapes.zip_shapes.select(F.aggregate(F.flatten(F.flatten("geometry")), F.lit(0),
                                             lambda acc, v: acc + 1).alias("n")).agg(F.sum("n")).first()[0]
    assert verts.count() == n


def test_simplify_keep_all_changes_nothing(shapes):
    s = geometry.simplify_boundaries(shapes, keep=1.0)
    orig = shapes.zip_shapes.select("feature_id", "geometry")
    diff = orig.join(s.select("feature_id", F.col("geometry").alias("g2")), "feature_id").filter(
        F.col("geometry") != F.col("g2"))
    assert diff.count() == 0


def test_simplified_rings_are_closed_and_borders_stay_shared(shapes):
    s = geometry.simplify_boundaries(shapes)
    assert s.count() == shapes.zip_shapes.count()
    rings = s.select("feature_id", F.explode(F.flatten("geometry")).alias("ring"))
    bad = rings.filter((F.size("ring") < 4) | (F.col("ring")[0] != F.element_at("ring", -1)))
    assert bad.count() == 0
    before = geometry.boundary_vertices(shapes).select("feature_id", "x", "y").distinct()
    after = (s.select("feature_id", F.explode(F.flatten(F.flatten("geometry"))).alias("v"))
             .select("feature_id", "v.x", "v.y").distinct())
    total = before.count()
    kept = after.count()
    assert kept < total
    # A coordinate shared by several features is kept by all of them or by none.
    shared = before.groupBy("x", "y").agg(F.count_distinct("feature_id").alias("nf")).filter("nf > 1")
    kept_by = after.groupBy("x", "y").agg(F.count_distinct("feature_id").alias("kf"))
    partial = shared.join(kept_by, ["x", "y"]).filter(F.col("kf") != F.col("nf"))
    assert partial.count() == 0


def test_base_map_rejects_other_srid(spark, shapes):
    layer = geometry.base_map_layer(shapes)
    assert layer.filter("srid <> 2263").count() == 0
    other = shapes.zip_shapes.limit(1).withColumn("srid", F.lit(4326))
    with pytest.raises(Exception):
        geometry.base_map_layer(shapes.with_tables(zip_shapes=other)).collect()


def test_geojson_reader(spark, scratch):
    # A made-up two-feature collection in degrees.
    fc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"zipcode": "10001"},
         "geometry": {"type": "Polygon", "coordinates": [[[-74.0, 40.75], [-73.99, 40.75], [-73.99, 40.76],
                                                          [-74.0, 40.75]]]}},
        {"type": "Feature", "properties": {"zipcode": "10002"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[-73.9, 40.7], [-73.89, 40.7], [-73.89, 40.71],
                                                                [-73.9, 40.7]]]]}},
    ]}
    path = os.path.join(scratch, "zips.geojson")
    with open(path, "w") as f:
        json.dump(fc, f)
    b = geometry.read_boundaries(spark, path, fmt="geojson")
    rows = sorted(b.collect(), key=lambda r: r.zipcode)
    assert [r.zipcode for r in rows] == ["10001", "10002"]
    assert rows[0].srid == 4326 and len(rows[0].geometry[0][0]) == 4
    projected = geometry.project_geometry(b).collect()
    x0 = sorted(projected, key=lambda r: r.zipcode)[0].geometry[0][0][0].x
    assert x0 == pytest.approx(lcc_point_python(40.75, -74.0)[0], abs=1e-6)


def test_imported_features_do_not_depend_on_their_files(spark, scratch):
    # Made-up features with attribute names as mapping programs write them.
    ring = [[0.1, 0], [1, 0], [1, 1], [0.1, 0]]
    features = [
        {"type": "Feature", "properties": {"ZIPCODE": "10001", "Shape.Area": 12.25, "PO Name": "It's"}, "geometry": {"type": "Polygon", "coordinates": [ring]}},
        {"type": "Feature", "properties": {"ZIPCODE": None, "Shape.Area": 3}, "geometry": {"type": "MultiPolygon", "coordinates": [[ring], [ring, ring]]}},
        {"type": "Feature", "properties": {"ZIPCODE": "10001", "shape area": 1, "srid": "own"}, "geometry": None},
        {"type": "Feature", "properties": None, "geometry": {"type": "Polygon", "coordinates": []}},
    ]
    results = []
    for case, cuts in enumerate(([0, 4], [0, 1, 1, 3, 4])):
        folder = os.path.join(scratch, str(case))
        os.mkdir(folder)
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            with open(os.path.join(folder, f"part-{k}.geojson"), "w") as f:
                json.dump({"type": "FeatureCollection", "features": features[a:b]}, f)
        results.append(import_boundary_files(spark, folder, 2263))
    one, several = ([r.asDict(recursive=True) for r in df.orderBy("feature_id").collect()] for df in results)
    assert one == several and results[0].schema == results[1].schema
    assert results[0].columns == ["feature_id", "zipcode", "shape_area", "shape_area_2", "po_name", "srid_2", "geometry", "srid"]
    assert [r["feature_id"] for r in one] == [0, 1, 2, 3]
    assert [(r["zipcode"], r["po_name"], r["shape_area"], r["shape_area_2"], r["srid_2"]) for r in one] == [
        ("10001", "It's", 12.25, None, None), (None, None, 3.0, None, None), ("10001", None, None, 1, "own"), (None,) * 5]
    assert [r["geometry"] and [len(p) for p in r["geometry"]] for r in one] == [[1], [1, 2], None, [0]]
    assert one[0]["geometry"][0][0][0] == {"x": 0.1, "y": 0.0}


def kept_vertices(layer):
    return {(v.x, v.y) for f in layer.collect() for p in f.geometry for r in p for v in r}


def test_simplification_keeps_the_asked_share_where_closed_rings_allow(shapes):
    neighbours, rings = {}, []
    for feature in shapes.zip_shapes.collect():
        for ring in (r for polygon in feature.geometry for r in polygon):
            points = [(v.x, v.y) for v in ring][:-1]
            rings.append(points)
            for i, point in enumerate(points):
                neighbours.setdefault(point, set()).update({points[i - 1], points[(i + 1) % len(points)]})
    junctions = {p for p, n in neighbours.items() if len(n) > 2}
    # What no ring can spare: its junctions, or as many vertices as close it.
    needed = len(junctions) + sum(max(0, 3 - len(junctions & set(r))) for r in rings)
    kept = kept_vertices(geometry.simplify_boundaries(shapes))
    assert junctions <= kept and len(kept) <= needed
    for share in (0.3, 0.6):
        kept = kept_vertices(geometry.simplify_boundaries(shapes, keep=share))
        assert abs(len(kept) - share * len(neighbours)) <= 0.005 * len(neighbours)


def test_a_vertex_is_measured_anew_when_its_neighbour_has_gone():
    # Made for the test: by its first triangle the third vertex would go early, but once the second has gone it is the peak.
    arc = [(0.0, 0.0), (4.0, 4.0), (5.0, 4.5), (6.0, 4.0), (10.0, 0.0)]
    ring = [*arc, (5.0, -20.0)]
    areas = geometry.ring_areas(ring, [True, False, False, False, True, True])
    assert areas[2] == 0.5 and areas[1] > 0.5 and areas[3] > 0.5 and areas[0] == float("inf")
    assert sorted(areas[1:4])[1:] == [4.0, 20.0]
    backwards = geometry.ring_areas(ring[::-1], [True, True, False, False, False, True])
    assert backwards == areas[::-1]
    assert geometry.ring_areas(ring, [False] * 6).count(float("inf")) == 3
