"""ZIP boundary layers as Spark jobs.

A feature's ``geometry`` is ``array<polygon>``, a polygon is
``array<ring>`` (outer ring first, then holes) and a ring is a closed list of
``struct<x, y>`` vertices.  For distributed work the layer is exploded into a
vertex table, one row per vertex, and reassembled with ordered
``collect_list`` per ring.
"""

from __future__ import annotations

import heapq
import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.projection import DEGREES_SRID, STATE_PLANE_SRID, lcc_x_y
from lotledger.session import checkpoint_table
from lotledger.sources.boundary_files import import_boundary_files
from lotledger.sources.schemas import ZIP_SHAPES
from lotledger.sources.tables import PropertyTables


def read_boundaries(spark: SparkSession, path: str, fmt: str = "parquet", srid: int | None = None) -> DataFrame:
    """Read a polygon layer keyed by ZIP.

    ``parquet`` expects the nested-array layout of ``zip_shapes``.  ``geojson``
    reads a file or folder of feature collections, in degrees unless ``srid`` says
    otherwise, with :func:`import_boundary_files`; of their attributes those called
    zipcode, po_name and shape_area in any spelling remain, NULL where missing.
    """
    if fmt == "parquet":
        return spark.read.schema(ZIP_SHAPES).parquet(path)
    if fmt != "geojson":
        raise ValueError(f"unsupported boundary format {fmt!r}")
    layer = import_boundary_files(spark, path, srid if srid is not None else DEGREES_SRID)
    return layer.select(*[(F.col(f.name) if f.name in layer.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in ZIP_SHAPES.fields])


def boundary_vertices(t: PropertyTables) -> DataFrame:
    """One row per listed vertex (closing repeat included) with 0-based positions."""
    z = t.zip_shapes.select("feature_id", "zipcode", F.posexplode("geometry").alias("polygon", "rings"))
    z = z.select("feature_id", "zipcode", "polygon", F.posexplode("rings").alias("ring", "verts"))
    z = z.select("feature_id", "zipcode", "polygon", "ring", F.posexplode("verts").alias("pos", "v"))
    return z.select("feature_id", "zipcode", "polygon", "ring", "pos",
                    F.col("v.x").alias("x"), F.col("v.y").alias("y"))


def assemble_geometry(vertices: DataFrame, keys=("feature_id",)) -> DataFrame:
    """Vertex rows (``polygon, ring, pos, x, y`` plus ``keys``) back to nested geometry,
    each list in position order."""
    keys = list(keys)
    rings = (vertices.groupBy(*keys, "polygon", "ring")
             .agg(F.sort_array(F.collect_list(F.struct("pos", "x", "y"))).alias("v"))
             .select(*keys, "polygon", "ring",
                     F.transform("v", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))).alias("verts")))
    polys = (rings.groupBy(*keys, "polygon")
             .agg(F.sort_array(F.collect_list(F.struct("ring", "verts"))).alias("r"))
             .select(*keys, "polygon", F.transform("r", lambda r: r["verts"]).alias("rings")))
    return (polys.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct("polygon", "rings"))).alias("p"))
            .select(*keys, F.transform("p", lambda p: p["rings"]).alias("geometry")))


def project_coordinates(df: DataFrame, from_srid: int, to_srid: int = STATE_PLANE_SRID,
                        lat: str = "latitude", lon: str = "longitude", x: str = "x", y: str = "y") -> DataFrame:
    """Add state-plane ``x, y`` to points; identity when already in the target SRID."""
    if to_srid != STATE_PLANE_SRID:
        raise ValueError(f"only SRID {STATE_PLANE_SRID} is supported as target")
    if from_srid == STATE_PLANE_SRID:
        return df
    if from_srid != DEGREES_SRID:
        raise ValueError(f"cannot project from SRID {from_srid}")
    px, py = lcc_x_y(lat, lon)
    return df.withColumn(x, px).withColumn(y, py)


def project_geometry(df: DataFrame, to_srid: int = STATE_PLANE_SRID) -> DataFrame:
    """Geometry in state-plane feet: 2263 passes unchanged, 4326 is projected
    vertex by vertex inside ``transform``, other SRIDs raise at run time."""
    def proj(v):
        px, py = lcc_x_y(v["y"], v["x"], decimals=None)
        return F.struct(px.alias("x"), py.alias("y"))

    projected = F.transform("geometry", lambda poly: F.transform(
        poly, lambda ring: F.transform(ring, proj)))
    geom = (F.when(F.col("srid") == to_srid, F.col("geometry"))
            .when(F.col("srid") == DEGREES_SRID, projected)
            .otherwise(F.raise_error(F.concat(F.lit("unsupported SRID "), F.col("srid").cast("string")))))
    return df.withColumn("geometry", geom).withColumn("srid", F.lit(to_srid))


def base_map_layer(t: PropertyTables) -> DataFrame:
    """Every feature with ZIP and geometry in SRID 2263, order kept; other SRIDs are rejected."""
    z = t.zip_shapes
    geom = F.when(F.col("srid") == STATE_PLANE_SRID, F.col("geometry")).otherwise(
        F.raise_error(F.concat(F.lit("base map needs SRID 2263, got "),
                               F.coalesce(F.col("srid").cast("string"), F.lit("NULL")))))
    return z.select("feature_id", "zipcode", geom.alias("geometry"),
                    F.lit(STATE_PLANE_SRID).alias("srid"))


def _removal_areas(arc: list[tuple[float, float]]) -> list[float]:
    """How large a triangle each vertex of an arc cuts off when it is its turn to go.

    Again and again the vertex goes that forms the smallest triangle with its
    neighbours, whose own triangles are then measured anew (Visvalingam and
    Whyatt, 1993). The ends never go, and of an arc that ends where it starts two
    more stay, the least that a ring needs.
    """
    n = len(arc)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    areas = [math.inf] * n

    def triangle(i: int) -> float:
        (ax, ay), (x, y), (bx, by) = arc[before[i]], arc[i], arc[after[i]]
        return abs((ax - x) * (by - y) - (bx - x) * (ay - y)) / 2

    now = [math.inf, *map(triangle, range(1, n - 1)), math.inf]
    heap = [(now[i], i) for i in range(1, n - 1)]
    heapq.heapify(heap)
    left, removed = n - 2 - 2 * (arc[0] == arc[-1]), 0.0
    while heap and left > 0:
        area, i = heapq.heappop(heap)
        if area != now[i] or areas[i] < math.inf:
            continue
        # A vertex never goes before those that had to go first.
        areas[i] = removed = max(removed, area)
        left -= 1
        a, b = before[i], after[i]
        after[a], before[b] = b, a
        for k in (a, b):
            if 0 < k < n - 1:
                now[k] = triangle(k)
                heapq.heappush(heap, (now[k], k))
    return areas


def ring_areas(points: list[tuple[float, float]], junctions: list[bool]) -> list[float]:
    """The removal area of every vertex of a ring (without its closing repeat), infinite for junctions.

    The ring is cut into arcs at its junctions, or at its smallest coordinate if it
    has none. Arcs are followed from the same end in every ring that shares them, so
    their vertices get the same areas everywhere.
    """
    n = len(points)
    if n < 3:
        return [math.inf] * n
    cuts = [i for i in range(n) if junctions[i]] or [min(range(n), key=points.__getitem__)]
    areas = [math.inf] * n
    for start, stop in zip(cuts, [*cuts[1:], cuts[0] + n]):
        places = [i % n for i in range(start, stop + 1)]
        arc = [points[i] for i in places]
        if arc[::-1] < arc:
            places, arc = places[::-1], arc[::-1]
        for i, area in zip(places[1:-1], _removal_areas(arc)[1:-1]):
            areas[i] = area
    return areas


def _ring_areas(rings: pd.Series, junctions: pd.Series) -> pd.Series:
    return pd.Series([ring_areas([(v["x"], v["y"]) for v in ring], list(flags)) for ring, flags in zip(rings, junctions)])


def _scored_vertices(shapes: DataFrame, pinned: int) -> DataFrame:
    """The vertices of every ring, without its closing repeat, with their removal areas.

    ``pin`` marks the ``pinned`` vertices of each ring that would go last.
    """
    keys = ["feature_id", "polygon", "ring"]
    listed = shapes.select("feature_id", F.posexplode("geometry").alias("polygon", "rings")).select(
        "feature_id", "polygon", F.posexplode("rings").alias("ring", "v")).where("size(v) > 1")
    sides = F.zip_with(F.slice("v", 1, F.size("v") - 1), F.slice("v", 2, F.size("v") - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    sides = listed.select(F.explode(sides).alias("s")).select("s.a", "s.b")
    around = sides.unionByName(sides.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degree = around.groupBy("a.x", "a.y").agg((F.count_distinct("b") > 2).alias("junction"))
    open_ring = listed.select(*keys, F.posexplode(F.slice("v", 1, F.size("v") - 1)).alias("pos", "v")).select(*keys, "pos", "v.x", "v.y")
    rings = (open_ring.join(degree, ["x", "y"]).groupBy(*keys)
             .agg(F.sort_array(F.collect_list(F.struct("pos", "x", "y", "junction"))).alias("v")))
    areas = F.pandas_udf(_ring_areas, "array<double>")
    rings = rings.withColumn("areas", areas(F.transform("v", lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y"))), F.col("v.junction")))
    rings = rings.withColumn("v", F.zip_with("v", "areas", lambda v, area: F.struct(area.alias("area"), v["x"].alias("x"), v["y"].alias("y"), v["pos"].alias("pos"))))
    best = F.transform(F.slice(F.sort_array("v", asc=False), 1, pinned), lambda v: v["pos"])
    return rings.withColumn("best", best).select(*keys, "best", F.explode("v").alias("v")).select(
        *keys, "v.*", F.array_contains("best", F.col("v.pos")).alias("pin"))


def simplify_boundaries(t: PropertyTables, keep: float = 0.0025, min_ring_vertices: int = 3) -> DataFrame:
    """Keep a ``keep`` share of the vertices, or as near to it as closed rings allow.

    Borders are cut into arcs at junctions, coordinates with more than two distinct
    neighbours. Each arc loses its least important vertices one by one
    (:func:`ring_areas`). Junctions always stay, and so do the ``min_ring_vertices``
    vertices of each ring that would go last, so that every ring stays a closed ring
    of at least four listed vertices. What remains of the share goes to the
    vertices with the largest areas of all. Coordinates are kept or dropped in all
    rings alike, so neighbours still share their borders.

    Returns ``feature_id, zipcode, geometry, srid``.
    """
    ring_key = ["feature_id", "polygon", "ring"]
    v = checkpoint_table(_scored_vertices(t.zip_shapes, min_ring_vertices))
    coord = v.groupBy("x", "y").agg(F.min("area").alias("area"), F.bool_or(F.col("pin") | (F.col("area") == float("inf"))).alias("pin"))
    count = coord.agg(F.count(F.lit(1)).alias("all"), F.count_if("pin").alias("pinned")).first()
    free = count["all"] - count["pinned"]
    more = min(max(round(keep * count["all"]) - count["pinned"], 0), free)
    kept_coords = coord.where("pin")
    if more:
        # The distributed percentile is within a ten-thousandth of the free vertices.
        least = coord.where("NOT pin").agg(F.percentile_approx("area", 1 - more / free, 10_000)).first()[0]
        kept_coords = coord.where(F.col("pin") | (F.col("area") > least) | F.lit(more == free))
    kept = v.join(kept_coords.select("x", "y"), ["x", "y"], "left_semi")
    # Close each ring by repeating its first kept vertex after the last.
    first = (kept.groupBy(*ring_key).agg(F.min_by(F.struct("x", "y"), F.col("pos")).alias("_f"),
                                         F.max("pos").alias("_maxpos")))
    closing = first.select(*ring_key, (F.col("_maxpos") + 1).alias("pos"),
                           F.col("_f.x").alias("x"), F.col("_f.y").alias("y"))
    verts = kept.select(*ring_key, "pos", "x", "y").unionByName(closing)
    geom = assemble_geometry(verts)
    return (t.zip_shapes.select("feature_id", "zipcode", "srid")
            .join(geom, "feature_id").select("feature_id", "zipcode", "geometry", "srid"))
