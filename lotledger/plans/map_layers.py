"""Sale counts per web-map tile, and the ZIP feature around each tax lot."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.predicates import ratio, sale_year
from lotledger.functions.projection import DEGREES_SRID
from lotledger.operators.deeds import buyer_doc_years, buyer_lot_years
from lotledger.operators.filters import filter_located
from lotledger.operators.geometry import project_coordinates
from lotledger.operators.lots import lot_attributes
from lotledger.plans.buyers import sale_points
from lotledger.rules import DEFAULT_RULES, Rules
from lotledger.sources.tables import PropertyTables

ZOOMS = tuple(range(10, 17))
#: Degrees north and south where the web-map grid ends.
GRID_EDGE = 85.05
#: Feet along a side of the squares by which lots find nearby features.
SQUARE = 5000.0
#: Feet along a side of the squares in which purchases are compared, about a city block, and the years compared.
BLOCK = 500.0
HOTSPOT_YEARS = (2013, 2017)


def sale_map_tiles(t: PropertyTables, zooms: Sequence[int] = ZOOMS, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sale events per zoom level, web-map tile, year and buyer type, repeats counted.

    Events are counted on the finest level only. A tile holds four tiles of the next
    level, so the coarser levels are summed from those counts.
    """
    finest = max(zooms)
    p = F.radians("latitude")
    x = F.floor((F.col("longitude") + 180) / 360 * 2**finest)
    y = F.floor((1 - F.log(F.tan(p) + 1 / F.cos(p)) / math.pi) / 2 * 2**finest)
    counts = (sale_points(t, rules).where(F.abs("latitude") <= GRID_EDGE)
              .groupBy(x.alias("_x"), y.alias("_y"), sale_year("docdate").alias("year"), "ptype")
              .agg(F.count(F.lit(1)).alias("_events")))
    levels = counts.withColumn("zoom", F.explode(F.array(*map(F.lit, zooms))))
    width = F.pow(F.lit(2), F.lit(finest) - F.col("zoom"))
    return (levels.groupBy("zoom", F.floor(F.col("_x") / width).cast("int").alias("tile_x"),
                           F.floor(F.col("_y") / width).cast("int").alias("tile_y"), "year", "ptype")
            .agg(F.sum("_events").alias("events")))


def _inside(ring: Column, x: Column, y: Column) -> Column:
    """Whether a line from the point to the east crosses the edges of ``ring`` an odd number of times."""
    def crossed(e):
        return ((e["y1"] > y) != (e["y2"] > y)) & (x < e["x1"] + F.try_divide(y - e["y1"], e["y2"] - e["y1"]) * (e["x2"] - e["x1"]))

    return F.size(F.filter(ring, crossed)) % 2 == 1


def lots_in_zip_features(t: PropertyTables) -> DataFrame:
    """Each located lot with every ZIP feature that contains it, or with none.

    A feature contains a lot inside the outer ring of one of its polygons and outside
    that polygon's holes. Features are listed under the squares that their bounding
    boxes touch, so a lot is only tested against those of its own square.
    """
    def edges(ring):
        ends = F.filter(F.sequence(F.lit(1), F.size(ring) + 1), lambda i: i < F.size(ring))
        return F.transform(ends, lambda i: F.struct(
            F.get(ring, i - 1)["x"].alias("x1"), F.get(ring, i - 1)["y"].alias("y1"),
            F.get(ring, i)["x"].alias("x2"), F.get(ring, i)["y"].alias("y2")))

    def squares(axis):
        values = F.transform(F.flatten(F.flatten("geometry")), lambda v: F.floor(v[axis] / SQUARE))
        return F.explode(F.sequence(F.array_min(values), F.array_max(values)))

    shapes = t.zip_shapes.where(F.size(F.flatten(F.flatten("geometry"))) > 0)
    shapes = (shapes.withColumn("_sx", squares("x")).withColumn("_sy", squares("y"))
              .select("_sx", "_sy", "feature_id", F.col("zipcode").alias("shape_zip"),
                      F.transform("geometry", lambda polygon: F.transform(polygon, edges)).alias("_polygons")))
    lots = project_coordinates(filter_located(t.tax_lots), DEGREES_SRID).select(
        "bbl", F.col("zipcode").alias("lot_zip"), "x", "y",
        F.floor(F.col("x") / SQUARE).alias("_lx"), F.floor(F.col("y") / SQUARE).alias("_ly"))
    x, y = F.col("x"), F.col("y")
    contains = F.exists("_polygons", lambda rings: _inside(F.get(rings, F.lit(0)), x, y) & ~F.exists(
        F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0))), lambda hole: _inside(hole, x, y)))
    near = (F.col("_lx") == F.col("_sx")) & (F.col("_ly") == F.col("_sy"))
    return lots.join(shapes, near & contains, "left").select("bbl", "feature_id", "lot_zip", "shape_zip")


def corporate_buying_hotspots(t: PropertyTables, years: tuple[int, int] = HOTSPOT_YEARS, width: float = BLOCK,
                              rules: Rules = DEFAULT_RULES, min_units: int = 3) -> DataFrame:
    """Per square of ``width`` feet: its lots, those that corporations bought, and how unusual its surroundings are.

    ``score`` tells by how many standard deviations the lots bought in a square and
    the eight around it exceed what the same number of lots drawn from the whole
    city would have (Getis and Ord, 1992). Lots are counted per square first; only
    those counts are sent on to the neighbours.
    """
    lots = project_coordinates(lot_attributes(t, min_units, located=True), DEGREES_SRID)
    corporate = buyer_doc_years(t, rules).where((F.col("ptype") == "corp") & F.col("year").between(*years))
    bought = buyer_lot_years(t, lots.select("bbl"), rules, corporate).select("bbl", F.lit(1).alias("_bought")).distinct()
    squares = (lots.join(bought, "bbl", "left")
               .groupBy(F.floor(F.col("x") / width).cast("int").alias("square_x"), F.floor(F.col("y") / width).cast("int").alias("square_y"))
               .agg(F.count(F.lit(1)).alias("lots"), F.count("_bought").alias("bought")))
    steps = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)))
    own = (F.col("_to.i") == 0) & (F.col("_to.j") == 0)
    near = (squares.withColumn("_to", F.explode(steps))
            .groupBy((F.col("square_x") + F.col("_to.i")).alias("square_x"), (F.col("square_y") + F.col("_to.j")).alias("square_y"))
            .agg(F.sum(F.when(own, F.col("lots"))).alias("lots"), F.sum(F.when(own, F.col("bought"))).alias("bought"),
                 F.sum("lots").alias("lots_near"), F.sum("bought").alias("bought_near"))
            .where("lots IS NOT NULL"))
    total, share = squares.agg(F.sum("lots")).scalar(), squares.agg(ratio(F.sum("bought"), F.sum("lots"))).scalar()
    n = F.col("lots_near")
    spread = F.sqrt(n * share * (1 - share) * ratio(total - n, total - 1))
    return near.withColumn("score", ratio(F.col("bought_near") - n * share, spread))
