"""Boundary layers from folders of GeoJSON files, with whatever attributes they carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.operators.reshape import clean_names, select_columns

# Attributes and coordinates stay JSON text at first: names and types of the former
# differ from file to file, and the latter nest less deeply in a Polygon.
_COLLECTION = "features array<struct<properties: string, geometry: struct<type: string, coordinates: string>>>"


def _attribute_types(attributes: DataFrame) -> dict[str, str]:
    """The type of every attribute name in ``attributes`` (JSON objects), in the order of first appearance."""
    kinds = (attributes.select(F.posexplode(F.from_json("properties", "map<string, variant>")).alias("at", "name", "value"))
             .groupBy("name").agg(F.min("at").alias("at"), F.collect_set(F.expr("schema_of_variant(value)")).alias("kinds")))

    def common(kinds: set[str]) -> str:
        kinds = {k.split("(")[0] for k in kinds} - {"VOID"}
        if kinds <= {"BIGINT", "DECIMAL", "DOUBLE", "FLOAT"} and kinds:
            return "bigint" if kinds == {"BIGINT"} else "double"
        return "boolean" if kinds == {"BOOLEAN"} else "string"

    # One row for each attribute name of the layer.
    return {r["name"]: common(set(r["kinds"])) for r in sorted(kinds.collect(), key=lambda r: (r["at"], r["name"]))}


def import_boundary_files(spark: SparkSession, folder: str, srid: int) -> DataFrame:
    """All features of the GeoJSON feature collections in ``folder`` as one layer.

    ``feature_id`` counts them from 0 through all files in the order of their
    names, without gaps. Every attribute becomes a column: its name in lower-case
    words joined by underscores (a number is added where two would be equal), its
    type long, double, boolean or string, whichever holds all its values. A feature
    without an attribute has NULL there. ``geometry`` lists polygons, a single one
    too; it is NULL for features without a shape. ``srid`` says what the coordinates
    are; they are not changed.
    """
    files = spark.read.option("multiLine", True).schema(_COLLECTION).json(folder).select(F.col("_metadata.file_path").alias("file"), "features")
    # One row per file, so the running total is a small matter however many features there are.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.size("features"), F.lit(0)).alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    features = files.select("file", F.posexplode("features").alias("at", "f")).join(offsets, "file")
    shape = F.col("f.geometry")
    polygon = F.array(F.from_json(shape["coordinates"], "array<array<array<double>>>"))
    polygons = F.when(shape["type"] == "Polygon", polygon).when(shape["type"] == "MultiPolygon", F.from_json(shape["coordinates"], "array<array<array<array<double>>>>"))
    points = F.transform(polygons, lambda p: F.transform(p, lambda ring: F.transform(ring, lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))))

    types = _attribute_types(files.select(F.explode("features").alias("f")).select("f.properties"))
    values = F.from_json("f.properties", "map<string, variant>")
    columns = [F.expr("cast(element_at(attributes, '{}') as {})".format(name.replace("\\", "\\\\").replace("'", "\\'"), kind)).alias(name) for name, kind in types.items()]
    layer = features.select((F.col("offset") + F.col("at")).cast("int").alias("feature_id"), points.alias("geometry"), F.lit(srid).alias("srid"), values.alias("attributes"))
    named = clean_names(layer.select("feature_id", "geometry", "srid", *columns))
    return select_columns(named, ["feature_id", *named.columns[3:], "geometry", "srid"])
