"""Loading the source tables with a schema check and a quarantine of rejected rows.

Each table is checked against its declared schema from the file footers
alone (no data scan): a missing column, or a column whose stored type cannot
be read as the declared one, fails the job before anything is written.
Rows whose key (first column) is NULL go to the quarantine, the others are
loaded unchanged; both come from one scan and one write per table.  The
report counts come from the written tables, whose Parquet footers hold the
row counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger.sources.schemas import SCHEMAS, TABLE_NAMES
from lotledger.sources.sinks import is_committed, write_table
from lotledger.sources.tables import PropertyTables, table_path

# Stored type -> declared types it can be read as without loss.
_WIDENINGS = {
    T.IntegerType(): (T.LongType(), T.DoubleType()),
    T.ShortType(): (T.IntegerType(), T.LongType()),
    T.ByteType(): (T.ShortType(), T.IntegerType(), T.LongType()),
    T.FloatType(): (T.DoubleType(),),
    T.DateType(): (T.TimestampNTZType(),),
}


class SchemaMismatch(ValueError):
    pass


def readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(stored, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (declared.scale >= stored.scale
                and declared.precision - declared.scale >= stored.precision - stored.scale)
    return declared in _WIDENINGS.get(stored, ())


def check_schema(stored: T.StructType, declared: T.StructType, table: str = "") -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present and readable."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif not readable_as(have[f.name], f.dataType):
            problems.append(f"{f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_checked(spark: SparkSession, path: str, name: str) -> DataFrame:
    declared = SCHEMAS[name]
    check_schema(spark.read.parquet(path).schema, declared, name)
    stored = spark.read.parquet(path)
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def _split_schema(name: str) -> T.StructType:
    return T.StructType(SCHEMAS[name].fields + [T.StructField("rejected", T.BooleanType())])


def _split(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return spark.read.schema(_split_schema(name)).parquet(f"{out_dir}/split/{name}")


def loaded_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Rows of ``name`` that were loaded (key present); reads only their partition."""
    return _split(spark, out_dir, name).filter(~F.col("rejected")).drop("rejected")


def quarantined_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Rows of ``name`` held back because their key is NULL."""
    return _split(spark, out_dir, name).filter(F.col("rejected")).drop("rejected")


def load_property_tables(spark: SparkSession, source: str, out_dir: str, names=TABLE_NAMES) -> DataFrame:
    """Check, split and write every source table; report rows read, rejected and loaded.

    Each table is read once and written once to ``{out_dir}/split/<table>``,
    partitioned by ``rejected`` (key NULL), so the loaded rows and the
    quarantine are two folders of one write; :func:`loaded_table` and
    :func:`quarantined_table` read them.  A table already committed there (a
    restarted run) is not written again.  Returns ``table_name, rows_read,
    rows_rejected, rows_loaded, lot_key_repeats`` (the last for ``tax_lots``
    only); the counts read only the Parquet footers and folder names.
    """
    frames = {n: read_checked(spark, table_path(source, n), n) for n in names}
    parts = []
    for name, df in frames.items():
        path = f"{out_dir}/split/{name}"
        if not is_committed(spark, path):
            write_table(df.withColumn("rejected", F.col(df.columns[0]).isNull()), path,
                        partition_by=["rejected"])
        counts = (_split(spark, out_dir, name).groupBy()
                  .agg(F.count(F.lit(1)).alias("rows_read"), F.count_if("rejected").alias("rows_rejected")))
        parts.append(counts.select(F.lit(name).alias("table_name"), "rows_read", "rows_rejected",
                                   (F.col("rows_read") - F.col("rows_rejected")).alias("rows_loaded")))
    report = reduce(DataFrame.unionByName, parts)
    if "tax_lots" in frames:
        lots = loaded_table(spark, out_dir, "tax_lots")
        repeats = (lots.groupBy("bbl").count().filter(F.col("count") > 1).groupBy()
                   .agg(F.count(F.lit(1)).alias("lot_key_repeats"))
                   .select(F.lit("tax_lots").alias("table_name"), "lot_key_repeats"))
        report = report.join(repeats, "table_name", "left")
    else:
        report = report.withColumn("lot_key_repeats", F.lit(None).cast("bigint"))
    return report.select("table_name", "rows_read", "rows_rejected", "rows_loaded", "lot_key_repeats")


def loaded_tables(spark: SparkSession, out_dir: str, names=TABLE_NAMES) -> PropertyTables:
    """The bundle of tables written by :func:`load_property_tables`."""
    return PropertyTables(**{n: loaded_table(spark, out_dir, n) for n in names})
