"""Running a user's SQL file over the loaded source tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lotledger.sources.tables import PropertyTables


def read_sql_text(spark: SparkSession, path: str) -> str:
    """Read a query file (a few lines of text) from any Hadoop-visible path."""
    return spark.read.text(path, wholetext=True).first()[0]


def run_sql(spark: SparkSession, tables: PropertyTables, text: str, args: Mapping | None = None) -> DataFrame:
    """Register the tables as views under their names and run one Spark SQL query.

    ``args`` are named parameters, referenced in the text as ``:name``.
    """
    tables.register_views()
    text = text.strip().rstrip(";")
    return spark.sql(text, args=dict(args)) if args else spark.sql(text)


def run_sql_file(spark: SparkSession, tables: PropertyTables, path: str, args: Mapping | None = None) -> DataFrame:
    """Run the query in a SQL file (Spark SQL dialect) over the source tables."""
    return run_sql(spark, tables, read_sql_text(spark, path), args)
