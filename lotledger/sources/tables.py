"""The bundle of source tables and the readers that fill it.

Every analysis takes a :class:`PropertyTables`.  The readers attach the
declared schema, so Parquet column pruning and filter pushdown reach the scan
and no schema inference pass is made over the data.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from lotledger.sources.schemas import FURTHER_SCHEMAS, SCHEMAS, TABLE_NAMES


@dataclass(frozen=True)
class PropertyTables:
    """Source relations.  A field may be ``None`` when an analysis does not need it."""

    deed_master: DataFrame | None = None
    deed_parties: DataFrame | None = None
    deed_legals: DataFrame | None = None
    tax_lots: DataFrame | None = None
    rentstab_list: DataFrame | None = None
    rentstab_list_v2: DataFrame | None = None
    bldg_registrations: DataFrame | None = None
    registration_contacts: DataFrame | None = None
    zip_shapes: DataFrame | None = None
    zip_eviction_rates: DataFrame | None = None
    eviction_filings: DataFrame | None = None

    def require(self, *names: str) -> None:
        missing = [n for n in names if getattr(self, n) is None]
        if missing:
            raise ValueError(f"tables not loaded: {', '.join(missing)}")

    def with_tables(self, **dfs: DataFrame) -> "PropertyTables":
        return replace(self, **dfs)

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self) if getattr(self, f.name) is not None}

    def register_views(self) -> None:
        """Register each loaded table as a temporary view under its own name."""
        for name, df in self.as_dict().items():
            df.createOrReplaceTempView(name)


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one source table from ``{source}/{name}.parquet`` with its declared schema."""
    return spark.read.schema((SCHEMAS | FURTHER_SCHEMAS)[name]).parquet(table_path(source, name))


def load_tables(spark: SparkSession, source: str, names=None) -> PropertyTables:
    """Scan the source tables under a folder (or any Hadoop path prefix).

    Reading is lazy: nothing is scanned until an analysis runs, and each scan
    reads only the columns that analysis uses.
    """
    names = TABLE_NAMES if names is None else tuple(names)
    return PropertyTables(**{n: read_table(spark, source, n) for n in names})


def load_catalog_tables(spark: SparkSession, database: str | None = None, names=None) -> PropertyTables:
    """The same bundle from catalog tables, for sources kept in a metastore."""
    names = TABLE_NAMES if names is None else tuple(names)
    prefix = f"{database}." if database else ""
    return PropertyTables(**{n: spark.table(prefix + n) for n in names})
