"""Reading source relations from a relational database over JDBC.

Connection settings come from the environment, in the style of a dotenv file:

``PROPERTY_DB_HOST``, ``PROPERTY_DB_PORT``, ``PROPERTY_DB_NAME``,
``PROPERTY_DB_USER``, ``PROPERTY_DB_PASSWORD`` and optionally
``PROPERTY_DB_URL`` (a full JDBC URL that overrides host, port and name) and
``PROPERTY_DB_DRIVER`` (the driver class, PostgreSQL by default).

Large tables are read in parallel: give ``partition_column`` with its bounds
and ``num_partitions`` for a number or date, or ``text_key`` and ``num_partitions``
for a text key such as ``documentid``, and Spark issues one query per part. Where to
cut a text key is taken from a sample of its values (see :func:`quantile_cuts`).
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from lotledger.sources.schemas import SCHEMAS, TABLE_NAMES
from lotledger.sources.tables import PropertyTables

ENV_PREFIX = "PROPERTY_DB_"
DEFAULT_DRIVER = "org.postgresql.Driver"


def jdbc_options_from_env(env: Mapping[str, str] | None = None, prefix: str = ENV_PREFIX) -> dict[str, str]:
    """JDBC reader options built from environment variables."""
    env = os.environ if env is None else env

    def get(key, default=None):
        return env.get(prefix + key, default)

    url = get("URL")
    if url is None:
        host, name = get("HOST"), get("NAME")
        if not host or not name:
            raise ValueError(f"set {prefix}URL, or {prefix}HOST and {prefix}NAME")
        url = f"jdbc:postgresql://{host}:{get('PORT', '5432')}/{name}"
    opts = {"url": url, "driver": get("DRIVER", DEFAULT_DRIVER)}
    if get("USER") is not None:
        opts["user"] = get("USER")
    if get("PASSWORD") is not None:
        opts["password"] = get("PASSWORD")
    return opts


def read_jdbc(
    spark: SparkSession,
    table: str,
    options: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
    predicates: Sequence[str] | None = None,
    text_key: str | None = None,
    key_sample: str = "TABLESAMPLE SYSTEM (1)",
) -> DataFrame:
    """Read one relation (a table name or a parenthesised query) over JDBC.

    ``predicates``: one SQL condition per task; together they must cover each row once.
    ``text_key``: a text column to read ``num_partitions`` ranges of, each by one
    task. The database must order it by its bytes, as it does keys made of digits.
    ``key_sample`` is what follows the table's name in the query for its sample.
    """
    opts = dict(jdbc_options_from_env() if options is None else options)
    if text_key is not None:
        if predicates is not None or partition_column is not None or not num_partitions:
            raise ValueError("text_key needs num_partitions, and neither predicates nor partition_column")
        keys = read_jdbc(spark, f"(SELECT {text_key} FROM {table} {key_sample}) AS sampled_keys", opts, fetch_size=fetch_size)
        predicates = key_ranges(text_key, quantile_cuts(keys, text_key, num_partitions))
    if predicates is not None:
        if partition_column is not None:
            raise ValueError("give either predicates or partition_column")
        url = opts.pop("url")
        return spark.read.jdbc(url, table, predicates=list(predicates), properties={**opts, "fetchsize": str(fetch_size)})
    reader = spark.read.format("jdbc").options(**opts).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size))
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def quantile_cuts(keys: DataFrame, column: str, parts: int, per_part: int = 200) -> list[str]:
    """Up to ``parts`` - 1 values that cut a text column into ranges of about equally many rows.

    They are quantiles of at most about ``per_part`` random rows for each part. A
    value that fills several parts is one cut. NULL values are not regarded, and a
    column without others has no cuts.
    """
    known = keys.select(F.col(column).cast("string").alias("key")).where("key IS NOT NULL")
    share = parts * per_part / max(known.count(), 1)
    values = sorted(r.key for r in (known.sample(share, seed=7) if share < 1 else known).collect())
    return sorted({values[len(values) * k // parts] for k in range(1, parts)}) if values else []


def key_ranges(column: str, cuts: Sequence[str]) -> list[str]:
    """Conditions that split a text key at ``cuts``, in the database's order; NULL keys go first.

    ``key_ranges("documentid", ["2010", "2020"])`` gives three ranges by recording year.
    """
    quoted = ["'" + c.replace("'", "''") + "'" for c in sorted(set(cuts))]
    if not quoted:
        return ["1 = 1"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(quoted, quoted[1:])]
    return [f"{column} < {quoted[0]} OR {column} IS NULL", *between, f"{column} >= {quoted[-1]}"]


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with the columns and types of ``schema``; nested columns are read from JSON text.

    A column that ``df`` lacks is an error.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns not in the database's relation: {', '.join(missing)}")

    def typed(field):
        nested = isinstance(field.dataType, (ArrayType, StructType)) and isinstance(df.schema[field.name].dataType, StringType)
        value = F.from_json(df[field.name], field.dataType) if nested else df[field.name].cast(field.dataType)
        return value.alias(field.name)

    return df.select(*map(typed, schema.fields))


def read_jdbc_tables(
    spark: SparkSession,
    options: Mapping[str, str] | None = None,
    relation_names: Mapping[str, str] | None = None,
    partitioning: Mapping[str, dict] | None = None,
    names: Sequence[str] = TABLE_NAMES,
) -> PropertyTables:
    """The source bundle read from a database.

    ``relation_names`` maps our table names to the database's relation names;
    ``partitioning`` gives per-table keyword arguments of :func:`read_jdbc`.
    Columns are cast to the declared types, so the analyses see the same
    schema as with Parquet sources.  ``names``: the tables to read.
    """
    relation_names = relation_names or {}
    partitioning = partitioning or {}
    opts = dict(jdbc_options_from_env() if options is None else options)
    return PropertyTables(**{
        name: conform(read_jdbc(spark, relation_names.get(name, name), opts, **partitioning.get(name, {})), SCHEMAS[name])
        for name in names})
