"""Writing result tables and exports.

Result tables are written whole through Spark's file commit protocol: files
land in a temporary folder and become visible only when the job commits,
which also writes a ``_SUCCESS`` marker.  A table folder without that marker
is the leftover of a stopped job and is rewritten on restart.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def file_version(spark: SparkSession, path: str) -> tuple[int, int]:
    """Length and time of the last change of a file."""
    fs, hpath = _fs_and_path(spark, path)
    status = fs.getFileStatus(hpath)
    return status.getLen(), status.getModificationTime()


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write job committed."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def partition_values(spark: SparkSession, path: str, column: str) -> set[str]:
    """The values of the partition column ``column`` in the table at ``path``, by the names of its folders.

    No rows are read. NULL and empty values, which share a folder, are left out.
    """
    fs, hpath = _fs_and_path(spark, path)
    names = (status.getPath().getName() for status in fs.listStatus(hpath))
    values = {unquote(n.partition("=")[2]) for n in names if n.startswith(f"{column}=")}
    return values - {"__HIVE_DEFAULT_PARTITION__"}


def write_table(df: DataFrame, path: str, partition_by=None, fmt: str = "parquet") -> str:
    """Write ``df`` as a whole table at ``path`` (replacing a partial leftover there)."""
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Export as CSV with a header row; NULL becomes an empty field, quotes are doubled."""
    (df.write.mode("overwrite")
       .option("header", True)
       .option("nullValue", "")
       .option("emptyValue", '""')
       .option("escape", '"')
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
       .csv(path))
    return path
