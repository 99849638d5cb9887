"""A result table of distinct-lot counts kept current from batches of new rows.

Distinct counts cannot be added across batches: a lot bought again in a year
must not count twice.  The store therefore keeps the distinct *keys* (group
columns plus ``bbl``) of every batch, and after each batch recomputes only
the groups that batch touched, from the keys of those groups.

Layout under ``root``::

    keys/batch=<id>/year=<y>/...   distinct keys of one batch
    result/v=<id>/...              the whole result table after batch <id>

Every write goes to a folder of its own batch, so a replayed batch (after a
stop, or a stream restarting from its checkpoint) rewrites the same folders
and never doubles a key; a folder that holds a committed write is skipped.
Result versions are small (one row per group) and each is written whole, so
readers never see a partly merged table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger.sources.sinks import is_committed, write_table


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The newest committed ``v=<id>`` folder in ``path``, if any, older than ``before``.

    Folders are tried from the newest down, so one or two are opened however many there are.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    names = (st.getPath().getName() for st in fs.listStatus(hpath))
    ids = sorted((int(n[2:]) for n in names if n.startswith("v=")), reverse=True)
    return next((v for v in ids if (before is None or v < before) and is_committed(spark, f"{path}/v={v:012d}")), None)


class DistinctKeyStore:
    """Group-wise recomputation of a distinct-count table from stored keys.

    ``group_cols`` are the result's group keys (they must include ``year``,
    which partitions the key store); ``compute`` turns the key rows of some
    groups into their result rows.
    """

    def __init__(self, spark: SparkSession, root: str, group_cols: Sequence[str],
                 compute: Callable[[DataFrame], DataFrame]):
        if "year" not in group_cols:
            raise ValueError("group_cols must include 'year'")
        self.spark = spark
        self.root = root.rstrip("/")
        self.group_cols = list(group_cols)
        self.compute = compute

    @property
    def keys_root(self) -> str:
        return f"{self.root}/keys"

    def _keys_path(self, batch_id: int) -> str:
        return f"{self.keys_root}/batch={batch_id:012d}"

    def _result_path(self, batch_id: int) -> str:
        return f"{self.root}/result/v={batch_id:012d}"

    def result(self) -> DataFrame | None:
        version = latest_version(self.spark, f"{self.root}/result")
        return None if version is None else self.spark.read.parquet(self._result_path(version))

    def merge(self, batch_id: int, keys: DataFrame) -> None:
        """Add one batch of keys and bring the result up to date; idempotent per ``batch_id``."""
        kpath = self._keys_path(batch_id)
        if not is_committed(self.spark, kpath):
            write_table(keys.distinct(), kpath, partition_by=["year"])
        rpath = self._result_path(batch_id)
        if is_committed(self.spark, rpath):
            return
        data_fields = [f for f in keys.schema.fields if f.name != "year"]
        year = T.StructField("year", T.IntegerType())
        batch_keys = (self.spark.read.schema(T.StructType(data_fields + [year]))
                      .option("basePath", kpath).parquet(kpath))
        touched = batch_keys.select(*self.group_cols).distinct()
        # Distinct calendar years of one batch: a few dozen rows at most.
        years = batch_keys.select("year").distinct()
        store_schema = T.StructType(data_fields + [T.StructField("batch", T.StringType()), year])
        stored = (self.spark.read.schema(store_schema).option("basePath", self.keys_root)
                  .parquet(self.keys_root))
        # Year is a partition column of the store, so this semi-join prunes to touched years.
        stored = stored.join(F.broadcast(years), "year", "left_semi").drop("batch")
        fresh = self.compute(stored.join(touched, self.group_cols, "left_semi"))
        prior = latest_version(self.spark, f"{self.root}/result", before=batch_id)
        if prior is not None:
            prev = self.spark.read.parquet(self._result_path(prior))
            merged = prev.join(touched, self.group_cols, "left_anti").select(*fresh.columns).unionByName(fresh)
        else:
            merged = fresh
        # Hash-partitioned on the groups; adaptive execution sizes the files, so a
        # small result stays a few files and a large one is written by many tasks.
        write_table(merged.repartition(*self.group_cols), rpath)
