"""Reading the text tables, and expressions that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.operators.graph import spread_join
from lotledger.operators.key_lists import free_name
from lotledger.session import checkpoint_table

#: Rows of a key list up to which it is sent to every task: a few MB.
BROADCAST_KEYS = 100_000

#: Bytes of rows that a Python worker gets at once, and the session setting for it.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_texts(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``rows.mapInArrow(run, schema)`` in batches of bounded size.

    Spark counts only rows by default, so long texts would make batches of any size,
    which executor and worker both hold. The limit is set for the whole session,
    unless it has one.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return rows.mapInArrow(run, schema)


def word_count(text: Column) -> Column:
    """Words of a text as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def set_aside(rows: DataFrame, names: set[str]) -> tuple[DataFrame, dict[str, str]]:
    """``rows`` with columns named like one of ``names`` renamed, and how to name them back afterwards."""
    moved = {c: free_name(rows, f"{c}_input") for c in rows.columns if c.lower() in names}
    return rows.withColumnsRenamed(moved), {new: old for old, new in moved.items()}


def join_listed(left: DataFrame, listed: DataFrame, on: str, how: str) -> DataFrame:
    """Join wide rows with a narrow list that is usually short, on one column.

    The list is computed and counted first. A short one goes to every task, so the
    wide rows stay where they are; a longer one is met in a shuffle.
    """
    listed = checkpoint_table(listed)
    if listed.count() <= BROADCAST_KEYS:
        return left.join(F.broadcast(listed), on, how)
    return spread_join(left, listed, [on], how)
