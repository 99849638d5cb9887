"""Sharding by jump consistent hashing.

Each row's stable key decides its shard (Lamping and Veach, "A Fast, Minimal
Memory, Consistent Hash Algorithm"). There is no ring table to store or to send
around: the shard follows from the key and the number of shards alone. With one
shard more, about 1 / (n + 1) of the rows move, all of them into the new shard.

The algorithm is a walk over increasing shard numbers, drawn from a 64-bit linear
congruential generator. Spark's integer arithmetic reports overflow, so the
generator's state is held as two 32-bit halves and multiplied by parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.llm.corpus import free_name, read_table

#: Multiplier of the generator in the published algorithm.
MULTIPLIER = 2862933555777941757
#: Steps of the walk taken for every row; the few rows that need more take them apart.
SHORT_WALK = 16
#: Parts in which the rows of a shard are numbered side by side.
SLOT_PARTS = 256

_LOW32 = 0xFFFFFFFF


def _low32(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_LOW32))


def _advance(state: Column) -> tuple[Column, Column]:
    """The generator's next state, key * MULTIPLIER + 1 modulo 2 ** 64, as two halves."""
    hi, lo = state["hi"], state["lo"]
    top, middle, bottom = MULTIPLIER >> 32, (MULTIPLIER & _LOW32) >> 16, MULTIPLIER & 0xFFFF
    shifted = lo * F.lit(middle)
    low = lo * F.lit(bottom) + F.shiftleft(shifted.bitwiseAND(F.lit(0xFFFF)), 16) + 1
    high = (F.shiftright(low, 32) + F.shiftright(shifted, 16) + _low32(lo * F.lit(top))
            + hi * F.lit(bottom) + F.shiftleft((hi * F.lit(middle)).bitwiseAND(F.lit(0xFFFF)), 16))
    return _low32(high).alias("hi"), _low32(low).alias("lo")


def _next_shard(state: Column) -> Column:
    return ((state["shard"] + 1) * (F.lit(2147483648.0) / (F.shiftright(state["hi"], 1) + 1))).cast("long")


def jump_shards(key: Column, shards: int) -> Column:
    """Struct of a key's ``shard`` among ``shards`` and its ``grown`` shard among one more.

    ``key`` is a whole number; NULL counts as 0.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    key = F.coalesce(key.cast("long"), F.lit(0).cast("long"))
    seed = F.struct(F.shiftrightunsigned(key, 32).alias("hi"), _low32(key).alias("lo"))

    def step(state: Column, _: Column) -> Column:
        return F.when(_next_shard(state) >= shards, state).otherwise(
            F.struct(_next_shard(state).alias("shard"), *_advance(state)))

    state = F.transform(F.array(seed), lambda s: F.struct(F.lit(0).cast("long").alias("shard"), *_advance(s)))[0]
    state = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, SHORT_WALK))), state, step)
    if shards > SHORT_WALK:
        # Every step raises the shard, so ``shards`` steps end any walk.
        more = F.sequence(F.lit(SHORT_WALK + 1), F.lit(shards))
        state = F.transform(F.array(state), lambda s: F.when(_next_shard(s) >= shards, s).otherwise(
            F.aggregate(more, s, step)))[0]
    return F.transform(F.array(state), lambda s: F.struct(
        s["shard"].cast("int").alias("shard"),
        F.when(_next_shard(s) == shards, F.lit(shards)).otherwise(s["shard"]).cast("int").alias("grown")))[0]


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with their ``shard`` (0 to ``shards`` - 1) and ``grown_shard``, without a shuffle.

    Rows with equal keys share a shard, however many they are; a NULL key counts
    as 0. Columns of ``rows`` named like the new ones keep their values under the
    name with an underscore added.
    """
    walk = free_name(rows, "_walk")
    out = rows.withColumn(walk, jump_shards(F.col(f"`{key}`"), shards))
    kept = [F.col(f"`{c}`").alias(free_name(rows, c) if c.lower() in ("shard", "grown_shard") else c) for c in rows.columns]
    return out.select(*kept, F.col(walk)["shard"].alias("shard"), F.col(walk)["grown"].alias("grown_shard"))


def number_slots(rows: DataFrame, order: list[str], parts: int = SLOT_PARTS) -> DataFrame:
    """``rows`` with ``slot``, their place in their ``shard``: 0, 1, 2 and so on without gaps.

    A shard is numbered in ``parts`` parts, chosen by a hash of the ``order``
    columns, so no task holds a whole shard; each part starts where the one
    before it ends. Rows equal in all ``order`` columns are interchangeable. A column ``slot`` of ``rows`` gives way to the new one.
    """
    part, base = free_name(rows, "_part"), free_name(rows, "_base")
    rows = rows.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", part).agg(F.count(F.lit(1)).alias("_rows"))
              .select("shard", part, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias(base)))
    within = F.row_number().over(Window.partitionBy("shard", part).orderBy(*order)) - 1
    return (rows.withColumn("slot", within).join(starts, ["shard", part])
            .withColumn("slot", F.col("slot") + F.col(base)).drop(part, base))


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, and its shard once one more is added.

    ``size`` is what the document takes in a shard file: its UTF-8 bytes and a
    header of 16 bytes.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, folder, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = number_slots(assign_shards(documents, "doc_id", shards), ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
