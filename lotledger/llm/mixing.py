"""Mixing sources to target weights by Sainte-Lague apportionment.

Every source is read as one stream of words, its documents laid end to end in a
seeded order, and cut into blocks of equal length. Blocks are then seats to be
filled: a source that should supply ``t`` words has the quotients t / 1, t / 3,
t / 5 and so on, and the highest quotients of all sources win. Stopping at the
quotient of half a block gives a source round(t / block) blocks. The shards of the
mix divide the winners by falling quotient, so each shard holds whole blocks
of each source in nearly the target shares, and so does every run of shards from
the first on. A source takes its blocks in stream order, which the seed shuffles,
and starts again from the top when it must repeat.

No block exists as a row: a document's part of the mix follows from where it
stands in its source's stream. That place is a running total, taken in many
parts side by side, so that a source holding most rows is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.llm.corpus import read_table, set_aside, word_count

#: Words of a block. A source misses its target by half a block at most.
BLOCK_WORDS = 64
#: Parts in which the documents of a source are laid out side by side.
STREAM_PARTS = 1024
#: How often the mix may take the same document.
MAX_PASSES = 2
#: Weights of the sources in order of name, repeating.
CYCLE = (5.0, 2.0, 1.0)


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = CYCLE) -> DataFrame:
    """(source, weight): the weights of ``cycle`` in turn, by code points of the name, NULL last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().withColumn(
        "weight", F.element_at(F.array(*map(F.lit, cycle)), F.pmod(turn, F.lit(len(cycle))).cast("int") + 1))


def source_targets(sources: DataFrame, share: float, max_passes: int = MAX_PASSES) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, the words each should supply.

    The targets share ``share`` times all words by weight. None exceeds
    ``max_passes`` times its source; what it leaves goes to the others by weight.
    The input has one row per source, which is what the windows sort.
    """
    by_room = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    capped_before = F.coalesce(F.sum("_cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # The words per unit of weight if exactly the sources before this one are full.
    level = (F.sum("source_size").over(everything) * share - capped_before) / weight_left
    return (sources.withColumn("_cap", (F.col("source_size") * max_passes).cast("double"))
            .withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_cap") / F.col("weight"), F.col("_level"))).over(everything))
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("weight"), F.col("_cap"))))
            .drop("_cap", "_level"))


def _shard_start(shard: Column, target: Column, shards: int, block: int) -> Column:
    """First word of a source's quota that belongs to ``shard``."""
    return F.floor(target * shard / F.lit(float(shards * block)) + 0.5) * block


def _slices(start: Column, size: Column, source_size: Column, target: Column, taken: Column,
            shards: int, block: int, max_passes: int) -> Column:
    """What the mix takes of a document: an array of (pass, shard, from_word, to_word)."""

    def of_pass(turn: Column) -> Column:
        top = start + turn * source_size
        end = F.least(top + size, taken)

        def shard_near(word: Column) -> Column:
            return F.floor((F.floor(word / block) + 0.5) * F.lit(float(shards * block)) / target)

        def cut(shard: Column) -> Column:
            # The last shard also takes the words that end a quota cut short by max_passes.
            until = F.when(shard >= shards - 1, taken).otherwise(_shard_start(shard + 1, target, shards, block))
            return F.struct(turn.cast("int").alias("pass"), shard.cast("int").alias("shard"),
                            (F.greatest(top, _shard_start(shard, target, shards, block)) - top).alias("from_word"),
                            (F.least(end, until) - top).alias("to_word"))

        first = F.greatest(F.lit(0), F.least(shard_near(top) - 1, F.lit(shards - 1)))
        last = F.least(F.lit(shards - 1), F.greatest(shard_near(end - 1) + 1, first))
        near = F.filter(F.transform(F.sequence(first, last), cut), lambda s: s["to_word"] > s["from_word"])
        return F.when(end > top, near).otherwise(F.slice(F.array(cut(F.lit(0).cast("long"))), 1, 0))

    return F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), F.lit(max_passes - 1).cast("long")), of_pass))


def plan_mix(documents: DataFrame, weights: DataFrame | None = None, share: float = 1.5, shards: int = 16,
             block: int = BLOCK_WORDS, seed: int = 0, max_passes: int = MAX_PASSES, parts: int = STREAM_PARTS) -> DataFrame:
    """``documents`` (doc_id, text, source and any others) with their part of the mix.

    Adds ``size`` (words), ``source_size``, ``target`` (the words its source
    should supply), ``taken`` (words the mix takes of the document, repeats counted)
    and ``slices``: an array of (pass, shard, from_word, to_word). ``weights`` has
    one (source, weight) per source, weights above 0; without it ``CYCLE`` applies.

    NULL sources are one source. Empty and NULL texts have no words and no slices.
    Repeated rows are documents of their own. An input column named like one that
    is added gives way to it. The result depends on the rows and the seed only.
    """
    added = {"size", "source_size", "target", "taken", "slices"}
    documents = documents.drop(*[c for c in documents.columns if c.lower() in added])
    documents, names = set_aside(documents, {"_place", "_part", "_start", "_quota", "_source", "_in", "_end"})
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    laid = (documents.withColumn("size", word_count(F.col("text"))).withColumn("_place", place)
            .withColumn("_part", F.pmod("_place", F.lit(parts)).cast("int")))
    cells = laid.groupBy("source", "_part").agg(F.sum("size").alias("_words"))

    sizes = cells.groupBy("source").agg(F.sum("_words").alias("source_size"))
    weights = cycled_weights(sizes) if weights is None else weights
    sizes = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).select("s.*", "w.weight")
    quotas = source_targets(sizes, share, max_passes).withColumn(
        "_quota", F.least(F.floor(F.col("target") / block + 0.5) * block, F.col("source_size") * max_passes))

    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cells.withColumn("_start", F.coalesce(F.sum("_words").over(before), F.lit(0))).alias("c")
              .join(quotas.alias("q"), F.col("c.source").eqNullSafe(F.col("q.source")))
              .select(F.col("c.source").alias("_source"), F.col("c._part").alias("_in"), "_start", "source_size", "target", "_quota"))

    within = Window.partitionBy("source", "_part").orderBy("_place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    laid = laid.withColumn("_end", F.sum("size").over(within))
    placed = laid.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_in")))
    slices = _slices(F.col("_start") + F.col("_end") - F.col("size"), F.col("size"), F.col("source_size"), F.col("target"),
                     F.col("_quota"), shards, block, max_passes)
    total = F.aggregate("slices", F.lit(0).cast("long"), lambda n, s: n + s["to_word"] - s["from_word"])
    return (placed.withColumn("slices", slices).withColumn("taken", total)
            .select(*documents.columns, "size", "source_size", "target", "taken", "slices").withColumnsRenamed(names))


def mixed_texts(planned: DataFrame) -> DataFrame:
    """The mix itself: a row for each slice, ``text`` holding its words, in the columns of ``planned``.

    A slice of a whole document keeps its text unchanged; a shorter one keeps the
    white space between its words. ``slice`` replaces ``slices``.
    """
    pieces = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    whole = (F.col("slice.from_word") == 0) & (F.col("slice.to_word") == F.col("size"))
    cut = F.array_join(F.slice(pieces, (F.col("slice.from_word") + 1).cast("int"),
                               (F.col("slice.to_word") - F.col("slice.from_word")).cast("int")), "")
    return planned.withColumn("slice", F.explode("slices")).drop("slices").withColumn(
        "text", F.when(whole, F.col("text")).otherwise(F.ltrim(cut)))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 1.5 times all words takes of every document, sources weighted 5, 2, 1 in turn."""
    planned = plan_mix(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return planned.select("doc_id", "source", "size", "source_size", "target", "taken", "slices")
