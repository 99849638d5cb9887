"""Benchmark decontamination by winnowing.

Training documents that contain test items spoil the test. An item is cut into
windows of ten consecutive words, and any document that holds a window has it.
Winnowing (Schleimer, Wilkerson and Aiken, 2003) finds them without comparing all
windows: of the five-word grams in a window only the one with the smallest hash is
kept, on both sides. Equal windows keep equal grams, so every shared window shares
one. Where a document's gram is also one of the test's, the hit is extended over
the words on either side, and counts if it grows to a whole window.

A bit table of fixed size tells which grams the test has, so a document sends on
only those that may match, whatever the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.corpus import join_listed, map_texts, read_table
from lotledger.llm.textspans import ALNUM_WORD, LOWER, gram_hashes, span_hashes, text_chunks, word_bounds, word_rows
from lotledger.session import checkpoint_table

#: Words of a window and of the grams within it.
WINDOW_WORDS = 10
GRAM_WORDS = 5
#: Bits of the table of fingerprints: 8 MB in every worker.
TABLE_BITS = 1 << 26


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words, and the index of each row's first."""
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets, ALNUM_WORD)
    return span_hashes(data, starts, ends), first


def selected_grams(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of the grams that winnowing keeps: of every run of ``length`` words within a row the gram of least hash.

    Of equal hashes the first is kept. A window too short to hold two grams is a gram itself.
    """
    size = min(length, GRAM_WORDS)
    grams = gram_hashes(words, size)
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64), grams[:0]
    least, place = grams[:count].copy(), np.arange(count)
    for k in range(1, length - size + 1):
        lower = np.flatnonzero(grams[k : k + count] < least)
        least[lower] = grams[lower + k]
        place[lower] = lower + k
    rows = word_rows(first)
    kept = np.zeros(len(grams), dtype=bool)
    kept[place[rows[length - 1 :] == rows[:count]]] = True
    at = np.flatnonzero(kept)
    return at, grams[at]


def _beside(words: np.ndarray, first: np.ndarray, row: np.ndarray, at: np.ndarray, length: int) -> tuple[pa.ListArray, pa.ListArray]:
    """Hashes of the words before and after each gram at ``at``, nearest first, as far as a window around it may reach in its row."""
    size = min(length, GRAM_WORDS)

    def lists(start: np.ndarray, room: np.ndarray, step: int) -> pa.ListArray:
        counts = np.minimum(room, length - size)
        ends = np.concatenate(([0], np.cumsum(counts)))
        index = np.arange(ends[-1]) - np.repeat(ends[:-1], counts)
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(words[np.repeat(start, counts) + step * index].view(np.int64)))

    return lists(at - 1, at - first[row], -1), lists(at + size, first[row + 1] - at - size, 1)


def item_grams(benchmark: DataFrame) -> DataFrame:
    """The selected grams of ``benchmark`` (item_id, text) with the words beside them: length, gram, before, after, items.

    ``length`` is that of the item's windows. An item of fewer words than a window is
    one window; an item without words has none. ``items`` are the ids that share the row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_chunks(batch.column(1)):
                words, first = _words(data, offsets)
                sizes = np.minimum(np.diff(first), WINDOW_WORDS)
                for length in np.unique(sizes[sizes > 0]).tolist():
                    at, gram = selected_grams(words, first, length)
                    row = word_rows(first)[at]
                    own = sizes[row] == length
                    at, gram, row = at[own], gram[own], row[own]
                    yield pa.record_batch(
                        [batch.column(0).take(pa.array(start + row)), pa.array(np.full(len(at), length, dtype=np.int32)),
                         pa.array(gram.view(np.int64)), *_beside(words, first, row, at, length)],
                        names=["item_id", "length", "gram", "before", "after"])

    found = benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(
        run, "item_id string, length int, gram long, before array<long>, after array<long>")
    return found.groupBy("length", "gram", "before", "after").agg(F.collect_set("item_id").alias("items"))


def gram_table(grams: DataFrame) -> np.ndarray:
    """A bit for each gram of ``grams``, as ``TABLE_BITS`` / 64 words at most."""
    bit = F.pmod("gram", F.lit(TABLE_BITS))
    found = (grams.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(gram & 63 AS INT))")).alias("bits")).toArrow())
    table = np.zeros(TABLE_BITS // 64, dtype=np.int64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def matching_grams(documents: DataFrame, grams: DataFrame) -> DataFrame:
    """One row per document, and one for each of its selected grams that ``grams`` may hold.

    Columns: doc_id, text_hash, n_words, length, gram, before, after, places (the
    gram's first word; grams without words beside them are listed once, with all
    their places). The document's own row has length 0.
    """
    lengths = sorted(r.length for r in grams.select("length").distinct().collect())  # 1 to WINDOW_WORDS
    shared = documents.sparkSession.sparkContext.broadcast(gram_table(grams))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        names = ["doc_id", "text_hash", "n_words", "length", "gram", "before", "after", "places"]
        for batch in batches:
            for start, data, offsets in text_chunks(batch.column(1)):
                ids = batch.column(0).slice(start, len(offsets) - 1)
                text_hash = span_hashes(data, offsets[:-1], offsets[1:]).view(np.int64)
                words, first = _words(data, offsets)
                n_words = np.diff(first)
                ends = pa.array(np.zeros(len(ids) + 1, dtype=np.int32))
                none = pa.ListArray.from_arrays(ends, pa.array([], pa.int64()))
                yield pa.record_batch([ids, pa.array(text_hash), pa.array(n_words), pa.array(np.zeros(len(ids), dtype=np.int32)),
                                       pa.array(text_hash), none, none, pa.ListArray.from_arrays(ends, pa.array([], pa.int32()))], names=names)
                for length in lengths:
                    at, gram = selected_grams(words, first, length)
                    slot = gram & np.uint64(TABLE_BITS - 1)
                    hit = np.flatnonzero((table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))
                    if not len(hit):
                        continue
                    at, gram = at[hit], gram[hit]
                    row = np.searchsorted(first, at, side="right") - 1
                    new = np.arange(len(at))
                    if length <= GRAM_WORDS:
                        order = np.lexsort((at, gram, row))
                        at, gram, row = at[order], gram[order], row[order]
                        new = np.flatnonzero(np.concatenate(([True], (gram[1:] != gram[:-1]) | (row[1:] != row[:-1]))))
                    places = pa.ListArray.from_arrays(pa.array(np.append(new, len(at)).astype(np.int32)), pa.array((at - first[row]).astype(np.int32)))
                    at, gram, row = at[new], gram[new], row[new]
                    yield pa.record_batch([ids.take(pa.array(row)), pa.array(text_hash[row]), pa.array(n_words[row]),
                                           pa.array(np.full(len(at), length, dtype=np.int32)), pa.array(gram.view(np.int64)),
                                           *_beside(words, first, row, at, length), places], names=names)

    return map_texts(
        documents.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, text_hash long, n_words long, length int, gram long, before array<long>, after array<long>, places array<int>")


def _equal_words(side: str) -> Column:
    """How many words from the gram outwards are the same in the document and in the item."""
    same, count = F.lit(True), F.lit(0)
    for i in range(WINDOW_WORDS - GRAM_WORDS):
        same = same & F.coalesce(F.get(f"d.{side}", F.lit(i)) == F.get(f"i.{side}", F.lit(i)), F.lit(False))
        count = count + same.cast("int")
    return count


def _covered(hits: str) -> Column:
    """Words that lie in any of the hits, an array of (left, size, places): ``size`` words from ``left`` before each place."""
    spans = F.array_sort(F.flatten(F.transform(hits, lambda h: F.transform(
        h["places"], lambda at: F.named_struct(F.lit("start"), at - h["left"], F.lit("end"), at - h["left"] + h["size"])))))
    none = F.named_struct(F.lit("end"), F.lit(0), F.lit("words"), F.lit(0).cast("long"))
    return F.aggregate(spans, none, lambda s, x: F.named_struct(
        F.lit("end"), F.greatest(s["end"], x["end"]),
        F.lit("words"), s["words"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["start"]))))["words"]


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What every row of ``documents`` (doc_id, text) shares with ``benchmark`` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside windows that items have too) and
    items (ids, as sorted strings, of the items with such windows). Words are runs
    of letters and digits, A-Z lower-cased. NULL and empty texts have no words.
    Repeated rows come back as often as they came; rows with the same doc_id and
    other texts are told apart. Items with NULL ids count for n_hit and not for items.
    """
    grams = checkpoint_table(item_grams(benchmark))
    own = F.col("length") == 0
    met = (matching_grams(documents, grams).alias("d")
           .join(grams.alias("i"), (F.col("d.length") == F.col("i.length")) & (F.col("d.gram") == F.col("i.gram")), "left")
           .select("d.doc_id", "d.text_hash", "d.n_words", "d.length", "d.places", "i.items",
                   _equal_words("before").alias("left"), _equal_words("after").alias("right"))
           .withColumn("size", F.col("left") + F.least("length", F.lit(GRAM_WORDS)) + F.col("right")))
    hit = (F.col("length") > 0) & F.col("items").isNotNull() & (F.col("size") >= F.col("length"))
    return (met.where(own | hit).groupBy("doc_id", "text_hash", "n_words")
            .agg(F.count_if(own).cast("int").alias("rows"), F.collect_set(F.when(hit, F.struct("left", "size", "places"))).alias("hits"),
                 F.collect_set(F.when(hit, F.col("items"))).alias("items"))
            .select("doc_id", "n_words", _covered("hits").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
                    F.explode(F.sequence(F.lit(1), "rows")).alias("row")).drop("row"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a window of ``benchmark``. Rows without a doc_id all stay."""
    held = benchmark_overlap(documents, benchmark).where("n_hit > 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
    return join_listed(documents, held, "doc_id", "left_anti").select(*documents.columns)


def document_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items they come from."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
