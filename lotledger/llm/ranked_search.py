"""Ranked lexical search: the documents that fit each query best, by a BM25-like score.

Documents are gathered in segments, each with the posting lists of the terms asked
for. A query is answered segment by segment. Its short lists are added up term at a
time, into one sum for each document. These sums then count as a single list beside
the long ones, which are read document at a time: a group of documents is scored only
if the greatest entries that the lists have there could reach the best found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.llm.corpus import read_table
from lotledger.llm.textspans import ALNUM_WORD, LOWER, span_hashes, text_chunks, word_bounds, word_rows
from lotledger.session import new_run_dir

#: Documents of a segment, and of a group that is scored or skipped at once.
SEGMENT = 8192
GROUP = 64
#: A list is short if it holds at most one document in this many.
SHORT = 16
#: Bytes of queries that are answered in one pass over the documents.
QUERY_BYTES = 4 << 20


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of digits, letters and non-ASCII characters, A-Z lower-cased), and each row's first."""
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets, ALNUM_WORD)
    return span_hashes(data, starts, ends), first


def _segments(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """Posting lists of ``terms`` (sorted hashes), one row per segment of documents that have words.

    Postings lie in arrays ordered by term, then document: posting_doc (place in
    doc_id), posting_tf. term and term_docs say which terms have how many of them.
    """
    names = ["doc_id", "n_words", "term", "term_docs", "posting_doc", "posting_tf"]

    def segment(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, sizes, docs, term, counts = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((docs, term))
        present, lists = np.unique(term, return_counts=True)
        columns = [(ids, pa.int64()), (sizes, pa.int64()), (present, pa.int32()), (lists, pa.int32()), (docs[order], pa.int32()), (counts[order], pa.int32())]
        return pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x).cast(kind)) for x, kind in columns], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start, data, offsets in text_chunks(batch.column(1)):
                words, first = _words(data, offsets)
                sizes = np.diff(first)
                place = np.cumsum(sizes > 0) - 1 + held
                at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                asked = np.flatnonzero(terms[at] == words) if len(terms) else at[:0]
                keys, counts = np.unique(word_rows(first)[asked] * len(terms) + at[asked], return_counts=True)
                row, term = np.divmod(keys, max(len(terms), 1))
                parts.append((ids[start : start + len(sizes)][sizes > 0], sizes[sizes > 0], place[row], term, counts))
                held += int((sizes > 0).sum())
                if held >= SEGMENT:
                    yield segment(parts)
                    parts, held = [], 0
        if held:
            yield segment(parts)

    return documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id array<long>, n_words array<long>, term array<int>, term_docs array<int>, posting_doc array<int>, posting_tf array<int>")


class _Segment:
    """The posting lists of one segment, with the score that each entry adds."""

    def __init__(self, row: dict[str, np.ndarray], weights: np.ndarray, documents: int, words: int) -> None:
        self.ids, self.docs = row["doc_id"], row["posting_doc"]
        length = 10 + 90 * row["n_words"] * documents // words
        tf = row["posting_tf"].astype(np.int64)
        self.scores = np.repeat(weights[row["term"]], row["term_docs"]) * (1_000_000_000 * tf // (1000 * tf + 8 * length[self.docs]))
        ends = np.cumsum(row["term_docs"]).tolist()
        self.lists = dict(zip(row["term"].tolist(), zip([0, *ends], ends)))
        self.edges = np.arange(0, len(self.ids) + GROUP, GROUP)
        self.groups: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def grouped(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each group of documents begins in a long list, and its greatest score there."""
        if term not in self.groups:
            start, stop = self.lists[term]
            cuts = np.searchsorted(self.docs[start:stop], self.edges)
            most = np.zeros(len(cuts) - 1, dtype=np.int64)
            some = cuts[1:] > cuts[:-1]
            most[some] = np.maximum.reduceat(self.scores[start:stop], cuts[:-1][some])
            self.groups[term] = start + cuts, most
        return self.groups[term]

    def search(self, terms: list[int], best: list[tuple[int, int]], top: int) -> list[tuple[int, int]]:
        """``best`` (negative score, doc_id) with this segment's documents, sorted and at most ``top`` long."""
        found = [t for t in terms if t in self.lists]
        short = [t for t in found if SHORT * (self.lists[t][1] - self.lists[t][0]) <= len(self.ids)]
        sums = np.zeros(GROUP * (len(self.edges) - 1), dtype=np.int64)
        for term in short:
            part = slice(*self.lists[term])
            sums[self.docs[part]] += self.scores[part]
        long = [self.grouped(t) for t in found if t not in set(short)]
        bound = sums.reshape(-1, GROUP).max(axis=1) + sum(most for _, most in long)
        # The sums alone show a score that enough documents reach.
        least = int(np.partition(sums, -top)[-top]) if len(sums) >= top else 0
        for group in np.flatnonzero(bound >= max(least, 1)).tolist():
            if len(best) == top:
                least = max(least, -best[-1][0])
            if bound[group] < least:
                continue
            base = group * GROUP
            scores = sums[base : base + GROUP].copy()
            for cuts, _ in long:
                part = slice(cuts[group], cuts[group + 1])
                scores[self.docs[part] - base] += self.scores[part]
            good = np.flatnonzero(scores >= max(least, 1))
            best = sorted([*best, *zip((-scores[good]).tolist(), self.ids[base + good].tolist())])[:top]
        return best


def _answer(documents: DataFrame, items: pa.Table, top: int) -> DataFrame:
    """The ``top`` documents for each of ``items``, found in one pass: item (its row), doc_id, score."""
    spark = documents.sparkSession
    asked = [np.unique(words[a:b]) for _, data, offsets in text_chunks(items["text"]) for words, first in [_words(data, offsets)] for a, b in zip(first[:-1], first[1:])]
    terms = np.unique(np.concatenate([*asked, np.zeros(0, dtype=np.uint64)]))
    queries = [np.searchsorted(terms, words).tolist() for words in asked]
    written = f"{new_run_dir(spark, 'ranked_search')}/segments"
    _segments(documents, terms).write.parquet(written)
    segments = spark.read.parquet(written)
    total = segments.agg(F.sum(F.size("doc_id")).alias("documents"), F.sum(F.aggregate("n_words", F.lit(0).cast("long"), lambda a, n: a + n)).alias("words")).first()
    weights = np.zeros(len(terms), dtype=np.int64)
    held = segments.select(F.explode(F.arrays_zip("term", "term_docs")).alias("t")).groupBy("t.term").agg(F.sum("t.term_docs").alias("docs"))
    for term, docs in held.collect():  # As many rows as the queries have terms.
        weights[term] = floor(1000 * log((2 * total.documents + 2) / (2 * docs + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            for row in range(batch.num_rows):
                segment = _Segment({name: column[row].values.to_numpy() for name, column in zip(batch.schema.names, batch.columns)},
                                   weights, total.documents, total.words)
                best = [segment.search(query, found, top) for query, found in zip(queries, best)]
        rows = np.array([(item, doc, -score) for item, found in enumerate(best) for score, doc in found], dtype=np.int64).reshape(-1, 3)
        yield pa.record_batch([pa.array(rows[:, 0].astype(np.int32)), pa.array(rows[:, 1].copy()), pa.array(rows[:, 2].copy())], names=["item", "doc_id", "score"])

    return segments.mapInArrow(run, "item int, doc_id long, score long")


def search_documents(documents: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` rows of ``documents`` (doc_id, text) for every one of ``items`` (item_id, text).

    Returns item_id, rank from 1, doc_id and score; equal scores rank by doc_id. A
    document with none of an item's terms, or only terms that nearly all documents
    have, scores 0 and is not returned. NULL and empty texts have no terms, as items
    or as documents. Rows without a doc_id are left out. Repeated documents rank one
    after another, repeated items count once; items with one id and different texts
    are answered apart. The documents are read once for every ``QUERY_BYTES`` of items.
    """
    items = items.select("item_id", "text").distinct()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    answers = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        ranked = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        best = _answer(documents, part, top).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
        ids = documents.sparkSession.createDataFrame(pa.table({"item": pa.array(range(part.num_rows), pa.int32()), "item_id": part["item_id"]}))
        answers.append(best.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    return found


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that each benchmark item's words fit best."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
