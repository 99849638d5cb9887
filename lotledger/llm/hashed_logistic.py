"""Logistic regression on hashed features, trained by follow-the-regularised-leader.

A document is the set of hashed features present in it. The model is one weight
per hash slot, most of them exactly 0, and a document's score is the logistic
function of the sum of its features' weights: a sparse dot product.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.corpus import map_texts
from lotledger.llm.textspans import text_chunks
from lotledger.operators.key_lists import split_by_list
from lotledger.session import checkpoint_table

#: (bytes, row offsets) to (hashes, row of each hash).
Features = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
#: Slots whose state travels as one row between the shards.
BLOCK = 1 << 14


@dataclass(frozen=True)
class Settings:
    """``sample``: about how many labelled documents a shard learns from; the rest as in McMahan et al., 2013."""

    sample: int = 12000
    slots: int = 1 << 20
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1
    epochs: int = 5


def row_slots(hashes: np.ndarray, row: np.ndarray, slots: int, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, slot) pairs, as two arrays; only slots that ``used`` marks, if given."""
    slot = (hashes & np.uint64(slots - 1)).astype(np.int64)
    if used is not None:
        some = used[slot]
        slot, row = slot[some], row[some]
    pairs = np.unique(row * slots + slot)
    return pairs // slots, pairs % slots


def learn(rows: list[np.ndarray], labels: np.ndarray, z: np.ndarray, n: np.ndarray, epoch: int, settings: Settings) -> None:
    """Go through ``rows``, each a document's slots, once more and update ``z`` and ``n``, the state of every slot."""
    order = np.random.default_rng(0)
    for _ in range(epoch):
        order.permutation(len(rows))
    for i in order.permutation(len(rows)):
        at = rows[i]
        w = _weights(z[at], n[at], settings)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
        z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / settings.alpha * w
        n[at] += gradient**2


def _weights(z: np.ndarray, n: np.ndarray, s: Settings) -> np.ndarray:
    w = -(z - np.sign(z) * s.l1) / ((s.beta + np.sqrt(n)) / s.alpha + s.l2)
    return np.where(np.abs(z) <= s.l1, 0.0, w)


def _packed(slots: np.ndarray) -> bytes:
    """Ascending slots as compressed gaps, a third of their size. The gaps' low bytes come first, since only they vary much."""
    gaps = np.diff(slots, prepend=0).astype("<i4")
    return zlib.compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    gaps = np.frombuffer(zlib.decompress(packed), dtype=np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(gaps).view("<i4").ravel(), dtype=np.int32)


def _steps(z: np.ndarray, n: np.ndarray, changed: np.ndarray) -> pa.RecordBatch:
    """How far a shard moved ``z`` and ``n``: a row for each block of slots, with the values of the ``changed`` ones."""
    blocks = [(i // BLOCK, slice(i, i + BLOCK)) for i in range(0, len(z), BLOCK) if changed[i : i + BLOCK].any()]
    own = [(changed[b], z[b], n[b]) for _, b in blocks]
    return pa.record_batch([
        pa.array([i for i, _ in blocks], pa.int32()), pa.array([np.packbits(c).tobytes() for c, _, _ in own], pa.binary()),
        *(pa.array([o[k][o[0]].astype(np.float32).tobytes() for o in own], pa.binary()) for k in (1, 2))], names=["block", "changed", "z", "n"])


def _mean_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each slot's mean step over the shards that changed it, from all rows of its block."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, changed, *steps in zip(*(c.to_pylist() for c in batch.columns)):
            at = np.flatnonzero(np.unpackbits(np.frombuffer(changed, dtype=np.uint8)))
            total = totals.setdefault(block, np.zeros((3, BLOCK)))
            total[0, at] += 1
            for k, step in enumerate(steps, 1):
                total[k, at] += np.frombuffer(step, dtype=np.float32)
    for block, (times, z, n) in totals.items():
        at = np.flatnonzero(times)
        yield pa.record_batch([pa.array(at + block * BLOCK), pa.array(z[at] / times[at]), pa.array(n[at] / times[at])], names=["slot", "z", "n"])


def fit(documents: DataFrame, labels: DataFrame, features: Features, settings: Settings) -> np.ndarray:
    """Weights of every slot, the intercept last, fitted to all ``documents`` (doc_id, text) that ``labels`` (doc_id, label) names.

    The documents are dealt to shards by a hash of doc_id. In every epoch each shard
    learns on from the common state, and a slot's new state is the mean over the
    shards that have it: a word known to one shard alone keeps what was learned
    there. With no labelled rows the weights are all 0.

    Texts stay where they are. What is shuffled is their features, once, and they
    meet their labels in the shard.
    """
    labels = checkpoint_table(labels.where("doc_id IS NOT NULL AND label IS NOT NULL").dropDuplicates(["doc_id"]))
    documents = split_by_list(documents.select("doc_id", "text"), labels, "doc_id")[0]
    shards = math.ceil(documents.count() / settings.sample)
    if not shards:
        return np.zeros(settings.slots + 1, dtype=np.float32)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_chunks(batch.column(0)):
                row, slot = row_slots(*features(data, offsets), settings.slots)
                packed = [_packed(r) for r in np.split(slot, np.searchsorted(row, np.arange(1, len(offsets) - 1)))]
                yield pa.record_batch([*(c.slice(start, len(packed)) for c in batch.columns[1:]), pa.array(packed, pa.binary())], names=["doc_id", "place", "slots"])

    keys = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id").alias("place")
    texts = map_texts(documents.select("text", *keys), extract, "doc_id long, place long, slots binary")
    known = checkpoint_table(
        texts.unionByName(labels.select(*keys, F.col("label").cast("double")), allowMissingColumns=True)
        .withColumn("shard", F.pmod("place", F.lit(shards))).repartition("shard")
        .groupBy("shard", "place", "doc_id").agg(F.max("label").alias("label"), F.collect_list("slots").alias("slots"))
        .where("label IS NOT NULL").sortWithinPartitions("shard", "place", "doc_id").select("shard", "label", F.explode("slots").alias("slots")))
    z, n = np.zeros(settings.slots + 1), np.zeros(settings.slots + 1)

    def learner(epoch: int, state: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (d for batch in batches for d in zip(*(c.to_pylist() for c in batch.columns)))
            for _, shard in groupby(rows, key=itemgetter(0)):
                _, marks, packed = zip(*shard)
                own_z, own_n = (a.copy() for a in state.value)
                learn([np.append(_unpacked(p), settings.slots) for p in packed], np.array(marks), own_z, own_n, epoch, settings)
                yield _steps(own_z - state.value[0], own_n - state.value[1], own_n != state.value[1])

        return run

    for epoch in range(settings.epochs):
        state = documents.sparkSession.sparkContext.broadcast((z, n))
        steps = map_texts(known, learner(epoch, state), "block int, changed binary, z binary, n binary").repartition("block")
        found = map_texts(steps, _mean_steps, "slot long, z double, n double").toArrow()
        at = found["slot"].to_numpy()
        z[at] += found["z"].to_numpy()
        n[at] += found["n"].to_numpy()
        state.unpersist()
    return _weights(z, n, settings).astype(np.float32)


def _chances(texts: pa.Array, features: Features, weights: np.ndarray) -> np.ndarray:
    used = weights[:-1] != 0
    total = np.full(len(texts), float(weights[-1]))
    for start, data, offsets in text_chunks(texts):
        row, slot = row_slots(*features(data, offsets), len(used), used)
        total[start : start + len(offsets) - 1] += np.bincount(row, weights=weights[slot], minlength=len(offsets) - 1)
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score(documents: DataFrame, features: Features, weights: np.ndarray) -> DataFrame:
    """``documents`` (doc_id, text) as (doc_id, score): how likely each text has label 1, from 0 to 1."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(_chances(batch.column(1), features, shared.value))], names=["doc_id", "score"])

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, score double")


def scored_below(documents: DataFrame, features: Features, weights: np.ndarray, limit: float) -> DataFrame:
    """The rows of ``documents`` whose ``text`` scores below ``limit``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    text = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_chances(batch.column(text), features, shared.value) < limit))

    return map_texts(documents, run, documents.schema)
