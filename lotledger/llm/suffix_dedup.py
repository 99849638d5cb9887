"""Removal of long passages that earlier documents have too, by sorting suffixes.

A byte is removed if some string of ``SPAN`` bytes around it also stands in a
document with a smaller id. Sorting the suffixes of a whole corpus would move every
byte dozens of times, so three steps narrow down what has to be sorted:

1. Of the ``GRAM``-byte grams in any ``SPAN`` bytes the one with the smallest hash is
   an anchor. Equal strings have equal anchors, so only anchors are compared first.
2. Around an anchor lies a zone, all strings of ``SPAN`` bytes that contain it. Where
   an earlier document has the same zone, all of it is repeated, and that settles
   nearly all copies.
3. A string around an anchor contains the ``HALF`` bytes before it or the ``HALF`` after
   it. Zones that share an anchor with those bytes, its core on that side, and differ
   elsewhere are cut into suffixes, which deep-shallow sorting (Manzini and Ferragina,
   2004) groups: multikey quicksort to a shallow depth, then blind tries for the groups
   that are still equal there. What is equal after ``SPAN`` bytes repeats. Anchors alone
   are short phrases that most documents share with some other; cores are not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.corpus import read_table
from lotledger.llm.textspans import mix, span_hashes, text_chunks
from lotledger.operators.graph import spread_join
from lotledger.operators.key_lists import split_by_list
from lotledger.session import checkpoint_table, freed_shuffles, new_run_dir

#: Bytes of a string that counts as repeated, and of the grams that anchor it.
SPAN = 50
GRAM = 16
#: Starts that a string around an anchor can have.
STARTS = SPAN - GRAM + 1
#: Bytes beside an anchor that belong to its core: strings that start this far before it, or farther, are early, the rest late.
HALF = STARTS // 2
#: Bytes that multikey quicksort sorts by before blind tries take over; a multiple of 8.
SHALLOW = 16
#: Bytes of text in which a task looks for shared zones before others do.
TEXT_PER_PIECE = 1 << 20
#: Bytes of text whose anchors, and zones whose suffixes, one task sorts at once.
TEXT_PER_BUCKET = 8 << 20
ZONES_PER_BUCKET = 20_000

_PLACE = np.uint64((1 << 28) - 1)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, place in the text, gram hash, zone hash, hashes of the cores of early and of late strings) of every anchor."""
    if len(data) < SPAN:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, *[np.uint64] * 4))
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(data, at, at + GRAM)
    # The smallest hash of each run of grams, with its place in the low bits; doubling finds it in few passes.
    least = (grams & ~_PLACE) | at.astype(np.uint64)
    width = 1
    while 2 * width <= STARTS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (STARTS - width)], least[STARTS - width :])
    room = np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
    place = np.unique(least[at[: len(least)] + SPAN <= room] & _PLACE).astype(np.int64)
    row = np.searchsorted(offsets, place, side="right") - 1
    first, last = offsets[row], offsets[row + 1]
    start, end = np.maximum(place - STARTS + 1, first), np.minimum(place + SPAN, last)
    # A core that the text cuts off has no strings; equal ones are harmless.
    cores = np.maximum(place - HALF, first), np.minimum(place + GRAM + HALF, last)
    zone, early, late = np.split(span_hashes(data, np.concatenate([start, cores[0], place]), np.concatenate([end, place + GRAM, cores[1]])), 3)
    return row, place - first, grams[place], zone ^ mix((place - start).astype(np.uint64)), early, late


class _SharedZones:
    """The zones that several documents had in the last piece of text, with the smallest doc_id of each.

    No more zones are kept than one piece holds; a very frequent one returns in every piece.
    """

    def __init__(self) -> None:
        self.zone, self.doc = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def repeated(self, zone: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Whether a smaller doc_id has the same zone, in this piece or among those kept."""
        every, docs = np.concatenate([self.zone, zone]), np.concatenate([self.doc, doc])
        order = np.lexsort((docs, every))
        same = _runs(every[order]) if len(order) else order
        first = order[np.flatnonzero(np.diff(same, prepend=-1))]
        later = np.zeros(len(order), dtype=bool)
        later[order] = docs[order] > docs[first][same]
        shared = np.zeros(len(first), dtype=bool)
        shared[same[later[order]]] = True
        known = len(self.zone)
        self.zone, self.doc = every[first[shared]], docs[first[shared]]
        return later[known:]


def _anchor_lists(documents: DataFrame, buckets: int) -> DataFrame:
    """Anchors in lists by bucket of their hash: bucket, early, late, zone, doc_id, at.

    Zones that a task has seen in an earlier document are repeated, whatever others
    hold. They need no comparison, so they go to any bucket, without hashes:
    a passage in a third of all documents reaches its own bucket about once per task.
    """

    names = ["bucket", "early", "late", "zone", "doc_id", "at"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = _SharedZones()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for start, data, offsets in text_chunks(batch.column(1), TEXT_PER_PIECE):
                row, at, gram, zone, early, late = anchors(data, offsets)
                repeated = shared.repeated(zone, ids[start + row])
                if repeated.any():
                    anywhere = int(mix(ids[start : start + 1].astype(np.uint64))[0] % np.uint64(buckets))
                    yield pa.record_batch([pa.array([anywhere], pa.int32()), *(pa.array([[]], pa.list_(t)) for t in (pa.int32(), pa.int32(), pa.int64())),
                                           pa.array([ids[start + row[repeated]]], pa.list_(pa.int64())), pa.array([at[repeated]], pa.list_(pa.int32()))],
                                          names=names)
                    row, at, gram, zone, early, late = (x[~repeated] for x in (row, at, gram, zone, early, late))
                bucket = ((gram >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                bucket = bucket[order]
                new = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))) if len(bucket) else np.zeros(0, dtype=np.int64)
                cuts = pa.array(np.append(new, len(bucket)).astype(np.int32))
                lists = [*(x.astype(np.uint32).view(np.int32) for x in (early, late)), zone.view(np.int64), ids[start + row], at.astype(np.int32)]
                yield pa.record_batch([pa.array(bucket[new]), *(pa.ListArray.from_arrays(cuts, pa.array(x[order])) for x in lists)],
                                      names=names)

    return documents.mapInArrow(run, "bucket int, early array<int>, late array<int>, zone array<long>, doc_id array<long>, at array<int>")


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Index of the run of equal keys that each place of sorted ``keys`` belongs to."""
    new = np.zeros(len(keys[0]), dtype=bool)
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.cumsum(new)


def _flat(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [np.concatenate([c.flatten().to_numpy() for c in table[n].chunks] or [np.zeros(0, dtype=np.int64)]) for n in names]


def _settle(table: pa.Table) -> pa.Table:
    """Of one bucket's anchors: zones that an earlier document has too, and zones still to be compared.

    Rows: doc_id, at (places with the same zone, or with zones known to be repeated),
    family (the anchor's core of early or of late strings, if those are to be compared
    with others around the same core).
    """
    known = pc.equal(pc.list_value_length(table["zone"]), 0)
    doc, at = _flat(table.filter(known), "doc_id", "at")
    new = np.flatnonzero(np.diff(doc, prepend=doc[:1] - 1))
    repeated = pa.table({"doc_id": pa.array(doc[new], pa.int64()), "family": pa.nulls(len(new), pa.int64()),
                         "at": pa.ListArray.from_arrays(pa.array(np.append(new, len(doc)).astype(np.int32)), pa.array(at, pa.int32()))})
    rest = table.filter(pc.invert(known))
    return pa.concat_tables([x.select(["doc_id", "at", "family"]) for x in ([repeated, _settle_bucket(rest)] if len(rest) else [repeated])])


def _settle_bucket(table: pa.Table) -> pa.Table:
    bucket = table["bucket"][0].as_py()
    early, late, zone, doc, at = _flat(table, "early", "late", "zone", "doc_id", "at")
    order = np.lexsort((at, doc, early, zone))
    zone, doc, at = zone[order], doc[order], at[order]
    same = _runs(zone, early[order])
    first = np.flatnonzero(np.diff(same, prepend=-1))
    earliest = doc[first]
    repeated = doc > earliest[same]
    found = [(repeated, None)]
    for late_side, core in enumerate((early, late)):
        core = core[order[first]]
        # Zones around one core are compared if they are of several documents.
        asked = ~repeated & _of_several(core, earliest)[same]
        found.append((asked, (np.int64(2 * bucket + late_side) << 32) | core.view(np.uint32).astype(np.int64)))
    tables = []
    for keep, family in found:
        kept_doc, kept_at, kept_zone = doc[keep], at[keep], same[keep]
        new = np.flatnonzero(np.diff(kept_zone, prepend=-1) | np.diff(kept_doc, prepend=kept_doc[:1]))
        tables.append(pa.table({"doc_id": pa.array(kept_doc[new]), "at": pa.ListArray.from_arrays(pa.array(np.append(new, len(kept_doc)).astype(np.int32)), pa.array(kept_at)),
                                "family": pa.nulls(len(new), pa.int64()) if family is None else pa.array(family[kept_zone[new]])}))
    return pa.concat_tables(tables)


def _of_several(core: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether some place with the same ``core`` has another ``doc``."""
    order = np.argsort(core, kind="stable")
    kind = _runs(core[order])
    new = np.flatnonzero(np.diff(kind, prepend=-1))
    several = np.zeros(len(core), dtype=bool)
    several[order] = (np.minimum.reduceat(doc[order], new) < np.maximum.reduceat(doc[order], new))[kind]
    return several


def equal_suffixes(kind: np.ndarray, starts: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``data`` that equal others of their ``kind`` in the first ``length`` bytes.

    Returns their indexes in ``starts`` and the class of equals of each, equals side
    by side. A multikey quicksort orders the first ``SHALLOW`` bytes, eight to a key;
    suffixes without an equal drop out, and blind tries take the groups that remain.
    ``length`` must be 8 or more.
    """
    word = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        word = (word[:-width] << np.uint64(8 * width)) | word[width:]
    index = np.arange(len(starts))
    depths = [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]
    for depth in depths[: SHALLOW // 8]:
        index, kind = _split(index, kind, word[starts[index] + depth])
    return _blind_tries(index, kind, starts, word, depths[SHALLOW // 8 :], length)


def _split(index: np.ndarray, kind: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every ``kind`` divided and sorted by ``key``, without the members that are left alone."""
    order = np.lexsort((key, kind))
    index, kind = index[order], _runs(kind[order], key[order])
    more = np.bincount(kind)[kind] > 1
    return index[more], kind[more]


def _blind_tries(index: np.ndarray, kind: np.ndarray, starts: np.ndarray, word: np.ndarray, depths: list[int], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of equal suffixes within each ``kind``, from one blind trie for each.

    A blind trie keeps only where its strings branch and by which byte. All tries
    grow together, a level at a time: the first suffix of a group is its path, and
    every other one either is equal to it or leaves it at the first byte that
    differs. Those that leave at the same place by the same byte are the next groups.
    """
    found, classes, used = [index[:0]], [index[:0]], 0
    while len(index):
        kind = _runs(kind)
        path = starts[index[np.flatnonzero(np.diff(kind, prepend=-1))]][kind]
        own = starts[index]
        branch = np.full(len(index), length)
        for depth in reversed(depths):
            differs = word[own + depth] ^ word[path + depth]
            some = np.flatnonzero(differs)
            equal_bytes = sum((differs[some] < np.uint64(1 << bits)).astype(np.int64) for bits in range(8, 64, 8))
            branch[some] = depth + equal_bytes
        leaf = branch == length
        shared = leaf & (np.bincount(kind[leaf])[kind] > 1)
        found.append(index[shared])
        classes.append(kind[shared] + used)
        used += kind[-1] + 1
        byte = (word[own + np.minimum(branch, length - 1)] >> np.uint64(56)).astype(np.int64)
        index, kind = _split(index[~leaf], kind[~leaf], (branch * 256 + byte)[~leaf])
    return np.concatenate(found), np.concatenate(classes)


def _compare(table: pa.Table) -> pa.Table:
    """Of one bucket's zones: the spans (from, until) that earlier documents have too, per zone's document."""
    table = table.combine_chunks()
    family, doc, before = (table[n].to_numpy() for n in ("family", "doc_id", "before"))
    zones = table["zone"].chunk(0).cast(pa.large_binary())
    offsets = np.frombuffer(zones.buffers()[1], dtype=np.int64)[zones.offset : zones.offset + len(zones) + 1]
    data = np.frombuffer(zones.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    # Only suffixes that start equally far before the anchor can be equal here.
    counts = np.maximum(np.minimum(before + 1, np.diff(offsets) - SPAN + 1), 0)
    owner = np.repeat(np.arange(len(doc)), counts)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    names = np.unique(family, return_inverse=True)[1]
    index, kind = equal_suffixes(names[owner] * STARTS + (before[owner] - step), offsets[owner] + step, data, SPAN)
    schema = pa.schema([("doc_id", pa.int64()), ("at", pa.list_(pa.int32())), ("from", pa.int32()), ("until", pa.int32())])
    if not len(index):
        return schema.empty_table()
    kind = _runs(kind)
    earliest = np.minimum.reduceat(doc[owner[index]], np.flatnonzero(np.concatenate(([True], kind[1:] != kind[:-1]))))
    index = np.sort(index[doc[owner[index]] > earliest[kind]])
    if not len(index):
        return schema.empty_table()
    new = np.concatenate(([True], (index[1:] != index[:-1] + 1) | (owner[index][1:] != owner[index][:-1])))
    last = np.append(new[1:], True)
    zone = owner[index[new]]
    return pa.table([pa.array(doc[zone]), table["at"].take(pa.array(zone)), pa.array((step[index[new]] - before[zone]).astype(np.int32)),
                     pa.array((step[index[last]] - before[zone] + SPAN).astype(np.int32))], schema=schema)


def _compare_frequent(zones: DataFrame) -> DataFrame:
    """What ``_compare`` finds, for cores that have too many zones for one task.

    Every string of ``SPAN`` bytes is hashed, and its smallest doc_id is found where
    the strings lie before any of them meet.
    """
    starts = F.sequence(F.lit(0), F.least(F.col("before"), F.length("zone") - SPAN))
    strings = (zones.where(F.length("zone") >= SPAN).withColumn("start", F.explode(starts))
               .select("doc_id", "at", (F.col("start") - F.col("before")).alias("from"), "family",
                       F.xxhash64(F.expr(f"substring(zone, start + 1, {SPAN})")).alias("string")))
    keys = ["family", "from", "string"]
    firsts = strings.groupBy(*keys).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return (spread_join(strings, firsts, keys).where("doc_id > first")
            .select("doc_id", "at", "from", (F.col("from") + SPAN).alias("until")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, whole, spans = [], [], []
        for text, found in zip(batch.column(1), batch.column(2)):
            data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
            gone = np.zeros(len(data), dtype=bool)
            if found.is_valid:
                edges = np.zeros(len(data) + 1, dtype=np.int64)
                for field, sign in (("from", 1), ("until", -1)):
                    np.add.at(edges, np.clip(found.values.field(field).to_numpy(), 0, len(data)), sign)
                gone = np.cumsum(edges[:-1]) > 0
            texts.append(data[~gone].tobytes())
            whole.append(len(data))
            spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
        kept = pa.array(texts, pa.binary())
        yield pa.record_batch([batch.column(0), pa.array(whole, pa.int64()), pa.array([n - len(t) for n, t in zip(whole, texts)], pa.int64()),
                               pa.array(spans, pa.int64()), kept], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(documents: DataFrame, zones_per_task: int = ZONES_PER_BUCKET) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) without the passages that a smaller doc_id has too.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and kept, the
    remaining bytes; a cut may fall within a character. A NULL text is empty. Texts
    shorter than ``SPAN`` bytes stay whole. Rows of one doc_id never remove from
    each other, and they must have equal texts: the id stands for the text. Rows
    without a doc_id stay whole. A core with more than ``zones_per_task`` different
    zones is compared by many tasks.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    known = documents.where("doc_id IS NOT NULL AND text IS NOT NULL")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    run = new_run_dir(spark, "suffix_dedup")
    settled = f"{run}/zones"
    with freed_shuffles(spark):
        (_anchor_lists(known, size // TEXT_PER_BUCKET + 1).groupBy("bucket")
         .applyInArrow(_settle, "doc_id long, at array<int>, family long").write.parquet(settled))
    zones = spark.read.parquet(settled)
    asked = zones.where("family IS NOT NULL")

    def with_text(asked: DataFrame) -> DataFrame:
        wanted = asked.groupBy("doc_id").agg(F.collect_list(F.struct("at", "family")).alias("zones"))
        late = lambda z: F.shiftright(z["family"], 32) % 2 == 1
        farthest = lambda z: F.when(late(z), HALF - 1).otherwise(STARTS - 1)
        before = lambda z: F.least(z["at"][0], farthest(z))
        return split_by_list(known, asked, "doc_id")[0].join(wanted, "doc_id").withColumn("data", F.encode("text", "UTF-8")).select(
            "doc_id", F.explode(F.transform("zones", lambda z: F.named_struct(
                F.lit("at"), z["at"], F.lit("family"), z["family"], F.lit("before"), before(z),
                F.lit("zone"), F.substring(F.col("data"), F.greatest(z["at"][0] - farthest(z) + 1, F.lit(1)), before(z) + F.when(late(z), SPAN).otherwise(SPAN - HALF))))).alias("z")).select("doc_id", "z.*")

    frequent = checkpoint_table(asked.groupBy("family").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > zones_per_task).select("family"))
    some_frequent = not frequent.isEmpty()
    rest = asked.join(frequent, "family", "left_anti") if some_frequent else asked
    buckets = rest.count() // zones_per_task + 1
    compared = (with_text(rest).withColumn("bucket", F.pmod(F.xxhash64("family"), F.lit(buckets))).groupBy("bucket")
                .applyInArrow(_compare, "doc_id long, at array<int>, from int, until int"))
    if some_frequent:
        compared = compared.unionByName(_compare_frequent(with_text(asked.join(frequent, "family", "left_semi"))))

    whole = zones.where("family IS NULL").select("doc_id", "at", F.lit(1 - STARTS).alias("from"), F.lit(SPAN).alias("until"))
    spans = whole.unionByName(compared).groupBy("doc_id").agg(F.flatten(F.collect_list(F.transform("at", lambda a: F.named_struct(
        F.lit("from"), a + F.col("from"), F.lit("until"), a + F.col("until"))))).alias("spans"))
    with freed_shuffles(spark):
        spans.write.parquet(f"{run}/spans")
    spans = spark.read.parquet(f"{run}/spans")
    some, none = split_by_list(documents, spans, "doc_id")
    cut = some.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    nothing = F.lit(0).cast("long")
    return cut.unionByName(none.select("doc_id", F.coalesce(F.octet_length("text").cast("long"), nothing).alias("n_bytes"), nothing.alias("n_removed"),
                                       nothing.alias("n_spans"), F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("kept")))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to earlier ones, and a digest of what remains."""
    found = without_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
