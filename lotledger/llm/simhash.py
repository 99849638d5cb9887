"""Near-duplicate documents by SimHash, candidates found by pigeonring chains.

A document's fingerprint has 64 bits; each is the majority of that bit over the
hashes of all its word shingles. Documents whose fingerprints differ in few bits
are linked, and links are followed to groups.

To find the pairs, a fingerprint is cut into one segment more than bits may differ,
and the segments form a ring. By the pigeonring principle (Qin and Xiao, "Pigeonring:
A Principle for Faster Thresholded Similarity Search"), two fingerprints that are
close enough have a segment from which a chain starts: along the ring, its first
segment is equal, the first two differ in at most one bit, the first three in at
most two, and so on. The beginnings of chains are join keys: one side of the join
has its segments as they are, the other has them with every difference that a chain
allows. Pairs that meet but whose chain breaks further on are dropped before all
bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add, and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.corpus import join_listed, map_texts, read_table
from lotledger.operators.graph import connected_components, spread_join
from lotledger.session import checkpoint_table

#: Words of a shingle, and the bits in which linked fingerprints may differ.
SHINGLE_WORDS = 4
MAX_BITS = 4
#: Segments at the start of a chain that make a join key.
KEY_SEGMENTS = 2
#: From so many fingerprints on, keys of two segments bring too many pairs together by chance.
MANY_FINGERPRINTS = 1 << 30
HASH_SEED = 42
#: Shingle hashes whose bits are counted at once.
COUNTED_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as an unsigned number; 0 if it has no words.

    A-Z are lower-cased, and words are what ASCII white space separates. Repeated
    shingles count each time. A text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 0x20)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(joined)][shingle_words - 1 :] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)), dtype=np.uint64, count=len(ends))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        some = hashes[at : at + COUNTED_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the fingerprint of every row of ``documents`` (doc_id, text) as a signed long.

    NULL and empty texts have the fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, bits long")


def segment_masks(segments: int) -> list[int]:
    """Signed 64-bit masks of ``segments`` neighbouring runs of bits of nearly equal length."""
    cuts = [64 * i // segments for i in range(segments + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def chain_differences(masks: list[int], start: int, length: int) -> list[int]:
    """Every difference that the first ``length`` segments of a chain from ``start`` may show, as signed 64-bit numbers."""
    found = [(0, 0)]
    for n in range(length):
        mask = masks[(start + n) % len(masks)]
        bits = [1 << i for i in range(64) if mask >> i & 1]
        found = [(seen | sum(flipped), count + more) for seen, count in found
                 for more in range(n - count + 1) for flipped in combinations(bits, more)]
    return [_signed(seen) for seen, _ in found]


def first_chain(difference: Column, masks: list[int]) -> Column:
    """The first segment from which a whole chain starts, NULL if there is none."""
    m = len(masks)
    bits = [F.bit_count(difference.bitwiseAND(F.lit(mask))) for mask in masks]

    def kept(start: int) -> Column:
        ring = [bits[(start + i) % m] for i in range(m)]
        return reduce(and_, (reduce(add, ring[: n + 1]) <= n for n in range(m)))

    return F.coalesce(*(F.when(kept(i), i) for i in range(m)))


def linked_fingerprints(distinct_bits: DataFrame, max_bits: int = MAX_BITS, key_segments: int = KEY_SEGMENTS) -> DataFrame:
    """Each pair (a, b), a < b, of the fingerprints ``bits`` that differ in ``max_bits`` bits or fewer, once.

    With more ``key_segments`` fewer pairs meet by chance, but each fingerprint has
    many more keys: 70 with two segments, 1,370 with three, at four bits.
    """
    masks = segment_masks(max_bits + 1)
    key_segments = min(key_segments, len(masks))
    starts = range(len(masks))
    covered = [_signed(sum(masks[(i + n) % len(masks)] % (1 << 64) for n in range(key_segments))) for i in starts]

    def keys(start: int, differences: list[int]) -> Column:
        key = F.col("bits").bitwiseAND(F.lit(covered[start]))
        return F.transform(F.array(*map(F.lit, differences)), lambda d: F.struct(F.lit(start).alias("start"), key.bitwiseXOR(d).alias("key")))

    own = F.concat(*(keys(i, [0]) for i in starts))
    near = F.concat(*(keys(i, chain_differences(masks, i, key_segments)) for i in starts))
    a = distinct_bits.select("bits", F.explode(own).alias("k")).select(F.col("bits").alias("a"), "k.start", "k.key")
    b = distinct_bits.select("bits", F.explode(near).alias("k")).select(F.col("bits").alias("b"), "k.start", "k.key")
    # A pair may meet at several segments; it counts where its first chain starts. A whole chain
    # ends with all bits compared.
    met = (F.col("a") < F.col("b")) & (first_chain(F.col("a").bitwiseXOR(F.col("b")), masks) == F.col("start"))
    return a.join(b, ["start", "key"]).where(met).select("a", "b")


def near_duplicate_groups(documents: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits, component_id) for every row of ``documents``; a group's id is its smallest doc_id.

    Documents are in a group if links of at most ``max_bits`` differing bits lead
    from one to the other. Equal fingerprints are compared with others once,
    however many documents share them. Documents without words have equal
    fingerprints and so form one group. NULL ids come back with the id of the
    group, which is NULL only if all its ids are.
    """
    marked = checkpoint_table(fingerprints(documents, shingle_words))
    smallest = checkpoint_table(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    key_segments = KEY_SEGMENTS + (smallest.count() >= MANY_FINGERPRINTS)
    roots = connected_components(linked_fingerprints(smallest.select("bits"), max_bits, key_segments))
    rooted = (smallest.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
              .select("bits", "first_id", F.coalesce("root", "bits").alias("root")))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return spread_join(marked, rooted.join(ids, "root").select("bits", "component_id"), ["bits"])


def first_of_each_group(documents: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` without near-duplicates: of every group the row with the smallest doc_id stays.

    Of rows that repeat that doc_id, one stays. Rows without a doc_id all stay.
    """
    groups = checkpoint_table(near_duplicate_groups(documents, max_bits, shingle_words).where("doc_id IS NOT NULL"))
    later = groups.where("doc_id != component_id").select("doc_id")
    repeated = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("doc_id")
    rest = join_listed(documents, later.union(repeated).distinct(), "doc_id", "left_anti")
    firsts = join_listed(documents, repeated.join(later, "doc_id", "left_anti"), "doc_id", "left_semi")
    return rest.unionByName(firsts.dropDuplicates(["doc_id"])).select(*documents.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
