"""A text quality classifier on hashed word n-grams.

The words are runs of letters, of digits and of other signs, so that shouted,
decorated or tabular text shows in its signs even where its words are new. Single
words and pairs of neighbours are hashed into the slots of a logistic regression
(see ``hashed_logistic``), which learns from labelled documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.corpus import read_table
from lotledger.llm.hashed_logistic import Settings, fit, score
from lotledger.llm.textspans import SPACED_WORD, gram_hashes, span_hashes, word_bounds, word_rows

#: A document counts as good from this score on.
THRESHOLD = 0.7



def _kinds() -> np.ndarray:
    """Kinds of bytes: 0 white space, 1 other signs, 2 digits, 3 letters."""
    kinds = SPACED_WORD.astype(np.uint8)
    kinds[0x30:0x3A] = 2
    kinds[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 3
    return kinds


_KINDS = _kinds()
_CAPITAL = np.isin(np.arange(256), np.arange(0x41, 0x5B))
#: Features of their own, whatever the word.
_SHOUTED, _REPEATED = np.uint64(0x53686F7574000001), np.uint64(0x5265706561740001)


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and of neighbouring pairs, with the row of each.

    All words of three capitals or more are one feature, and so are all pairs of
    equal words: both mark text in which every word may be new.
    """
    starts, ends, first = word_bounds(data, offsets, _KINDS)
    words, rows = span_hashes(data, starts, ends), word_rows(first)
    capitals = np.concatenate(([0], np.cumsum(_CAPITAL[data])))
    words[(capitals[ends] - capitals[starts] == ends - starts) & (ends - starts >= 3)] = _SHOUTED
    pairs = gram_hashes(words, 2)
    pairs[words[1:] == words[:-1]] = _REPEATED
    within = rows[1:] == rows[:-1]
    return np.concatenate([words, pairs[within]]), np.concatenate([rows, rows[1:][within]])


def quality_scores(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None, settings: Settings = Settings()) -> DataFrame:
    """(doc_id, score) for every row of ``documents`` (doc_id, text): how likely its quality is good.

    ``labels`` has (doc_id, quality), 1 for good and 0 for bad; only rows that
    satisfy ``learn_from`` are learned from. Texts without words get the score of
    the intercept alone, NULL labels and labels without a document are passed
    over, and repeated rows each get the same score. Without any labels every
    score is 0.5.
    """
    learn_from = F.lit(True) if learn_from is None else learn_from
    known = labels.where(learn_from).select("doc_id", F.col("quality").alias("label"))
    return score(documents, word_features, fit(documents, known, word_features, settings))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fourth of all ids is held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
