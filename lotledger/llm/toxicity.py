"""Toxic documents, found behind disguised spelling by a noisy-channel decoder.

Writers hide words by swapping letters for look-alike signs (1d10t), by spacing
letters out (i d i o t) and by repeating them (idiooot). A suspicious word is read
as a noisy signal: every sign opens a few letters it may stand for, which makes a
lattice, and the Viterbi algorithm picks the path that a character language model
of the whole corpus finds likeliest. Letters that were spaced out are then split into
the likeliest known words. The restored words join the text's own, and a
logistic regression on hashed words and word beginnings (see ``hashed_logistic``)
scores them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.corpus import map_texts, read_table
from lotledger.llm.hashed_logistic import Features, Settings, fit, score, scored_below
from lotledger.llm.textspans import ALNUM_WORD, LOWER, mix, span_hashes, text_chunks, word_bounds, word_rows
from lotledger.session import checkpoint_table

#: A document counts as toxic from this score on.
THRESHOLD = 0.7
#: Letters that a sign may stand for in disguised words.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i"}
#: Natural log of the odds that a sign stands for a letter rather than for itself.
SWAP_COST = -1.0
#: The same for a sign that is punctuation although letters follow, or that seldom ends a word.
PUNCTUATION_COST = -6.0
#: Log probability that each letter adds to an unknown word.
UNSEEN_COST = -3.4
#: A known word makes up at least one in so many words.
RAREST = 1 << 22
#: Bytes of the word beginnings that are features of their own.
BEGINNINGS = (4, 5, 6)

#: Symbols of the language model: a-z, any digit or sign, any byte beyond ASCII, a gap.
_SYMBOLS = 29
_SIGN, _FOREIGN, _GAP = 26, 27, 28
#: Letters after which the decoder settles on the best path so far.
_LAG = 256
#: Bytes of the longest text whose reading is remembered.
_REMEMBERED = 96
#: Letters of the longest word looked for in letters that stand apart.
_LONGEST_WORD = 64


def _symbol_table() -> np.ndarray:
    table = np.full(256, _GAP, dtype=np.int32)
    table[0x61:0x7B] = table[0x41:0x5B] = np.arange(26)
    table[0x30:0x3A] = _SIGN
    table[0x80:] = _FOREIGN
    return table


_SYMBOL = _symbol_table()
_LETTER = _SYMBOL < _SIGN
_DISGUISE = np.isin(np.arange(256), [ord(c) for c in LOOKALIKES])
_WORD = ALNUM_WORD | _DISGUISE


class Language(NamedTuple):
    """What restores words: ``characters`` and the hashes of known ``words``, sorted, with the log probability of each."""

    characters: np.ndarray
    words: np.ndarray
    chances: np.ndarray


def character_model(documents: DataFrame) -> np.ndarray:
    """Log probability of each character after the two before it, counted over all ``documents`` (text).

    An array of 29 ** 3 values, whatever the size of the corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS**3, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                if len(data) > 2:
                    s = _SYMBOL[data]
                    total += np.bincount((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["gram", "times"])

    found = map_texts(documents.select("text"), run, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times")).toArrow()
    counts = np.full(_SYMBOLS**3, 0.1)
    counts[found["gram"].to_numpy()] += found["times"].to_numpy()
    counts = counts.reshape(-1, _SYMBOLS)
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32).reshape(-1)


def word_model(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the words in all ``documents`` (text), and their log probabilities.

    All words are counted; those rarer than one in ``RAREST`` are no words to look for
    in spaced-out letters, which also bounds the table that every task holds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                data = LOWER[data]
                words, times = np.unique(span_hashes(data, *word_bounds(data, offsets, ALNUM_WORD)[:2]), return_counts=True)
                yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(times)], names=["word", "times"])

    counted = checkpoint_table(map_texts(documents.select("text"), run, "word long, times long").groupBy("word").agg(F.sum("times").alias("times")))
    total = counted.agg(F.sum("times")).first()[0] or 1
    found = counted.where(F.col("times") * RAREST >= total).toArrow()
    words, times = found["word"].to_numpy().view(np.uint64), found["times"].to_numpy()
    order = np.argsort(words)
    return words[order], np.log(times[order] / total).astype(np.float32)


def _slots(word: str) -> Iterator[list[tuple[str, float]]]:
    """What each sign of ``word`` may stand for, with its cost; a space is punctuation."""
    ending = len(word.rstrip("!"))
    at = 0
    while at < len(word):
        sign = word[at]
        until = at + 1
        while until < len(word) and word[until] == sign:
            until += 1
        itself = (sign, 0.0) if ALNUM_WORD[ord(sign)] else (" ", 0.0 if at >= ending else PUNCTUATION_COST)
        options = [itself] + [(x, SWAP_COST) for x in LOOKALIKES.get(sign, "")]
        if until - at >= 3:
            yield [(x * n, cost) for x, cost in options for n in (1, 2)]
        else:
            for _ in range(at, until):
                yield options
        at = until


def restore(word: str, characters: np.ndarray) -> str:
    """The likeliest plain spelling of a lower-case ``word`` of letters and signs; punctuation becomes a space.

    A letter repeated three times or more may stand for one or two of it.
    """
    done = []
    # The best path to each pair of last two symbols: (log probability, text).
    paths = {(_GAP, _GAP): (0.0, "")}
    for n, options in enumerate(chain(_slots(word), [[(" ", 0.0)]]), 1):
        reached: dict[tuple[int, int], tuple[float, str]] = {}
        for (one, two), (total, text) in paths.items():
            for letters, cost in options:
                a, b, value = one, two, total + cost
                for x in letters:
                    c = int(_SYMBOL[ord(x)])
                    value += float(characters[(a * _SYMBOLS + b) * _SYMBOLS + c])
                    a, b = b, c
                if value > reached.get((a, b), (-1e300, ""))[0]:
                    reached[a, b] = value, text + letters
        paths = reached
        if n % _LAG == 0:
            last, (_, text) = max(paths.items(), key=lambda path: path[1])
            done.append(text)
            paths = {last: (0.0, "")}
    return " ".join("".join([*done, max(paths.values())[1]]).split())


def split_words(letters: bytes, words: np.ndarray, chances: np.ndarray) -> list[bytes]:
    """The likeliest words that ``letters``, written without word breaks, are made of."""
    data = np.frombuffer(letters, dtype=np.uint8)
    sizes = np.arange(1, _LONGEST_WORD + 1)
    best, cut = np.zeros(len(data) + 1), np.zeros(len(data) + 1, dtype=np.int64)
    for block in range(0, len(data), _LAG):
        ends = np.arange(block + 1, min(block + _LAG, len(data)) + 1)
        starts = ends[:, None] - sizes
        base = max(block - _LONGEST_WORD, 0)
        hashes = span_hashes(data[base : ends[-1]], np.maximum(starts - base, 0).ravel(), np.repeat(ends - base, len(sizes))).reshape(starts.shape)
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        costs = np.where(words[at] == hashes, chances[at], UNSEEN_COST * (sizes + 5)) if len(words) else np.tile(UNSEEN_COST * (sizes + 5), (len(ends), 1))
        costs[starts < 0] = -np.inf
        for end, first, cost in zip(ends.tolist(), starts, costs):
            total = best[np.maximum(first, 0)] + cost
            k = int(np.argmax(total))
            best[end], cut[end] = total[k], first[k]
    found, end = [], len(data)
    while end:
        found.append(letters[cut[end] : end])
        end = int(cut[end])
    return found[::-1]


def odd_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Indexes of words that may be disguised: those with look-alike signs or stretched letters."""
    signs = np.concatenate(([0], np.cumsum(_DISGUISE[data])))
    stretched = np.zeros(len(data) + 1, dtype=np.int64)
    if len(data) > 2:
        np.cumsum((data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & _LETTER[data[2:]], out=stretched[3:])
    odd = (signs[ends] > signs[starts]) | (stretched[ends] > stretched[np.minimum(starts + 2, ends)])
    return np.flatnonzero((ends - starts >= 3) & odd)


def spaced_runs(data: np.ndarray, starts: np.ndarray, plain: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of each run of three or more single letters, however far apart.

    ``plain`` is where a word ends without the signs after it.
    """
    alone = (np.maximum(plain, starts + 1) - starts == 1) & (_LETTER | _DISGUISE)[data[starts]]
    near = np.zeros(len(starts) + 1, dtype=bool)  # whether a single letter follows the one before it
    near[1:-1] = alone[1:] & alone[:-1] & (rows[1:] == rows[:-1])
    heads = np.flatnonzero(alone & ~near[:-1] & near[1:])
    tails = np.flatnonzero(alone & near[:-1] & ~near[1:])
    spaced = tails - heads >= 2
    return heads[spaced], tails[spaced]


def _plain_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = [span_hashes(data, starts, ends)]
    hashes += [mix(span_hashes(data, starts, np.minimum(ends, starts + n)) + np.uint64(n)) for n in BEGINNINGS]
    return np.concatenate(hashes), np.tile(rows, len(hashes))


def restored_features(model: Language, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and word beginnings, as written and as restored, with the row of each."""
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets, _WORD)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    rows = word_rows(first)
    # As written, signs at the end of a word are punctuation; the decoder may take them for letters.
    plain = np.maximum.accumulate(np.where(ALNUM_WORD[data], np.arange(1, len(data) + 1), 0))[ends - 1]
    some = plain > starts
    hashes, own = _plain_features(data, starts[some], plain[some], rows[some])

    decode = _decoder(model.characters.tobytes())
    words, at = [], []
    odd = odd_words(data, starts, ends)
    for a, b, row in zip(starts[odd].tolist(), ends[odd].tolist(), rows[odd].tolist()):
        written = data[a:b].tobytes()
        restored = decode(written)
        if restored != written:
            found = restored.split()
            words += found
            at += [row] * len(found)
    heads, tails = spaced_runs(data, starts, plain, rows)
    for a, b, row in zip(starts[heads].tolist(), ends[tails].tolist(), rows[heads].tolist()):
        letters = data[a:b]
        for part in decode(letters[_WORD[letters]].tobytes()).split():
            found = split_words(part, model.words, model.chances)
            words += found
            at += [row] * len(found)
    if not words:
        return hashes, own
    ends = np.cumsum([len(w) for w in words])
    more, their = _plain_features(np.frombuffer(b"".join(words), dtype=np.uint8), ends - [len(w) for w in words], ends, np.array(at))
    return np.concatenate([hashes, more]), np.concatenate([own, their])


@lru_cache(maxsize=1)
def _decoder(characters: bytes):
    """``restore`` for bytes; it remembers the readings of short texts."""
    table = np.frombuffer(characters, dtype=np.float32)

    def decode(written: bytes) -> bytes:
        return restore(written.decode("latin-1"), table).encode("latin-1")

    remembered = lru_cache(maxsize=1 << 16)(decode)
    return lambda written: (remembered if len(written) <= _REMEMBERED else decode)(written)


def _fitted(documents: DataFrame, labels: DataFrame, learn_from: Column, settings: Settings) -> tuple[Features, np.ndarray]:
    features = partial(restored_features, Language(character_model(documents), *word_model(documents)))
    return features, fit(documents, labels.where(learn_from).select("doc_id", F.col("toxic").alias("label")), features, settings)


def toxicity_scores(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None, settings: Settings = Settings()) -> DataFrame:
    """(doc_id, score) for every row of ``documents`` (doc_id, text): how likely it is toxic.

    ``labels`` has (doc_id, toxic), 1 for toxic and 0 for not; only rows that
    satisfy ``learn_from`` are learned from. Texts without words get the score of
    the intercept alone, NULL labels and labels without a document are passed
    over, and repeated rows each get the same score. Without any labels every
    score is 0.5.
    """
    return score(documents, *_fitted(documents, labels, F.lit(True) if learn_from is None else learn_from, settings))


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, settings: Settings = Settings()) -> DataFrame:
    """``documents`` whose toxicity, learned from all ``labels``, is below ``threshold``."""
    return scored_below(documents, *_fitted(documents, labels, F.lit(True), settings), threshold)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of all ids is held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
