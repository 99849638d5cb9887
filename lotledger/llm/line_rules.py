"""Quality rules that judge lines first and documents second.

Every line must pass rules on punctuation, navigation and boilerplate. Lines that
fail are removed, and a document that loses too much of its text with them is
rejected. Before that, base rules reject documents that are very short or that
repeat themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.corpus import read_table
from lotledger.llm.textspans import LOWER, SPACED_WORD, gram_hashes, mix, span_hashes, text_chunks, word_bounds, word_rows

#: Phrases of lines that say something about the page, not about its subject.
BOILERPLATE = (
    "all rights reserved", "this work is licensed under", "licensed under the", "terms of service", "terms of use",
    "privacy policy", "cookie policy", "uses cookies", "enable javascript", "click here", "sign up for our newsletter",
)


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; shares are of the words of a line or of a document."""

    min_words: int = 10
    max_repeated: float = 0.2
    repeat_window: int = 5
    #: Signs as a share of a line's words, above which it is decoration or a table.
    max_signs: float = 0.25
    #: Words of a line up to which, without a sentence end, it is navigation.
    nav_words: int = 4
    #: Words of a line from which it must hold a sentence end.
    unpunctuated_words: int = 60
    #: Share of a line's words that may equal the word before them.
    max_stutter: float = 0.5
    #: Share of its word characters, one short notice apart, that a document may lose with its lines.
    max_lost: float = 0.5
    #: Words of the longest boilerplate line that counts as such a notice.
    notice_words: int = 40
    boilerplate: tuple[str, ...] = BOILERPLATE


def _table(signs: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(signs, dtype=np.uint8))


_SYMBOL, _SENTENCE_END, _STARTS_CHARACTER = _table(b"#*$%&|<>"), _table(b".!?"), _table(bytes([*range(0x80), *range(0xC0, 0x100)]))


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them came earlier already."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    again, earlier = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    again[order] = same[1:] | same[:-1]
    earlier[order] = same[:-1]
    return again, earlier


def judge(data: np.ndarray, offsets: np.ndarray, rules: Rules = Rules()) -> tuple[dict[str, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Counts and verdicts of each row, and the lines to keep: their starts, ends and rows."""
    rows = len(offsets) - 1
    starts, ends, first = word_bounds(data, offsets, SPACED_WORD)
    own, n_words = word_rows(first), np.diff(first)
    inside = _sums(SPACED_WORD[data] & _STARTS_CHARACTER[data])
    symbols = _sums(_SYMBOL[data])
    out = {"n_words": n_words, "word_chars": np.diff(inside[offsets]), "n_symbols": np.diff(symbols[offsets])}

    # Words in windows that the row holds more than once.
    width = rules.repeat_window
    hashes = span_hashes(data, starts, ends)
    grams = gram_hashes(hashes, width)
    at = np.flatnonzero(own[width - 1 :] == own[: len(grams)])
    again = at[_repeats(grams[at] ^ mix(own[at].astype(np.uint64) + np.uint64(1)))[0]]
    edges = np.bincount(again, minlength=len(own) + 1) - np.bincount(again + width, minlength=len(own) + 1)[: len(own) + 1]
    out["n_repeat_words"] = np.diff(_sums(np.cumsum(edges[:-1]) > 0)[first])

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_rows = np.searchsorted(offsets, line_starts, side="right") - 1
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), offsets[line_rows + 1])
    line_ends = line_ends - (data[line_ends - 1] == 0x0A)
    word_from, word_to = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    full = word_to > word_from
    line_starts, line_ends, line_rows, word_from, word_to = (x[full] for x in (line_starts, line_ends, line_rows, word_from, word_to))
    words = word_to - word_from
    earlier = _repeats(span_hashes(data, line_starts, line_ends) ^ mix(line_rows.astype(np.uint64) + np.uint64(1)))[1]
    out["n_dup_lines"] = np.bincount(line_rows[earlier], minlength=rows)

    stops = _sums(_SENTENCE_END[data])
    ended = stops[line_ends] > stops[line_starts]
    decorated = symbols[line_ends] - symbols[line_starts] > rules.max_signs * words
    navigation = ~ended & (words <= rules.nav_words)
    rambling = ~ended & (words >= rules.unpunctuated_words)
    stutters = _sums(np.append(hashes[1:] == hashes[:-1], False)) if len(hashes) else np.zeros(1, dtype=np.int64)
    stuttering = stutters[np.maximum(word_to - 1, 0)] - stutters[word_from] > rules.max_stutter * words
    failed = decorated | navigation | rambling | stuttering
    boilerplate = np.zeros(len(failed), dtype=bool)
    text = LOWER[data].tobytes()
    for phrase in rules.boilerplate:
        sought, found = phrase.encode(), text.find(phrase.encode())
        while found >= 0:
            line = np.searchsorted(line_starts, found, side="right") - 1
            if line >= 0 and found + len(sought) <= line_ends[line]:
                boilerplate[line] = True
            found = text.find(sought, found + len(sought))

    size = inside[line_ends] - inside[line_starts]
    failed |= boilerplate
    # A short text may end with one licence line; more boilerplate than that is lost text.
    notice = np.zeros(rows, dtype=np.int64)
    short = boilerplate & (words <= rules.notice_words)
    np.maximum.at(notice, line_rows[short], size[short])
    lost = np.bincount(line_rows, weights=size * failed, minlength=rows) - notice
    subject = np.bincount(line_rows, weights=size, minlength=rows) - notice
    out["base_failed"] = (n_words < rules.min_words) | (out["n_repeat_words"] > rules.max_repeated * n_words)
    out["lost"] = np.where(subject > 0, lost / np.maximum(subject, 1), 1.0)
    out["kept"] = ~out["base_failed"] & (out["lost"] <= rules.max_lost)
    return out, (line_starts[~failed], line_ends[~failed], line_rows[~failed])


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def clean_lines(documents: DataFrame, rules: Rules = Rules(), texts: bool = True) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) with its counts, verdict and cleaned text.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols, n_dup_lines
    (lines equal to an earlier one), n_repeat_words (words in windows that occur
    more than once), base_failed, lost (of the word characters outside one short
    notice, the share in removed lines; 1 if there are none), kept and, with ``texts``, clean_text: the lines that passed. NULL and
    empty texts have no words and fail the base rules. Repeated rows are judged alike.
    """
    schema = ("doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", base_failed boolean, lost double, kept boolean" + ", clean_text string" * texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_chunks(batch.column(1)):
                out, lines = judge(data, offsets, rules)
                columns = {"doc_id": batch.column(0).slice(start, len(offsets) - 1)}
                columns |= {c: pa.array(out[c].astype(np.int64)) for c in _COUNTS} | {c: pa.array(out[c]) for c in ("base_failed", "lost", "kept")}
                if texts:
                    cut = np.searchsorted(lines[2], np.arange(len(offsets)))
                    text = data.tobytes()
                    spans = [text[a:b] for a, b in zip(lines[0].tolist(), lines[1].tolist())]
                    columns["clean_text"] = pa.array([b"\n".join(spans[a:b]).decode() for a, b in zip(cut[:-1].tolist(), cut[1:].tolist())], pa.string())
                yield pa.record_batch(columns)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return clean_lines(read_table(spark, folder, "documents"), texts=False).select("doc_id", *_COUNTS, "base_failed", "kept")
