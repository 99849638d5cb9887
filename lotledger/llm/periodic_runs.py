"""Runs of words that repeat with a fixed period, found with suffix trees.

A run is a stretch of words that equals itself some words further on, at least one
whole period long beyond the first, and that no neighbour extends. Every run holds a
Lyndon word of its period that is the longest one from its place, by one of two
opposite orders of the words (Bannai et al., 2017). So there are at most two
candidates for each place. How far a candidate repeats to the right is the longest
common extension of two suffixes: the depth of their lowest common ancestor in the
suffix tree. The tree of the reversed text tells how far it repeats to the left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of the shortest run that is reported.
MIN_RUN = 12


def suffix_leaves(text: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``text`` in the order of its suffix tree's leaves, and a tour of the tree.

    The tour has one depth for each leaf: how deep the path from the leaf before
    turns. The least depth between two leaves is that of their lowest common
    ancestor. The last symbol must not occur before. Ukkonen's algorithm builds
    the tree in time that grows with the text.
    """
    n = len(text)
    begin, end, link, children = [0], [0], [0], [{}]
    node = edge = length = waiting = 0
    for i, symbol in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            ways = children[node]
            first = text[edge]
            below = ways.get(first)
            if below is None:
                ways[first] = len(begin)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                at = begin[below]
                size = end[below] - at
                if length >= size:
                    edge += size
                    length -= size
                    node = below
                    continue
                at += length
                other = text[at]
                if other == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                inner = len(begin)
                begin.append(begin[below])
                end.append(at)
                link.append(0)
                children.append({other: below, symbol: inner + 1})
                ways[first] = inner
                begin[below] = at
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
            begin.append(i)
            end.append(n)
            link.append(0)
            children.append(None)
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1

    suffixes, tour, stack = [], [], [(0, 0, 0)]
    while stack:
        node, depth, turn = stack.pop()
        ways = children[node]
        if ways is None:
            suffixes.append(begin[node] - depth)
            tour.append(turn)
            continue
        depth += end[node] - begin[node]
        for symbol in sorted(ways, reverse=True):
            stack.append((ways[symbol], depth, depth))
        stack[-1] = (ways[symbol], depth, turn)
    return np.array(suffixes), np.array(tour, dtype=np.int32)


class _Extensions:
    """Longest common extensions of suffixes, each in constant time."""

    def __init__(self, text: list[int]) -> None:
        suffixes, tour = suffix_leaves(text)
        self.rank = np.empty(len(text), dtype=np.int64)
        self.rank[suffixes] = np.arange(len(text))
        self.least = [tour]
        while 2 << (len(self.least) - 1) <= len(tour):
            half, last = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Symbols that the different suffixes ``a`` and ``b`` have in common at their start."""
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(a), dtype=np.int64)
        for k in np.unique(level).tolist():
            own = level == k
            found[own] = np.minimum(self.least[k][low[own] + 1], self.least[k][high[own] + 1 - (1 << k)])
        return found


def _next_smaller(values: list[int]) -> list[int]:
    """The next place with a smaller value, for each place; their number if there is none."""
    found, open_places = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            found[open_places.pop()] = i
        open_places.append(i)
    return found


def find_runs(text: list[int], min_run: int = MIN_RUN) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``text`` of ``min_run`` symbols or more, by start and period.

    The last symbol must be smaller than all others.
    """
    n = len(text)
    right = _Extensions(text)
    ranks = right.rank.tolist()
    start = np.tile(np.arange(n), 2)
    after = np.array(_next_smaller(ranks) + _next_smaller([-r for r in ranks]))
    start, after = start[after < n], after[after < n]
    period = after - start
    stop = after + right.common(start, after)
    left = _Extensions([*text[-2::-1], text[-1]])
    before = np.zeros(len(start), dtype=np.int64)
    some = start > 0
    before[some] = left.common(n - 1 - start[some], n - 1 - after[some])
    length = stop - start + before
    own = length >= np.maximum(2 * period, min_run)
    return np.unique(np.stack([start - before, length, period], axis=1)[own][:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def word_runs(words: list[bytes], min_run: int = MIN_RUN) -> np.ndarray:
    """Rows (start, length, period) of the runs in a text's ``words``.

    Each word of a run stands there at least twice. So the text is cut at words that
    occur once, and the trees are built of the stretches in between. Each stretch
    ends with a symbol of its own below all words.
    """
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    edges = np.flatnonzero(np.diff(np.bincount(codes)[codes] > 1, prepend=False, append=False)) if len(codes) else codes
    starts, stops = edges[::2], edges[1::2]
    wide = stops - starts >= min_run
    starts, stops = starts[wide], stops[wide]
    if not len(starts):
        return np.zeros((0, 3), dtype=np.int64)
    text, places = [], []
    for k, (start, stop) in enumerate(zip(starts.tolist(), stops.tolist())):
        text += codes[start:stop].tolist()
        text.append(-1 - k)
        places.append(np.arange(start, stop + 1))
    found = find_runs(text, min_run)
    found[:, 0] = np.concatenate(places)[found[:, 0]]
    return found


def collapse_runs(documents: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) with its runs of words, and with one period left of each.

    Returns doc_id, n_words, runs (start, length and period in words, by start) and
    collapsed: the words that remain, joined by single spaces. Words are separated
    by ASCII white space. A word goes if any run holds it after its first period.
    NULL and empty texts have no words and no runs. Repeated rows come back as
    often as they came. A text's trees take about 400 bytes for each word of its
    stretches, in one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            counts, ends, runs, kept = [], [0], [np.zeros((0, 3), dtype=np.int64)], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()
                found = word_runs(words, min_run)
                if len(found):
                    gone = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(gone, found[:, 0] + found[:, 2], 1)
                    np.add.at(gone, found[:, 0] + found[:, 1], -1)
                    kept.append(b" ".join([words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist()]))
                else:
                    kept.append(b" ".join(words))
                counts.append(len(words))
                ends.append(ends[-1] + len(found))
                runs.append(found)
            every = np.concatenate(runs)
            fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(every[:, k])) for k in range(3)], ["start", "length", "period"])
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields).cast(kind),
                                   pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """One row per text of ``collapse_runs``: its longest run, and digests of all runs and of what remains.

    Of equally long runs the first counts, then the one with the smallest period.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
