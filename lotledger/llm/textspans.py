"""Words, spans and their hashes over Arrow text columns, computed with numpy.

The operators that read whole corpora work on the UTF-8 bytes of a record
batch at once instead of looping over words. ``text_chunks`` hands out the bytes
of consecutive rows in pieces of bounded size; ``word_bounds`` finds the words in
a piece; ``span_hashes`` hashes any set of byte ranges in it. Equal byte strings
hash alike wherever they stand, in any piece, task or run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is a piece of its own.
CHUNK_BYTES = 1 << 18
#: Bytes up to which a worker keeps its tables of powers.
KEPT_POWERS = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _byte_table(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return table


#: Bytes of words that ASCII white space separates.
SPACED_WORD = ~_byte_table(b" \t\n\x0b\x0c\r")
#: Bytes of words made of digits, letters and everything beyond ASCII.
ALNUM_WORD = _byte_table(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))
#: A-Z to a-z, every other byte to itself.
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** n modulo 2 ** 64, kept for the life of the worker."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        size = max(n, KEPT_POWERS) + 1
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        table = np.cumprod(factors, dtype=np.uint64)
        if size > KEPT_POWERS + 1:
            return table
        have = _powers[base] = table
    return have


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def text_chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of consecutive rows; NULL counts as an empty text."""
    arrays = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    base = 0
    for array in arrays:
        if not len(array):
            continue
        array = pc.fill_null(array.cast(pa.large_string()), "")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[array.offset : array.offset + len(array) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        row = 0
        while row < len(array):
            last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
            last = min(last, len(array))
            own = offsets[row : last + 1]
            yield base + row, data[own[0] : own[-1]], own - own[0]
            row = last
        base += len(array)


def word_bounds(data: np.ndarray, offsets: np.ndarray, kind_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data``, and the index of each row's first word.

    ``kind_of`` gives each byte value a kind. A word is a run of bytes of one kind
    other than 0; it ends where its row ends. The last array has one entry more
    than there are rows.
    """
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    kinds = kind_of[data]
    change = np.ones(len(data) + 1, dtype=bool)
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:-1])
    change[offsets] = True
    runs = np.flatnonzero(change)
    own = kinds[runs[:-1]] != 0
    starts = runs[:-1][own]
    return starts, runs[1:][own], np.searchsorted(starts, offsets)


def word_rows(first: np.ndarray) -> np.ndarray:
    """The row of each word, from the index of each row's first."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, from one running sum over the bytes."""
    up = _power_table(_BASE, len(data))
    down = _power_table(pow(_BASE, -1, 1 << 64), len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive word hashes, rows not regarded."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    total = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        total = total * _STEP + words[k : len(words) - n + 1 + k]
    return mix(total)
