"""Byte-level BPE: texts to token ids and back, by recursive queries in DuckDB.

Every task holds an in-memory database of the vocabulary. A text is split into
pieces by the tokenizer's pattern. Each distinct piece becomes rows of tokens with
their places, at first one for each byte. A recursive query joins neighbours with
the merge table and contracts, in every piece at once, the leftmost pair of the
smallest rank, until no pair can merge. Decoding joins ids with their bytes and
puts them together in order.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from lotledger.llm.corpus import free_name, read_table

#: Pieces of text that merge on their own: English endings, letters, digits, signs, white space.
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A single space between words always begins a piece, so texts can be cut there first.
CUT = re.compile(r"(?<=\S)(?= \S)")
#: A space beside other white space, where that does not hold.
ODD = re.compile(r" (?:\s|(?<=\s ))")

#: Characters, and tokens, handled at once.
CHUNK = 1 << 18
#: Distinct pieces whose tokens a Python worker remembers before it starts afresh.
REMEMBERED = 900_000

#: Distinct pieces that are merged together, and the bytes up to which a piece is short.
LEARNED = 20_000
SHORT = 200

# Places are counted within a piece. The pair to merge is the least of numbers that
# hold its token in the highest bits, then where it starts, where its second half
# starts and where it stops.
_MERGE_SHORT = """
WITH RECURSIVE parts AS (
  SELECT piece, start, stop, token, 0 AS step FROM single_bytes
  UNION ALL (
    WITH least AS (
      SELECT a.piece, min(((m.token::BIGINT * 256 + a.start) * 256 + b.start) * 256 + b.stop) AS pair
      FROM parts a JOIN parts b ON a.piece = b.piece AND a.stop = b.start
      JOIN merges m ON m.pair = a.token::BIGINT * 4294967296 + b.token
      GROUP BY a.piece
    ), merged AS (
      SELECT piece, (pair >> 24)::INT AS token, ((pair >> 16) & 255)::INT AS start, ((pair >> 8) & 255)::INT AS middle, (pair & 255)::INT AS stop FROM least
    )
    SELECT p.piece, p.start, if(p.start = m.start, m.stop, p.stop), if(p.start = m.start, m.token, p.token), p.step + 1
    FROM parts p JOIN merged m ON p.piece = m.piece WHERE p.start != m.middle
  )
), steps AS (
  SELECT piece, max(step) AS step FROM parts GROUP BY piece
)
SELECT piece, token FROM parts JOIN steps USING (piece, step) ORDER BY piece, start
"""

# In a long piece, all pairs equal to the leftmost one merge in the same step, as they
# do not affect each other's rank. Of pairs that overlap, as in a run of equal tokens,
# every second one does.
_MERGE_LONG = """
WITH RECURSIVE parts AS (
  SELECT piece, start, stop, token, 0 AS step FROM single_bytes
  UNION ALL (
    WITH pairs AS (
      SELECT a.piece, a.start, b.start AS middle, b.stop, m.token
      FROM parts a JOIN parts b ON a.piece = b.piece AND a.stop = b.start
      JOIN merges m ON m.pair = a.token::BIGINT * 4294967296 + b.token
    ), least AS (
      SELECT piece, min(token) AS token FROM pairs GROUP BY piece
    ), numbered AS (
      SELECT *, start - (middle - start) * row_number() OVER (PARTITION BY piece ORDER BY start) AS run FROM pairs JOIN least USING (piece, token)
    ), merged AS (
      SELECT * FROM numbered QUALIFY row_number() OVER (PARTITION BY piece, run ORDER BY start) % 2 = 1
    )
    SELECT p.piece, p.start, coalesce(m.stop, p.stop), coalesce(m.token, p.token), p.step + 1
    FROM parts p
    SEMI JOIN least l ON p.piece = l.piece
    LEFT JOIN merged m ON p.piece = m.piece AND p.start = m.start
    ANTI JOIN merged gone ON p.piece = gone.piece AND p.start = gone.middle
  )
), steps AS (
  SELECT piece, max(step) AS step FROM parts GROUP BY piece
)
SELECT piece, token FROM parts JOIN steps USING (piece, step) ORDER BY piece, start
"""

_DECODE = """
SELECT part, string_agg(v.hex, '' ORDER BY t.place) AS hex
FROM tokens t JOIN vocabulary v ON t.token = v.token GROUP BY part ORDER BY part
"""


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The tokens of a rank file (base64 and rank on each line), by id."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return tuple(ranks[i] for i in range(len(ranks)))


def _database(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    """An in-memory database with one thread, as Spark runs one task per core; it writes no files."""
    database = duckdb.connect(config={"threads": 1, "temp_directory": "", "preserve_insertion_order": False})
    for name, table in tables.items():
        database.register("given", table)
        database.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        database.unregister("given")
    return database


def merge_table(tokens: tuple[bytes, ...]) -> pa.Table:
    """Every two tokens that together are a token: pair (both ids in one number) and token."""
    ids = {token: i for i, token in enumerate(tokens)}
    found = [((ids[t[:k]] << 32) + ids[t[k:]], i) for i, t in enumerate(tokens) for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids]
    return pa.table({"pair": pa.array([p for p, _ in found], pa.int64()), "token": pa.array([t for _, t in found], pa.int64())})


def _gather(tokens: np.ndarray, ends: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``tokens`` numbered ``at``, one after another, and where each ends; ``ends`` begins with 0."""
    counts = ends[at + 1] - ends[at]
    stops = np.cumsum(counts)
    return tokens[np.arange(counts.sum()) + np.repeat(ends[at] - stops + counts, counts)], stops


class _Encoder:
    """Tokens of texts; those of pieces seen before are remembered."""

    def __init__(self, tokens: tuple[bytes, ...]) -> None:
        self.database = _database(merges=merge_table(tokens))
        self.byte_tokens = np.zeros(256, dtype=np.int32)
        for i, token in enumerate(tokens):
            if len(token) == 1:
                self.byte_tokens[token[0]] = i
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens, self.ends = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def _learn(self, pieces: list[str], merge: str) -> None:
        _, offsets, data = pa.array(pieces, pa.large_string()).buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[: len(pieces) + 1]
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), np.diff(offsets))
        place = (np.arange(offsets[-1]) - offsets[piece]).astype(np.int32)
        self.database.register("single_bytes", pa.table({
            "piece": piece, "start": place, "stop": place + 1, "token": self.byte_tokens[np.frombuffer(data, dtype=np.uint8)[: len(place)]]}))
        merged = self.database.sql(merge).to_arrow_table()
        self.known |= zip(pieces, range(len(self.known), len(self.known) + len(pieces)))
        self.tokens = np.concatenate([self.tokens, merged["token"].to_numpy()])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.bincount(merged["piece"].to_numpy(), minlength=len(pieces)))])

    def encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all ``units`` of text, and where those of each end."""
        coded = pa.array(units, pa.large_string()).dictionary_encode()
        found = [PIECE.findall(unit) for unit in coded.dictionary.to_pylist()]
        pieces = list(chain.from_iterable(found))
        if len(self.known) > REMEMBERED:
            self._forget()
        new = [p for p in dict.fromkeys(pieces) if p not in self.known]
        short = [p for p in new if len(p.encode()) <= SHORT]
        for start in range(0, len(short), LEARNED):
            self._learn(short[start : start + LEARNED], _MERGE_SHORT)
        for piece in new if len(short) < len(new) else ():
            if len(piece.encode()) > SHORT:
                self._learn([piece], _MERGE_LONG)
        tokens, ends = _gather(self.tokens, self.ends, np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces)))
        last = np.cumsum([0, *map(len, found)])
        return _gather(tokens, np.append(0, ends)[last], coded.indices.to_numpy())


@lru_cache(maxsize=1)
def _encoder(tokens: tuple[bytes, ...]) -> _Encoder:
    """The encoder that a Python worker keeps from task to task."""
    return _Encoder(tokens)


def _units(texts: Iterable[str | None]) -> Iterator[tuple[int, list[str]]]:
    """(row, text cut at spaces) of every text that is not empty; a very long one comes in several lists."""
    for row, text in enumerate(texts):
        start = 0
        while text and start < len(text):
            cut = CUT.search(text, start + CHUNK) if len(text) > start + CHUNK else None
            stop = cut.start() if cut else len(text)
            part = text[start:stop]
            yield row, CUT.split(part) if "\0" in part or ODD.search(part) else part.replace(" ", "\0 ").split("\0")
            start = stop


def _encoded(batches: Iterator[pa.RecordBatch], tokens: tuple[bytes, ...]) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokens)
    for batch in batches:
        ids: list[list[bytes]] = [[] for _ in range(batch.num_rows)]
        rows, ends, waiting, size = [], [], [], 0

        def flush():
            found, last = encoder.encode(waiting)
            data, start = found.astype("<u4").tobytes(), 0
            for row, end in zip(rows, last[np.array(ends) - 1].tolist()):
                ids[row].append(data[4 * start : 4 * end])
                start = end
            for taken in (rows, ends, waiting):
                taken.clear()

        for row, units in _units(text.as_py() for text in batch.column(1)):
            waiting += units
            rows.append(row)
            ends.append(len(waiting))
            size += sum(map(len, units))
            if size >= 4 * CHUNK:
                flush()
                size = 0
        if waiting:
            flush()
        joined = [b"".join(parts) for parts in ids]
        yield pa.record_batch([batch.column(0), pa.array([len(x) // 4 for x in joined], pa.int64()), pa.array(joined, pa.binary())],
                              names=["doc_id", "n_tokens", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], tokens: tuple[bytes, ...], name: str) -> Iterator[pa.RecordBatch]:
    database = _database(vocabulary=pa.table({"token": pa.array(range(len(tokens)), pa.int32()), "hex": [t.hex() for t in tokens]}))
    for batch in batches:
        texts: list[list[bytes]] = [[] for _ in range(batch.num_rows)]
        packed = [x.as_py() or b"" for x in batch.column(batch.schema.get_field_index("ids"))]
        rows = np.repeat(np.arange(len(packed), dtype=np.int32), [len(x) // 4 for x in packed])
        ids = np.frombuffer(b"".join(packed), dtype="<u4")
        if len(ids) and ids.max() >= len(tokens):
            raise ValueError(f"id {ids.max()} is not in the vocabulary")
        for start in range(0, len(ids), CHUNK):
            part = slice(start, start + CHUNK)
            database.register("tokens", pa.table({"part": rows[part], "place": np.arange(len(rows[part]), dtype=np.int32), "token": ids[part].astype(np.int32)}))
            for row, found in database.execute(_DECODE).fetchall():
                texts[row].append(bytes.fromhex(found))
        yield pa.record_batch([*batch.columns, pa.array([b"".join(x) for x in texts], pa.binary())], names=[*batch.schema.names, name])


def encode_texts(documents: DataFrame, tokens: tuple[bytes, ...]) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) as token ids.

    Returns doc_id, n_tokens and ids: 32-bit unsigned numbers, lowest byte first.
    NULL and empty texts have no tokens. Special tokens' names are ordinary text.
    Repeated rows come back as often as they came. A text and its ids are held in
    memory whole. Steps of one piece grow with the different merges in it, so a
    single word of millions of letters takes long.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _encoded(batches, tokens), "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, tokens: tuple[bytes, ...]) -> DataFrame:
    """``encoded`` with a column more: decoded, the bytes that its ``ids`` stand for.

    NULL ids give no bytes. Ids that the vocabulary lacks are an error.
    """
    name = free_name(encoded, "decoded")
    schema = StructType([*encoded.schema, StructField(name, BinaryType())])
    return encoded.mapInArrow(lambda batches: _decoded(batches, tokens, name), schema)


def round_trip(documents: DataFrame, tokens: tuple[bytes, ...]) -> DataFrame:
    """``decode_ids`` of ``encode_texts``, both in the same Python workers."""
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _decoded(_encoded(batches, tokens), tokens, "decoded"), "doc_id long, n_tokens long, ids binary, decoded binary")


def document_tokens(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Every document as token ids and decoded again, with digests of both.

    ``ranks`` is the tokenizer's rank file, by default the English one of 50,256
    tokens in the folder that TOKENIZER_DIR names. Only the process that plans the
    job reads it.
    """
    tokens = read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = round_trip(read_table(spark, folder, "documents"), tokens)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
