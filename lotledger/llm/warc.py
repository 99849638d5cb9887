"""Web archives of individually compressed records that share a Zstandard dictionary.

A ``.warc.zst`` file starts with a skippable frame that holds the dictionary, so it
can be read without anything else. Each record is a frame of its own and can be
read alone; the dictionary gives it back what it loses by not sharing a window
with its neighbours. The dictionary is built from a sample of the records.

Of pages with equal payloads one is archived whole, and the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.corpus import join_listed, read_table
from lotledger.operators.graph import spread_join
from lotledger.session import checkpoint_table, new_run_dir

#: Little-endian mark of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = (0x184D2A5D).to_bytes(4, "little")
#: Records the dictionary is built from, the longest of them, and its size, in bytes.
SAMPLE_RECORDS = 1000
SAMPLE_BYTES = 1 << 16
DICTIONARY_BYTES = 1 << 16
#: Tasks that read archives; beyond so many archives a task reads several.
MOST_READERS = 10_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the payload's SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response, or, with ``refers_to``, one revisit, which has the HTTP header and no payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>", "WARC-Date": date}
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url)
    fields["WARC-Payload-Digest"] = f"sha1:{payload_digest(payload)}"
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<{_ID}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary for ``records``; empty if they are too few or too much alike to build one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(out: BinaryIO, records: Iterator[bytes], dictionary: bytes) -> None:
    """Write the dictionary, if there is one, and each record as a frame of its own."""
    if dictionary:
        out.write(DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary)
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    packer = zstandard.ZstdCompressor(dict_data=shared)
    for record in records:
        out.write(packer.compress(record))


def read_archive(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (names in lower case) and the block of every record of a ``.warc.zst`` file, in order."""
    start = source.read(8)
    shared = None
    if start[:4] == DICTIONARY_FRAME:
        shared = zstandard.ZstdCompressionDict(source.read(int.from_bytes(start[4:], "little")))
    else:
        source.seek(0)
    with zstandard.ZstdDecompressor(dict_data=shared).stream_reader(source, read_across_frames=True, closefd=False) as plain:
        rest = b""
        while True:
            while (end := rest.find(b"\r\n\r\n")) < 0:
                more = plain.read(1 << 16)
                if not more:
                    if rest:
                        raise ValueError("the archive ends within a record")
                    return
                rest += more
            lines = rest[:end].decode().split("\r\n")
            fields = {k.lower(): v for k, v in (line.split(": ", 1) for line in lines[1:])}
            rest = rest[end + 4 :]
            size = int(fields["content-length"]) + 4
            pieces, have = [rest], len(rest)
            while have < size:
                more = plain.read(max(1 << 16, size - have))
                if not more:
                    raise ValueError("the archive ends within a record")
                pieces.append(more)
                have += len(more)
            rest = b"".join(pieces)
            yield fields, rest[: size - 4]
            rest = rest[size:]


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, refers_to) of the pages whose payload is archived with a page of a larger id."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.where(F.octet_length(payload) >= least_bytes).select("page_id", F.sha1(payload).alias("digest"))
    largest = pages.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("times")).where("times > 1")
    return spread_join(pages, largest, ["digest"]).where("page_id IS NOT NULL AND page_id < refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in ``folder`` and return the files written: (file, records).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest page_id is a response and the others are revisits of it; all other
    pages are responses. A NULL html is an empty payload. Rows that repeat a
    page_id are archived each, and a page without an id is always a response.
    Each task writes one file under a name of its own, so a task that is run again
    leaves the files in the result untouched. An empty table gives no file.
    """
    sample = (pages.where(F.octet_length("html") <= SAMPLE_BYTES).select("page_id", "url", "html")
              .orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_RECORDS).toLocalIterator())
    dictionary = build_dictionary([warc_record(p.page_id, p.url, p.html.encode(), None, date) for p in sample])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"{folder}/pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.zst"
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        written = 0

        def records() -> Iterator[bytes]:
            nonlocal written
            batch = first
            while batch is not None:
                for page_id, url, html, refers_to in zip(*batch.columns):
                    written += 1
                    yield warc_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)
                batch = next(batches, None)

        store, path = fs.FileSystem.from_uri(name)
        store.create_dir(path.rpartition("/")[0])
        with store.open_output_stream(path, compression=None) as out:
            write_archive(out, records(), dictionary)
        yield pa.record_batch([pa.array([name]), pa.array([written])], names=["file", "records"])

    marked = join_listed(pages.select("page_id", "url", "html"), _revisits(pages, least_bytes), "page_id", "left")
    return checkpoint_table(marked.select(F.col("page_id").cast("long"), "url", "html", "refers_to").mapInArrow(run, "file string, records long"))


def read_archives(files: DataFrame) -> DataFrame:
    """Every record in ``files`` (file): page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    Each response is checked against its digest. A revisit has a NULL payload, and
    its size is that of the page it refers to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

        def number(uri: str | None) -> int | None:
            digits = (uri or "").strip("<>").removeprefix(_ID)
            return int(digits) if digits else None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, path = fs.FileSystem.from_uri(name)
                rows, held = [], 0
                with store.open_input_file(path) as source:
                    for fields, block in read_archive(source):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        whole = fields["warc-type"] == "response"
                        if whole and payload_digest(payload) != digest:
                            raise ValueError(f"{name}: {fields['warc-record-id']} differs from its digest")
                        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
                        rows.append((number(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
                                     number(fields.get("warc-refers-to")), size, digest, payload if whole else None))
                        held += len(payload)
                        if held > 1 << 23 or len(rows) >= 10_000:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    # With a fixed number of parts, adaptive execution leaves them apart: the names are few bytes, the archives are not.
    tasks = max(1, min(files.count(), MOST_READERS))
    return files.select("file").repartition(tasks, "file").mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the session's shared folder and list what the archives hold."""
    files = write_archives(read_table(spark, folder, "pages"), new_run_dir(spark, "archives"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
