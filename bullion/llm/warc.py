"""Web archives (WARC) of pages, written and read in chunks.

A payload of any size becomes rows of record number, chunk number and bytes, each with the
digest of the payload so far. Writers and readers pass these rows on one by one, so no task
ever holds a whole record. Pages whose payload is archived already become revisits, which
name the record that holds it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullion.llm.tables import read_table, written
from bullion.session import run_dir

CHUNK = 1 << 18
CHUNKS = "record long, page_id long, url string, size long, chunk long, last boolean, data binary, sha1 binary, sha256 binary"


def chunked(pages: DataFrame, chunk_bytes: int = CHUNK) -> DataFrame:
    """The payloads of ``pages`` as a stored table of chunks, each with the digests of its payload up to there."""
    data = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), data.alias("payload"))
    rows = rows.withColumn("record", F.monotonically_increasing_id()).withColumn("size", F.octet_length("payload").cast("long"))
    last = F.floor(F.greatest(F.col("size") - 1, F.lit(0)) / chunk_bytes)
    rows = rows.withColumn("final", last).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    part = F.substring("payload", (F.col("chunk") * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes))
    rows = rows.select("record", "page_id", "url", "size", "chunk", (F.col("chunk") == F.col("final")).alias("last"), part.alias("data"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [], []
            for chunk, data in zip(batch["chunk"].to_pylist(), batch["data"]):
                if chunk == 0:
                    state = hashlib.sha1(), hashlib.sha256()
                for one, found in zip(state, digests):
                    one.update(data.as_buffer())
                    found.append(one.digest())
            columns = [*batch.columns, *(pa.array(found, pa.binary()) for found in digests)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "sha1", "sha256"])

    return written(rows.mapInArrow(digest, CHUNKS), "page-chunks")


def revisits(chunks: DataFrame, least_bytes: int = 1_000) -> DataFrame:
    """record, and the record and page that hold its payload, for each page that repeats another's.

    Of equal payloads, that with the largest page_id is archived, or any one of those if it is repeated.
    """
    records = chunks.where(F.col("last") & (F.col("size") >= least_bytes)).select("record", "page_id", "size", "sha1", "sha256")
    same = ["size", "sha1", "sha256"]
    held = records.groupBy(*same).agg(F.max(F.struct("page_id", "record")).alias("held"), F.count("*").alias("copies"))
    repeated = records.join(held.where("copies > 1"), same).where(F.col("record") != F.col("held.record"))
    return repeated.select("record", F.col("held.record").alias("to_record"), F.col("held.page_id").alias("to_page"))


def name(page_id: int | None, record: int) -> str:
    """The record's id, a URI that also tells the page."""
    return f"<page:{'' if page_id is None else page_id}/{record}>"


def page_of(record_id: str) -> int | None:
    page_id = record_id[len("<page:"):].partition("/")[0]
    return int(page_id) if page_id else None


def heading(row: dict) -> bytes:
    """A record's header lines and those of the page's own reply, up to its payload."""
    reply = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    repeats = row["to_record"] is not None
    fields = {
        "WARC-Type": "revisit" if repeats else "response",
        "WARC-Record-ID": name(row["page_id"], row["record"]),
        "WARC-Date": "1970-01-01T00:00:00Z",  # pages carry no time of their own
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(row["sha1"]).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(reply) + (0 if repeats else row["size"]),
    }
    if row["url"]:
        fields["WARC-Target-URI"] = "".join(row["url"].split())
    if repeats:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = name(row["to_page"], row["to_record"])
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + reply


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1_000, chunk_bytes: int = CHUNK) -> DataFrame:
    """Writes one WARC record for each row of ``pages`` (page_id, url, html) under ``folder``.

    Payloads are the html in UTF-8; null counts as empty. Of equal payloads of ``least_bytes`` or more,
    only one is stored. Each task writes a compressed archive under a name of its own. The table
    returned lists those that count, by path and records; one that a lost executor left behind isn't
    listed. An empty table gives no archives.
    """
    chunks = chunked(pages, chunk_bytes)
    again = revisits(chunks, least_bytes)
    # A record's first row tells its digest and whether it repeats another; its payload follows in chunks.
    first = chunks.where("last").drop("data", "sha256", "chunk", "last").join(again, "record", "left")
    first = first.withColumn("chunk", F.lit(-1).cast("long"))
    data = chunks.where("size > 0").select("record", "chunk", "data")
    rows = first.unionByName(data, allowMissingColumns=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, records = None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path = f"{folder}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
                    store, inner = fs.FileSystem.from_uri(path)
                    store.create_dir(inner.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(inner, compression=None)
                if row["chunk"] < 0:
                    if records:
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
                    member, records = zlib.compressobj(wbits=31), records + 1  # each record can be read alone
                    out.write(member.compress(heading(row)))
                    stored = row["to_record"] is None
                elif stored:
                    out.write(member.compress(row["data"]))
        if out is not None:
            out.write(member.compress(b"\r\n\r\n") + member.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    count = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.repartition(count, "record").sortWithinPartitions("record", "chunk")
    return written(spread.mapInArrow(write, "path string, records long"), "archives")


class Archive:
    """Reads the records of a compressed archive in a stream."""

    def __init__(self, path: str):
        store, inner = fs.FileSystem.from_uri(path)
        self._file = store.open_input_stream(inner, compression=None)
        self._packed, self._member, self._ready = b"", zlib.decompressobj(wbits=31), b""

    def _fill(self) -> bool:
        """Unpacks some more bytes; False at the end."""
        while True:
            if self._member.eof:
                self._packed, self._member = self._member.unused_data or self._packed, zlib.decompressobj(wbits=31)
            self._packed = self._packed or self._file.read(CHUNK)
            ended = not self._packed
            more = self._member.flush() if ended else self._member.decompress(self._packed, CHUNK)
            self._packed = b"" if self._member.eof else self._member.unconsumed_tail
            self._ready += more
            if more or ended:
                return bool(more)

    def _lines(self) -> list[str]:
        """The lines up to the next blank one."""
        while (end := self._ready.find(b"\r\n\r\n")) < 0:
            if not self._fill():
                return []
        head, self._ready = self._ready[:end], self._ready[end + 4 :]
        return head.decode().split("\r\n")

    @staticmethod
    def _fields(lines: list[str]) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in lines[1:])

    def records(self) -> Iterator[tuple[dict[str, str], dict[str, str], Iterator[bytes]]]:
        """Each record's fields, its reply's fields and its payload in chunks, to be read in this order."""
        while lines := self._lines():
            fields = self._fields(lines)
            reply = self._lines()
            left = int(fields["Content-Length"]) - len("\r\n".join(reply).encode()) - 4
            payload = self._payload(left)
            yield fields, self._fields(reply), payload
            for _ in payload:
                pass
            while len(self._ready) < 4 and self._fill():
                pass
            self._ready = self._ready[4:]
        self._file.close()

    def _payload(self, left: int) -> Iterator[bytes]:
        while left:
            if not self._ready and not self._fill():
                raise ValueError("an archive ends within a record")
            part, self._ready = self._ready[:left], self._ready[left:]
            left -= len(part)
            yield part


def read_archives(archives: DataFrame) -> DataFrame:
    """One row for each record of the listed archives; stored payloads are checked against their digests."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows = []
                for fields, reply, payload in Archive(path).records():
                    digest, kind = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")), fields["WARC-Type"]
                    if kind == "response":
                        state = hashlib.sha1()
                        for part in payload:
                            state.update(part)
                        if state.digest() != digest:
                            raise ValueError(f"{fields['WARC-Record-ID']} in {path} doesn't match its digest")
                    other = fields.get("WARC-Refers-To")
                    page = page_of(fields["WARC-Record-ID"]), int(reply["Content-Length"])
                    rows.append((*page, digest.hex(), kind, other and page_of(other)))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    count = max(1, int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return archives.repartition(count, "path").mapInArrow(read, schema)


def archived_pages(spark, folder: str) -> DataFrame:
    """All pages of ``folder`` written to archives, as read back from them."""
    return read_archives(write_archives(read_table(spark, folder, "pages"), run_dir(spark, "warc")))
