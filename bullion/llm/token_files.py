"""Token-id files: one flat id array with Elias-Fano coded document boundaries.

A file holds, in this order: the ids as little-endian 16-bit or 32-bit integers,
the coded ends of the documents, the coded document ids, and a JSON footer followed
by its length in eight bytes. A document's place is found by a select on the coded
ends, which take about two bits and log2(ids per document) bits for each document.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bullion.llm.tables import read_table, written
from bullion.llm.tokenizing import default_tokenizer, word_encoder
from bullion.session import run_dir

BLOCK = 64  # bytes of the upper bits between two entries of the select directory


class EliasFano:
    """A non-decreasing sequence of integers from 0 on, in near-minimal space.

    The lower bits of each number are stored as they are; the upper ones as a bit
    string with a one at (upper part + position). A count of ones before each block
    leads ``select`` to the block that holds a number.
    """

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        blocks = np.add.reduceat(np.bitwise_count(high).astype(np.uint32), np.arange(0, len(high), BLOCK))
        self._before = np.concatenate(([0], np.cumsum(blocks, dtype=np.uint32)))

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits)
        low = np.packbits((values[:, None] >> shifts & 1).astype(np.uint8).ravel(), bitorder="little")
        bits = np.zeros((top >> low_bits) + n + 1, np.uint8)
        bits[(values >> low_bits) + np.arange(n)] = 1
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"))

    def select(self, i: int) -> int:
        """Number ``i`` of the sequence."""
        block = int(np.searchsorted(self._before, i, side="right")) - 1
        bits = np.unpackbits(self.high[block * BLOCK : (block + 1) * BLOCK], bitorder="little")
        at = int(np.flatnonzero(bits)[i - int(self._before[block])]) + 8 * BLOCK * block
        first, last = i * self.low_bits, (i + 1) * self.low_bits
        part = np.unpackbits(self.low[first // 8 : last // 8 + 1], bitorder="little")
        part = part[first % 8 : first % 8 + self.low_bits]
        return (at - i) << self.low_bits | sum(int(bit) << k for k, bit in enumerate(part))

    def parts(self) -> tuple[dict, bytes]:
        """The sizes to write to a footer, and the bytes they describe."""
        sizes = {"count": self.count, "low_bits": self.low_bits, "low": len(self.low), "high": len(self.high)}
        return sizes, self.low.tobytes() + self.high.tobytes()

    @classmethod
    def read(cls, sizes: dict, data: bytes) -> EliasFano:
        both = np.frombuffer(data, np.uint8)
        return cls(sizes["count"], sizes["low_bits"], both[: sizes["low"]], both[sizes["low"] :])


class TokenFile:
    """Reads one token-id file of any store that Arrow can open."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self._file = store.open_input_file(name)
        size = self._file.size()
        length = int.from_bytes(self._file.read_at(8, size - 8), "little")
        self.footer = json.loads(self._file.read_at(length, size - 8 - length))
        at = self.footer["ids"] * self.footer["width"]
        coded = []
        for sizes in (self.footer["ends"], self.footer["doc_ids"]):
            n = sizes["low"] + sizes["high"]
            coded.append(EliasFano.read(sizes, self._file.read_at(n, at)))
            at += n
        self.ends, self._doc_ids = coded

    def __len__(self) -> int:
        return self.ends.count

    def start(self, i: int) -> int:
        """How many ids lie before document ``i`` of this file."""
        return self.ends.select(i - 1) if i else 0

    def doc_id(self, i: int) -> int | None:
        """The id of document ``i``; documents without one come first."""
        i -= self.footer["no_doc_id"]
        return None if i < 0 else self._doc_ids.select(i) + self.footer["least_doc_id"]

    def ids(self, i: int) -> np.ndarray:
        """The token ids of document ``i``."""
        return self.between(self.start(i), self.ends.select(i))

    def between(self, start: int, end: int) -> np.ndarray:
        """The token ids from ``start`` up to ``end`` of this file."""
        width = self.footer["width"]
        return np.frombuffer(self._file.read_at((end - start) * width, start * width), f"<u{width}")

    def close(self) -> None:
        self._file.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, width: int = 2) -> DataFrame:
    """Encodes ``docs`` into files under ``folder``, in ascending order of doc_id over all files.

    Each file is written by one task, under a name of its own, as its documents are
    encoded; only two numbers for each document are held meanwhile. The table
    returned lists the files that count, by number, with their ids and those before
    them; a file that a lost executor left behind isn't listed. Null texts count as
    empty, null doc_ids come first, and an empty table gives no files. ``width`` is
    the bytes of an id: 2 for vocabularies up to 65,536, else 4.
    """
    path = tokenizer or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch for batch in batches if batch.num_rows)
        first = next(batches, None)
        if first is None:
            return
        encoder, number = word_encoder(path), TaskContext.get().partitionId()
        name = f"{folder}/part-{number:05d}-{uuid.uuid4().hex}.ids"
        store, inner = fs.FileSystem.from_uri(name)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        lengths, doc_ids, missing = [], [], 0
        with store.open_output_stream(inner) as out:
            batch = first
            while batch is not None:
                codes = encoder.encode(batch.column("text").to_pylist())
                out.write(np.frombuffer(b"".join(codes), "<u4").astype(f"<u{width}").tobytes())
                lengths.append(np.array([len(code) // 4 for code in codes], np.int64))
                missing += batch.column("doc_id").null_count
                doc_ids.append(batch.column("doc_id").drop_null().to_numpy())
                batch = next(batches, None)
            ends, doc_ids = np.cumsum(np.concatenate(lengths)), np.concatenate(doc_ids)
            least = int(doc_ids[0]) if len(doc_ids) else 0
            end_sizes, end_bytes = EliasFano.encode(ends).parts()
            id_sizes, id_bytes = EliasFano.encode(doc_ids - least).parts()
            footer = {"ids": int(ends[-1]), "width": width, "no_doc_id": missing, "least_doc_id": least}
            footer = json.dumps(footer | {"ends": end_sizes, "doc_ids": id_sizes}).encode()
            out.write(end_bytes + id_bytes + footer + len(footer).to_bytes(8, "little"))
        row = {"part": [number], "path": [name], "documents": [len(ends)], "ids": [int(ends[-1])]}
        yield pa.RecordBatch.from_pydict(row)

    spark = docs.sparkSession
    files = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, "part long, path string, documents long, ids long")
    )
    earlier = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return written(files, "token-files").withColumn("ids_before", F.coalesce(earlier, F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row for each document of the listed files: its place, length and checksum, read from them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file, rows, start = TokenFile(row["path"]), [], 0
                for i in range(len(file)):
                    end = file.ends.select(i)
                    check = zlib.crc32(file.between(start, end).astype("<u4").tobytes())
                    rows.append((file.doc_id(i), row["ids_before"] + start, end - start, check))
                    start = end
                file.close()
                columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    count = max(1, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    spread = files.repartition(count, "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark, folder: str) -> DataFrame:
    """All documents of ``folder`` written as token-id files, and where each lies in them."""
    docs = read_table(spark, folder, "documents")
    return read_token_files(write_token_files(docs, run_dir(spark, "token-ids")))
