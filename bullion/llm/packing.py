"""Packs tokenized documents into training sequences of near-equal length.

Every document is cut at multiples of the sequence length, so that only its last
part, shorter than a sequence, has to be fitted. Those parts are dealt into groups
of bounded size, and each group is spread over its sequences by multiway
differencing: the two partial partitions with the largest imbalances are merged,
the fullest sequence of one with the emptiest of the other, until one is left.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullion.llm.tables import read_table, written
from bullion.llm.tokenizing import default_tokenizer, word_encoder

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PIECE_NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]


def spread(sizes: list[int], windows: int) -> list[list[int]]:
    """Deals the items of ``sizes`` over ``windows`` sets with sums as equal as differencing makes them.

    Returns the item numbers of each non-empty set.
    """
    # A partial partition is a list of (sum, items), largest first; sets not listed are empty.
    # Its items are nested pairs, so that merging two sets costs the same however many they hold.
    heap = [(-size, i, [(size, (i,))]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, order, b = heapq.heappop(heap)
        alone = max(0, windows - len(b))
        pairs = zip(a[alone:], reversed(b))
        met = [(x + y, (p, q)) for (x, p), (y, q) in pairs]
        merged = a[:alone] + met + b[: len(b) - len(met)]
        merged.sort(key=lambda s: -s[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], order, merged))
    out = []
    for _, tree in heap[0][2] if heap else []:
        items, rest = [], [tree]
        while rest:
            node = rest.pop()
            if len(node) == 1:
                items.append(node[0])
            else:
                rest.extend(node)
        out.append(items)
    return out


def pack_group(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest near-equal sets found that all hold ``capacity`` at most."""
    windows = -(-sum(sizes) // capacity)
    while True:
        sets = spread(sizes, windows)
        if max((sum(sizes[i] for i in s) for s in sets), default=0) <= capacity:
            return sets
        windows += 1 + windows // 500


def token_pieces(
    docs: DataFrame, capacity: int = 4096, piece: int = 512, tokenizer: str | None = None
) -> DataFrame:
    """Cuts each document's ids into whole sequences and, of what is left, pieces of ``piece`` at most.

    A null text counts as empty; an empty text still has its end id. One row per
    piece, with a checksum of its ids as little-endian unsigned 32-bit integers.
    """
    path = tokenizer or default_tokenizer()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in batches:
            rows = []
            codes = encoder.encode(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), codes):
                n, start = len(ids) // 4, 0
                while start < n:
                    length = capacity if n - start >= capacity else min(piece, n - start)
                    part = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, length, zlib.crc32(part), n))
                    start += length
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            if columns:
                yield pa.RecordBatch.from_arrays(columns, PIECE_NAMES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def pack_documents(
    docs: DataFrame,
    capacity: int = 4096,
    piece: int = 512,
    group_rows: int = 2000,
    tokenizer: str | None = None,
) -> DataFrame:
    """Where each piece of each document lies: its sequence and its offset there.

    Whole-sequence pieces are sequences by themselves. The others are dealt at
    random into groups of about ``group_rows`` pieces, which bounds what one task
    holds and leaves less than a percent of padding. Documents with null ids or
    repeated ids are packed like any other; an empty table gives no rows.
    """
    pieces = written(token_pieces(docs, capacity, piece, tokenizer), "packing")
    whole = F.col("length") == capacity
    groups = pieces.where(~whole).count() // group_rows + 1
    sequence = "sequence_id long, offset long"

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in ("doc_id", "start", "ids_crc32")])
        group, sizes = rows["pack"][0].as_py(), rows["length"].to_pylist()
        places = np.zeros((len(sizes), 2), np.int64)
        for k, items in enumerate(pack_group(sizes, capacity)):
            offset = 0
            for i in sorted(items):
                places[i] = (group << 32) + k, offset
                offset += sizes[i]
        rows = rows.drop_columns(["pack"])
        return rows.append_column("sequence_id", [places[:, 0]]).append_column("offset", [places[:, 1]])

    deal = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))
    fitted = (
        pieces.where(~whole).withColumn("pack", deal).groupBy("pack").applyInArrow(fit, f"{PIECES}, {sequence}")
    )
    own = F.lit(groups << 32) + F.monotonically_increasing_id()
    alone = pieces.where(whole).select("*", own.alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return fitted.unionByName(alone)


def packed_documents(spark, folder: str) -> DataFrame:
    """All documents of ``folder`` packed into sequences of 4096 ids."""
    return pack_documents(read_table(spark, folder, "documents"))
