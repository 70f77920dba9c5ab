"""Ranked lexical search: which documents match a set of queries best, by exact integer scores.

The terms of the queries form a compact vocabulary. For a tile of it, the queries' term
weights and the documents' term impacts are dense matrices, and their product adds to the scores of
all pairs at once. The values are whole numbers in float64, exact as long as every sum in a
tile stays under 2**53; tiles are cut so that it does.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bullion.llm.tables import read_table, written

SCALE = 1_000  # steps of a term's weight and of an impact's saturation
IMPACT = 10**9 // SCALE  # no impact reaches more
LENGTH_SHARE = 25  # percent of the length norm that follows a document's length
SATURATION = 12

# Letters and digits as they are, A-Z as a-z, and every other ASCII character as a space.
FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
PIECE = 1 << 22  # bytes of text split into words at once


def term_counts(text: bytes | None) -> Counter:
    """How often each term occurs: runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z."""
    counts, start, text = Counter(), 0, (text or b"").translate(FOLDED)
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        counts.update(text[start:end].split())
        start = end
    return counts


class QueryTiles:
    """The queries' term weights in dense tiles of at most ``width`` terms."""

    def __init__(self, queries: list[Counter], weights: dict[bytes, int], width: int):
        self.count = len(queries)
        at = {term: i for i, term in enumerate(weights)}
        rows = [[] for _ in weights]
        for query, counts in enumerate(queries):
            for term, times in counts.items():
                if weights.get(term):
                    rows[at[term]].append((query, times * weights[term]))
        self.tiles, self._rows = [], rows
        first, sums = 0, np.zeros(self.count)
        for i, row in enumerate(rows):
            after = sums.copy()
            for query, value in row:
                after[query] += value
            if i > first and (i - first == width or after.max(initial=0) * IMPACT >= 2**53):
                self.tiles.append((first, i))
                first, after = i, np.zeros(self.count)
                for query, value in row:
                    after[query] += value
            sums = after
        self.tiles.append((first, len(rows)))

    def matrix(self, first: int, last: int) -> np.ndarray:
        """Queries by terms ``first`` to ``last``."""
        tile = np.zeros((self.count, last - first))
        for i, row in enumerate(self._rows[first:last]):
            for query, value in row:
                tile[query, i] = value
        return tile


class Best:
    """The ``k`` best documents of each query so far: by score, then by id, those without an id last."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))] * queries

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        """Takes in one tile's scores; rows that tie with the last place stay until ids decide."""
        held = self.found[query]
        least = max(1, held[0][-1] if len(held[0]) == self.k else 1)
        at = np.flatnonzero(scores >= least)
        if len(at) > self.k:
            at = at[scores[at] >= np.partition(scores[at], -self.k)[-self.k]]
        if len(at):
            scores, ids, missing = (np.concatenate(pair) for pair in zip(held, (scores[at], ids[at], missing[at])))
            order = np.lexsort((ids, missing, -scores))[: self.k]
            self.found[query] = scores[order], ids[order], missing[order]


def query_blocks(queries: DataFrame, block_bytes: int) -> Iterator[list]:
    """The queries in blocks of about ``block_bytes`` of text, each small enough to send to every task."""
    total = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    for k in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        if block:
            yield block


def search_block(counted: DataFrame, asked: list, totals: tuple[int, int], k: int, width: int, rows: int) -> DataFrame:
    """The ``k`` best documents of each query in one block; ``counted`` holds the documents' counts of its terms."""
    documents, words = totals
    frequency = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    queries = [term_counts(bytes(text)) for _, text in asked]
    vocabulary = list(dict.fromkeys(term for counts in queries for term in counts))
    weights = {
        term: math.floor(SCALE * math.log((2 * documents + 2) / (2 * frequency.get(i, 0) + 1)))
        for i, term in enumerate(vocabulary)
    }
    shared = counted.sparkSession.sparkContext.broadcast(QueryTiles(queries, weights, width))
    names = [item_id for item_id, _ in asked]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, best = shared.value, Best(len(names), k)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                ids, missing = part["doc_id"].fill_null(0).to_numpy(), part["doc_id"].is_null().to_numpy(False)
                norm = [100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // words for n in part["n_terms"].to_pylist()]
                sizes = part["terms"].value_lengths().to_numpy()
                of = np.repeat(np.arange(len(ids)), sizes)
                terms, times = part["terms"].flatten().to_numpy(), part["times"].flatten().to_numpy()
                impacts = SCALE * IMPACT * times // (SCALE * times + SATURATION * np.repeat(np.array(norm, np.int64), sizes))
                scores = np.zeros((len(names), len(ids)), np.int64)
                for first, last in tiles.tiles:
                    here = (terms >= first) & (terms < last)
                    dense = np.zeros((last - first, len(ids)))
                    dense[terms[here] - first, of[here]] = impacts[here]
                    scores += (tiles.matrix(first, last) @ dense).astype(np.int64)
                for query in range(len(names)):
                    best.add(query, scores[query], ids, missing)
        for query, (scores, ids, missing) in enumerate(best.found):
            if len(scores):
                asks = pa.array([query] * len(scores), pa.int32()), pa.array([names[query]] * len(scores), pa.int64())
                columns = [*asks, pa.array(ids, mask=missing), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["query", "item_id", "doc_id", "score"])

    found = counted.mapInArrow(search, "query int, item_id long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def ranked_search(
    docs: DataFrame, queries: DataFrame, k: int = 20, block_bytes: int = 1_000_000, width: int = 2_048, rows: int = 1_024
) -> DataFrame:
    """For each row of ``queries`` (item_id, text), the ``k`` documents with the highest scores above 0.

    A term counts the more, the fewer documents hold it; its occurrences in one document count
    less and less, and less in long documents. Ties go to the smaller doc_id, to rows without one last. Null or
    empty texts have no terms, match nothing and don't count as documents; rows that repeat an id are
    documents or queries of their own. The queries are handled in blocks of ``block_bytes``, so there may be any number;
    each block reads the documents once.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    asked = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in query_blocks(asked, block_bytes):
        vocabulary = dict.fromkeys(term for _, text in block for term in term_counts(text and bytes(text)))
        shared = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(vocabulary)})

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            places = shared.value
            for batch in batches:
                sums, terms, times = [], [], []
                for text in batch["text"]:
                    counts = term_counts(text.as_py())
                    held = counts.keys() & places.keys()
                    sums.append(counts.total())
                    terms.append([places[term] for term in held])
                    times.append([counts[term] for term in held])
                columns = [batch["doc_id"], pa.array(sums, pa.int64())]
                columns += [pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "times"])

        counted = written(texts.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, times array<long>"), "term-counts")
        counted = counted.where("n_terms > 0")
        totals = tuple(counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first())
        block = [(item_id, text or b"") for item_id, text in block]
        found = written(search_block(counted, block, totals, k, width, rows), "ranked-search")
        result = result.union(found)
        shared.unpersist()
    return result


def best_documents(spark, folder: str) -> DataFrame:
    """The 20 documents of ``folder`` that match each item of its ``benchmark`` best."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
