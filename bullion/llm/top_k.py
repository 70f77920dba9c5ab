"""Exact top-k search by inner product, with the threshold algorithm.

Each dimension of a block of candidates is a list sorted by value. A query reads the
lists from their better ends in step, scores the rows it meets, and stops as soon as
no unread row can beat the k-th best score so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bullion.llm.tables import read_table, written


class SortedLists:
    """A block of candidate rows with one sorted list of row numbers for each dimension."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray):
        self.rows, self.ids = rows, ids
        self._lists = np.argsort(rows.T, axis=1)
        self._values = np.take_along_axis(rows.T, self._lists, axis=1)

    def _best(self, at: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        if len(at) > k:
            good = scores >= np.partition(scores, -k)[-k]
            at, scores = at[good], scores[good]
        order = np.lexsort((self.ids[at], -scores))[:k]
        return at[order], scores[order]

    def _read(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """The best rows by the threshold algorithm, which stops at the latest when it has met every row."""
        n, up, down = len(self.rows), query > 0, query < 0
        met, scores = np.zeros(n, bool), np.full(n, -np.inf, self.rows.dtype)
        before, depth = 0, min(k, n)
        while True:
            seen = met.copy()
            met[self._lists[up, n - depth : n - before]] = True
            met[self._lists[down, before:depth]] = True
            if depth == n:  # a query of zeros reads no list
                met[:] = True
            new = np.flatnonzero(met & ~seen)
            scores[new] = self.rows[new] @ query
            if own >= 0:
                scores[own] = -np.inf
            # No row below this depth in every list can score more than the values there add up to.
            bound = query[up] @ self._values[up, n - depth] + query[down] @ self._values[down, depth - 1]
            if met.all() or bound < np.partition(scores, -k)[-k]:
                at = np.flatnonzero(scores > -np.inf)
                return self._best(at, scores[at], k)
            before, depth = depth, min(n, 2 * depth)

    def search(self, queries: np.ndarray, own: list[int], k: int):
        """Yields each query's number, its ``k`` best rows and their scores, ties to smaller ids.

        ``own`` is the row number of each query itself, or -1.
        """
        for i, query in enumerate(queries):
            yield i, *self._read(query, k, own[i])


def top_k(
    vectors: DataFrame, every: int = 20, k: int = 20, scale: int = 64, candidates: int = 16_384, queries: int = 2_048
) -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``k`` others with the highest scores.

    A component x counts as floor(scale * x), and the score is the integer inner product;
    it is exact while it stays under 2**53. Rows with a null id or vector, or with a null or
    non-finite component, take no part, and vectors of different lengths aren't compared.
    Rows that repeat an id are rows of their own: each is a query, and a candidate for the other.
    Queries and candidates meet in blocks of bounded size.
    """
    finite = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('inf'))"
    whole = f"transform(embedding, x -> cast(floor({scale} * cast(x as double)) as double))"
    rows = vectors.where(finite).select(
        F.col("vec_id").cast("long"), F.expr(whole).alias("vector"), F.monotonically_increasing_id().alias("row")
    )
    rows = written(rows.withColumn("size", F.size("vector")), "top-k")
    chosen = rows.where(F.col("vec_id") % every == 0)
    left, right = chosen.count() // queries + 1, rows.count() // candidates + 1
    deal = F.xxhash64("row")
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(left - 1)))
    asked = chosen.withColumn("q", F.pmod(deal, F.lit(left)).cast("int"))
    asked = asked.withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(right - 1))))
    # Columns of their own: otherwise a step that reads fewer of them takes them from the candidates too.
    offered = rows.select(*(F.col(name).alias(name) for name in rows.columns))
    offered = offered.withColumn("c", F.pmod(deal, F.lit(right)).cast("int")).withColumn("q", all_blocks)

    def meet(ask: pa.Table, offer: pa.Table) -> pa.Table:
        found = []
        if ask.num_rows and offer.num_rows:
            size = ask["size"][0].as_py()
            ids = offer["vec_id"].to_numpy()
            table = offer["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
            asks = ask["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
            if np.abs(table).max() * np.abs(asks).max() * size < 2**24:
                table, asks = table.astype(np.float32), asks.astype(np.float32)
            places = {row: i for i, row in enumerate(offer["row"].to_pylist())}
            names, numbers = ask["vec_id"].to_pylist(), ask["row"].to_pylist()
            own = [places.get(row, -1) for row in numbers]
            for i, at, scores in SortedLists(table, ids).search(asks, own, k):
                found += [(names[i], numbers[i], int(v), int(s)) for v, s in zip(ids[at], scores)]
        columns = list(zip(*found)) or [()] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "query_row", "vec_id", "score"])

    by = "size", "q", "c"
    met = asked.groupBy(*by).cogroup(offered.groupBy(*by))
    met = met.applyInArrow(meet, "query_id long, query_row long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector of ``folder``'s ``embeddings``."""
    return top_k(read_table(spark, folder, "embeddings"))
