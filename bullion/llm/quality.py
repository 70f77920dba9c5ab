"""Scores how well-written a document is, from statistics of its whole text.

Random Fourier features turn ridge regression on the statistics into an approximate
Gaussian-kernel regression. Each partition of the labelled documents adds up its own
part of the normal equations, so only sums reach the driver. Isotonic regression then
turns the raw scores into shares of good documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullion.llm.tables import numbered, read_table, remainder, written
from bullion.llm.tokenizing import forget_words

MARKS = re.compile(r"[^\w\s]")
STATISTICS = 14


def statistics(text: str | None) -> list[float]:
    """Numbers that describe the whole text; all 0 if it is null or has no word."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * STATISTICS
    n, chars = len(words), len(text)
    distinct = set(words)
    lengths = np.fromiter(map(len, words), np.int64, n)
    lines = [line for line in text.split("\n") if line]
    marks = len(MARKS.findall(text))
    sentence_marks = text.count(".") + text.count(",")
    upper = sum(map(str.isupper, words))
    packed = len(zlib.compress(text.encode(), 1)) / len(text.encode())
    return [
        np.log1p(n),
        lengths.mean(),
        lengths.std(),
        len(distinct) / n,
        len(distinct) / np.sqrt(n),
        sum(a == b for a, b in zip(words, words[1:])) / n,
        (marks - sentence_marks) / chars,
        sentence_marks / n,
        upper / n,
        sum(map(str.isdigit, text)) / chars,
        len(set(lines)) / len(lines),
        np.log1p(chars / len(lines)),
        packed,
        text.count("|") / n,
    ]


def document_statistics(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """doc_id, the statistics of each document's text, and ``key`` if it is another column."""
    names = list(dict.fromkeys(["doc_id", key]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in batches:
            rows = [statistics(text.as_py()) for text in batch.column("text")]
            values = pa.array(rows, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), values], [*names, "statistics"])

    texts = docs.select(*(F.col(name).cast("long") for name in names), F.col("text").cast("string"))
    return texts.mapInArrow(measure, "".join(f"{name} long, " for name in names) + "statistics array<double>")


@dataclass(frozen=True)
class QualityModel:
    """What scoring needs: the scaling, the random features, their weights and the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    shares: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        rows = np.clip((rows - self.mean) / self.scale, -8, 8)
        waves = np.cos(rows @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.steps, self.shares)


def isotonic(steps: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing shares closest to ``good / count`` over ascending ``steps``.

    Neighbours that fall are pooled until none do; each pool gives one step at its mean.
    """
    pools: list[list[float]] = []
    for step, g, c in zip(steps, good, count):
        pools.append([step * c, g, c])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last)]
    at, good, count = np.array(pools).T
    return at / count, good / count


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy().reshape(-1, STATISTICS)


def fit_quality(
    labelled: DataFrame, waves: int = 256, width: float = 4.0, ridge: float = 1e-4, sample_rows: int = 200_000
) -> QualityModel | None:
    """Learns from rows of ``statistics`` and ``quality`` (0 or 1); None if there are none.

    At most about ``sample_rows`` rows are used, taken by a hash of their id. A fifth
    of them only calibrates.
    """
    total = labelled.count()
    if not total:
        return None
    places = 1_000_000
    share = min(places, max(1, places * sample_rows // total))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(places)) < share)
    chosen = written(chosen.select("doc_id", "statistics", "quality").coalesce(16), "quality")
    cells = [F.col("statistics")[i] for i in range(STATISTICS)]
    moments = chosen.agg(*map(F.mean, cells), *map(F.stddev_pop, cells)).first()
    if moments[0] is None:
        return None
    random = np.random.default_rng(7)
    model = QualityModel(
        mean=np.array(moments[:STATISTICS]),
        scale=np.maximum(np.array(moments[STATISTICS:]), 1e-6),
        frequencies=random.normal(size=(STATISTICS, waves)) / width,
        phases=random.uniform(0, 2 * np.pi, waves),
        weights=np.zeros(waves + 1),
        steps=np.zeros(1),
        shares=np.zeros(1),
    )
    size, calibrates = waves + 1, F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(5)) == 0

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            x = model.features(_rows(batch))
            total += x.T @ np.column_stack([x, batch.column("quality").to_numpy()])
        yield pa.RecordBatch.from_pydict({"sums": [total.ravel()]})

    # One row of sums from each of the 16 partitions at most.
    parts = chosen.where(~calibrates).mapInArrow(equations, "sums array<double>").collect()
    sums = np.sum([part["sums"] for part in parts], axis=0).reshape(size, size + 1)
    penalty = ridge * max(1.0, sums[-1, -2]) * np.eye(size)
    penalty[-1, -1] = 1e-9
    weights = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])
    model = QualityModel(**{**vars(model), "weights": weights})

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.round(model.raw(_rows(batch)), 3)
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column("quality")], ["raw", "quality"])

    calibration = chosen.where(calibrates).mapInArrow(bins, "raw double, quality int")
    binned = calibration.groupBy("raw").agg(F.sum("quality").alias("good"), F.count("*").alias("n"))
    table = np.array([tuple(row) for row in binned.orderBy("raw").collect()], float).reshape(-1, 3)
    if not len(table):
        table = np.array([[0.0, 0.0, 1.0], [1.0, 1.0, 1.0]])
    steps, shares = isotonic(*table.T)
    return QualityModel(**{**vars(model), "steps": steps, "shares": shares})


def score_quality(docs: DataFrame, labels: DataFrame, accept: float = 0.3, key: str = "doc_id") -> DataFrame:
    """``key``, held_out, score and predicted of every document.

    Labels count only for documents whose crc32 of the id modulo 5 isn't 0; the others
    are held out. Labels, language, source and id are no inputs of a score. Null labels
    are left out, of repeated ones the highest counts. A null or empty text is scored by
    its statistics, which are all 0. Without any label every score is 0.5.
    """
    measured = written(document_statistics(docs, key), "quality-statistics")
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    model = fit_quality(measured.where(~held_out).join(known, "doc_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_rows(batch)) if model else np.full(batch.num_rows, 0.5)
            columns = [*map(batch.column, names), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "score"])

    names = measured.columns[:-1]
    scored = measured.mapInArrow(score, "".join(f"{name} long, " for name in names) + "score double")
    predicted = (F.col("score") >= accept).cast("int")
    return scored.select(key, held_out.alias("held_out"), "score", predicted.alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, accept: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose text scores under ``accept``; each row is judged by its own text."""
    rows = numbered(docs, "quality-rows")
    bad = score_quality(rows, labels, accept, "_row").where("predicted = 0")
    return rows.join(bad, "_row", "left_anti").select(docs.columns)


def quality_scores(spark, folder: str) -> DataFrame:
    """A quality score for every document of ``folder``, learned from its ``labels``."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
