"""Names the language of a document with a small recurrent network over its bytes.

A gated recurrent unit reads windows of the text forwards and another one backwards;
both states together label every position. A document's probabilities are the mean of
those at its letters. The network is trained here, by backpropagation through time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullion.llm.tables import read_table, remainder

WINDOW = 64
LETTER = re.compile(r"[^\W\d_]")
IS_LETTER = np.array([97 <= b <= 122 or b >= 128 for b in range(256)], np.float32)


def windows(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the lower-cased texts as rows of ``width``, and how many rows each text has."""
    data = [text.lower().encode("utf-8", "replace") for text in texts]
    counts = np.array([max(1, -(-len(d) // width)) for d in data])
    padded = b"".join(d.ljust(width * n) for d, n in zip(data, counts))
    return np.frombuffer(padded, np.uint8).reshape(-1, width), counts


class Reader:
    """One gated recurrent unit; states and gates are rows of ``units`` numbers by window."""

    def __init__(self, units: int, random: np.random.Generator):
        self.units = units
        self.inputs = (random.normal(size=(256, 3 * units)) * 0.3).astype(np.float32)
        self.loop = (random.normal(size=(3 * units, units)) / np.sqrt(units)).astype(np.float32)

    def read(self, steps: np.ndarray, states: np.ndarray, keep: list | None = None) -> None:
        """Puts the states after each row of ``steps`` (time, windows) into ``states``.

        ``keep`` gets what training needs. Every step works in the same few buffers:
        fresh memory would cost more time than the arithmetic.
        """
        n, state = self.units, np.zeros_like(states[0])
        half = np.repeat(np.array([0.5, 0.5, 1], np.float32), n)[:, None]
        table, loop = np.ascontiguousarray(self.inputs.T * half), self.loop * half
        seen, own = np.empty((2, 3 * n, steps.shape[1]), np.float32)
        gates, fresh, recalled = seen[: 2 * n], seen[2 * n :], own[2 * n :]
        for t, letters in enumerate(steps):
            np.take(table, letters, axis=1, out=seen, mode="clip")
            np.matmul(loop, state, out=own)
            # The logistic function of x is half of 1 + tanh(x / 2).
            gates += own[: 2 * n]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            hold, reset = gates[:n], gates[n:]
            kept = None if keep is None else recalled.copy()
            recalled *= reset
            fresh += recalled
            np.tanh(fresh, out=fresh)
            if keep is not None:
                keep.append((letters, state, hold.copy(), reset.copy(), kept, fresh.copy()))
            np.subtract(state, fresh, out=states[t])
            state = states[t]
            state *= hold
            state += fresh

    def backward(self, kept: list, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the inputs and of the loop, given those of the states."""
        n = self.units
        inputs, loop = np.zeros_like(self.inputs), np.zeros_like(self.loop)
        later, every = np.zeros_like(errors[0]), np.arange(256, dtype=np.uint8)
        for t in range(len(kept) - 1, -1, -1):
            letters, before, hold, reset, own, fresh = kept[t]
            error = errors[t] + later
            d_fresh = error * (1 - hold) * (1 - fresh**2)
            d_hold = error * (before - fresh) * hold * (1 - hold)
            d_reset = d_fresh * own * reset * (1 - reset)
            d_own = np.concatenate([d_hold, d_reset, d_fresh * reset])
            inputs += (letters == every[:, None]).astype(np.float32) @ np.concatenate([d_hold, d_reset, d_fresh]).T
            loop += d_own @ before.T
            later = error * hold + self.loop.T @ d_own
        return inputs, loop


class LanguageModel:
    """Labels each position of a text with one of ``names``."""

    def __init__(self, names: list[str], units: int = 6):
        random = np.random.default_rng(11)
        self.names = names
        self.readers = Reader(units, random), Reader(units, random)
        self.out = np.zeros((len(names), 2 * units + 1), np.float32)

    def _label(self, rows: np.ndarray, buffers: tuple, kept: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (time, language, window) of each position, and the states they come from."""
        ahead, units, n = np.ascontiguousarray(rows.T), self.readers[0].units, len(rows)
        both, shares = (buffer[:, :, :n] for buffer in buffers)
        self.readers[0].read(ahead, both[:, :units], kept[0])
        self.readers[1].read(ahead[::-1], both[::-1, units:], kept[1])
        np.matmul(self.out[:, :-1], both, out=shares)
        shares += self.out[:, -1:]
        np.clip(shares, -40, 40, out=shares)
        np.exp(shares, out=shares)
        shares /= shares.sum(axis=1, keepdims=True)
        return shares, both

    def _buffers(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        sizes = 2 * self.readers[0].units, len(self.names)
        return tuple(np.empty((WINDOW, size, count), np.float32) for size in sizes)

    def train(self, rows: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 256, rate: float = 0.02):
        """Adam on random batches of windows; every letter of a window bears the text's label."""
        random = np.random.default_rng(5)
        forward, backward = self.readers
        weights = [forward.inputs, forward.loop, backward.inputs, backward.loop, self.out]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        buffers = self._buffers(batch)
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(rows), batch)
            kept: tuple[list, list] = ([], [])
            shares, both = self._label(rows[chosen], buffers, kept)
            shares[:, labels[chosen], np.arange(batch)] -= 1
            errors = shares * IS_LETTER[rows[chosen].T][:, None] / (batch * 16)
            d_both = self.out[:, :-1].T @ errors
            n = forward.units
            d_out = np.concatenate(
                [np.einsum("tcb,tub->cu", errors, both), errors.sum(axis=(0, 2))[:, None]], axis=1
            )
            slopes = [
                *forward.backward(kept[0], d_both[:, :n]),
                *backward.backward(kept[1], d_both[::-1, n:]),
                d_out,
            ]
            pace = rate * min(1, 3 * (1 - step / (steps + 1)))
            for w, mean, square, slope in zip(weights, means, squares, slopes):
                slope = np.clip(slope, -1, 1)
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                w -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)

    def shares(self, texts: list[str], block: int = 2048) -> np.ndarray:
        """Each text's probabilities: the mean over the letters of the whole text."""
        rows, counts = windows(texts, WINDOW)
        sums, buffers = np.zeros((len(rows), len(self.names))), self._buffers(min(block, len(rows)))
        for start in range(0, len(rows), block):
            part = rows[start : start + block]
            labels, _ = self._label(part, buffers)
            labels *= IS_LETTER[part.T][:, None]
            sums[start : start + block] = labels.sum(axis=0).T
        totals = np.add.reduceat(sums, np.concatenate(([0], np.cumsum(counts)[:-1])))
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def sample_windows(docs: DataFrame, language_rows: int, text_windows: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Random windows of up to about ``language_rows`` documents of each language: names, rows, labels."""
    counts = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    names = sorted(counts)
    if not names:
        return names, np.zeros((0, WINDOW), np.uint8), np.zeros(0, np.int64)
    places = 1_000_000
    shares = docs.sparkSession.createDataFrame(
        [(name, min(places, max(1, places * language_rows // n))) for name, n in counts.items()],
        "lang string, share long",
    )
    chosen = docs.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(places)) < F.col("share"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                rows, _ = windows([text], WINDOW)
                random = np.random.default_rng(len(text))
                rows = rows[random.permutation(len(rows))[:text_windows]]
                yield pa.RecordBatch.from_pydict({"lang": [name], "rows": [rows.tobytes()]})

    picked = chosen.select("lang", "text").mapInArrow(pick, "lang string, rows binary").collect()
    rows = [np.frombuffer(row["rows"], np.uint8).reshape(-1, WINDOW) for row in picked]
    labels = np.repeat([names.index(row["lang"]) for row in picked], [len(r) for r in rows])
    return names, np.concatenate(rows), labels


def identify_languages(docs: DataFrame, language_rows: int = 1500, text_windows: int = 8) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document, from its whole text.

    Learns from documents with a text and a language whose crc32 of the id modulo 4 isn't 2,
    at most about ``language_rows`` of each language; the others are held out. A text that is
    null or has no letter is ``und`` with score 0, as is every text if there is nothing to
    learn from. Language, source and id are no inputs of a prediction.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False))
    known = texts.where(~held_out & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    names, rows, labels = sample_windows(known, language_rows, text_windows)
    model = LanguageModel(names)
    if len(rows):
        model.train(rows, labels)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ["und"] * batch.num_rows
            scores = np.zeros(batch.num_rows)
            texts = batch.column("text").to_pylist()
            at = [i for i, text in enumerate(texts) if text and LETTER.search(text)] if names else []
            for first in range(0, len(at), 500):
                part = at[first : first + 500]
                shares = model.shares([texts[i] for i in part])
                for i, row in zip(part, shares):
                    found[i], scores[i] = names[int(row.argmax())], row.max()
            columns = [batch.column("doc_id"), pa.array(found), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    predicted = texts.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_languages(spark, folder: str) -> DataFrame:
    """The predicted language of every document of ``folder``."""
    return identify_languages(read_table(spark, folder, "documents"))
