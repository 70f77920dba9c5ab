"""Finds passages of test items in documents, allowing for small edits.

Pigeonhole: an item split into one piece more than the edits allowed keeps at least
one piece whole in any copy of it. Exact hits of pieces, found for all items in one
scan of a text, name the places to look at; Myers' bit-parallel distance decides.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from bullion.llm.tables import numbered, read_table

NOT_LETTERS = re.compile(r"[\W_]+")
# Letters of scripts that put no blanks between words, such as Thai, Chinese and Japanese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\uabff\uf900-\ufaff\U00020000-\U0003ffff]")


def normalized(text: str | None) -> str:
    """Lower-case letters and digits, one blank between words: layout and marks don't hide a copy."""
    return NOT_LETTERS.sub(" ", (text or "").lower()).strip()


def tells_enough(item: str | None, least_bytes: int) -> bool:
    """Whether finding ``item`` proves anything; bytes weigh a Chinese character like three Latin letters."""
    return len(normalized(item).encode("utf-8", "replace")) >= least_bytes


def cuts_word(text: str, at: int) -> bool:
    """Whether a word of ``text`` goes on across the position ``at``."""
    return 0 < at < len(text) and " " not in text[at - 1 : at + 1] and not UNSPACED.search(text[at - 1 : at + 1])


def best_match(pattern: str, text: str, budget: int) -> tuple[int, int] | None:
    """The least edit distance of ``pattern`` to any part of ``text``, with that part's end.

    None if it is over ``budget``. Each character of ``text`` updates the whole column
    of the distance table at once, held as the bits of two integers.
    """
    m = len(pattern)
    masks: dict[str, int] = {}
    for i, letter in enumerate(pattern):
        masks[letter] = masks.get(letter, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, distance, best = full, 0, m, (budget + 1, -1)
    for at, letter in enumerate(text):
        equal = masks.get(letter, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up = minus | (full & ~(diagonal | plus))
        down = plus & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
        if distance < best[0]:
            best = distance, at + 1
    return best if best[0] <= budget else None


class ItemFinder:
    """Searches texts for the items of one block of the test set."""

    def __init__(self, items: list[Row], edit_share: float, least_chars: int, least_bytes: int = 20):
        import ahocorasick

        self._items, pieces = [], {}
        for item in items:
            text = normalized(item["text"])
            if not tells_enough(text, least_bytes):
                continue
            short = len(text) < least_chars
            budget = 0 if short else int(len(text) * edit_share)
            number = len(self._items)
            self._items.append((item["item_id"], text, budget, short))
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((number, start))
        self._pieces = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self._pieces.add_word(piece, (len(piece), owners))
        if pieces:
            self._pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """Each item found in ``text``, with its least number of edits."""
        text = normalized(text)
        if not self._items or not text:
            return []
        starts: dict[int, set[int]] = {}
        for end, (length, owners) in self._pieces.iter(text):
            for number, offset in owners:
                if self._items[number][3] and (cuts_word(text, end + 1 - length) or cuts_word(text, end + 1)):
                    continue
                starts.setdefault(number, set()).add(end + 1 - length - offset)
        found = []
        for number, places in starts.items():
            item_id, item, budget, _ = self._items[number]
            best, first, last = None, None, None
            for place in [*sorted(places), None]:  # places close together share one look
                if first is not None and (place is None or place > last + len(item)):
                    near = text[max(0, first - budget) : last + len(item) + budget]
                    match = (0, 0) if item in near else best_match(item, near, budget)
                    best = min(filter(None, (best, match)), default=None)
                    first = None
                if place is not None:
                    first, last = place if first is None else first, place
            if best:
                found.append((item_id, best[0]))
        return found


def item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """The distinct items in blocks of about ``block_bytes``, each small enough to send to every task."""
    items = benchmark.select("item_id", "text").where(F.length("text") > 0).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    for k in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.05,
    least_chars: int = 40,
    least_bytes: int = 20,
    block_bytes: int = 4_000_000,
) -> DataFrame:
    """One row for each document and test item it holds: doc_id, item_id, edits.

    Letters' case, punctuation and layout don't count. Up to ``edit_share`` of an
    item's characters may have been edited; items under ``least_chars`` characters have to
    appear exactly, as whole words. Items under ``least_bytes`` bytes are too common to prove
    anything and are left out; a warning in the log gives their number. Null or empty texts hold nothing,
    as do all documents if the test set is empty. Repeated rows give repeated results.
    The test set is handled in blocks, so it may be of any size.
    """
    schema, found = "doc_id long, item_id long, edits int", None
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    left_out = 0
    for items in item_blocks(benchmark, block_bytes):
        left_out += sum(not tells_enough(item["text"], least_bytes) for item in items)
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(shared.value, edit_share, least_chars, least_bytes)
            for batch in batches:
                rows = [
                    (doc_id, *match)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for match in finder.find(text.as_py())
                ]
                if rows:
                    ids, item_ids, edits = zip(*rows)
                    arrays = [pa.array(ids, pa.int64()), pa.array(item_ids, pa.int64()), pa.array(edits, pa.int32())]
                    yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "item_id", "edits"])

        block = texts.mapInArrow(search, schema)
        found = block if found is None else found.unionByName(block)
    if left_out:
        logging.getLogger(__name__).warning("%d test items are too short to search for", left_out)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that hold a test item; each row is judged by its own text."""
    rows = numbered(docs, "leak-rows")
    leaks = find_leaks(rows.withColumn("doc_id", F.col("_row")), benchmark, **options)
    leaks = leaks.select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(leaks, "_row", "left_anti").select(docs.columns)


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """The items of ``benchmark`` found in the documents of ``folder``."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
