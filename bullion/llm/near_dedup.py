"""Groups documents whose word shingles nearly agree, found with HyperMinHash sketches.

The shingles of a document are dealt into 128 buckets. Each bucket keeps its smallest
hash as a leading-zero count and a few mantissa bits: two bytes. Documents that share
a band of four registers are candidates; the sketches' similarity, corrected for chance
collisions, rules out the hopeless ones, and full shingle sets decide the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullion.llm.graph import components
from bullion.llm.tables import likely, numbered, read_table, written
from bullion.llm.tokenizing import forget_words

BUCKETS, BAND = 128, 4
MANTISSA = 10
# Two different minima share a leading-zero count and 10 mantissa bits about this often.
COLLISION = 2.0 ** -(MANTISSA + 1)
NO_SHINGLE = 0


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the ``words``-word shingles; ASCII letters count in lower case.

    Fewer words make one shingle together; a text without words has none.
    """
    import xxhash

    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    total = np.full(len(parts) - size + 1, size, np.uint64)
    for i in range(size):
        total = (total ^ hashes[i : len(hashes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The 128 registers of a shingle set; ``NO_SHINGLE`` marks an empty bucket."""
    mixed = shingles * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    least = np.full(BUCKETS, np.iinfo(np.uint64).max)
    values = mixed >> np.uint64(7)  # 57 bits
    np.minimum.at(least, (mixed & np.uint64(BUCKETS - 1)).astype(np.int64), values)
    filled = least < np.uint64(1 << 57)
    bits = np.frexp(np.where(filled, least, 1).astype(np.float64))[1]  # bits from the first one on
    shift = np.maximum(bits - 1 - MANTISSA, 0).astype(np.uint64)
    mantissa = (least >> shift) & np.uint64((1 << MANTISSA) - 1)
    registers = ((58 - bits).astype(np.uint64) << np.uint64(MANTISSA)) + mantissa + np.uint64(1)
    return np.where(filled, registers, NO_SHINGLE).astype(np.uint16)


def similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of a sketch to each row of ``others``, less chance collisions."""
    used = (one != NO_SHINGLE) | (others != NO_SHINGLE)
    equal = ((one == others) & used).sum(axis=1)
    used = np.maximum(used.sum(axis=1), 1)
    return (equal / used - COLLISION) / (1 - COLLISION)


def _binary(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())


def document_sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the whole set, and the registers."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        forget_words()
        for batch in batches:
            sets = [shingle_set(text.as_py(), words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    _binary([xxhash.xxh3_128_digest(s.tobytes()) for s in sets]),
                    _binary([sketch(s).tobytes() for s in sets]),
                ],
                ["doc_id", "n_shingles", "fingerprint", "registers"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(measure, "doc_id long, n_shingles long, fingerprint binary, registers binary")


def band_rows(sketches: DataFrame) -> DataFrame:
    """One row for each document and band that isn't empty: band key and doc_id."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, BUCKETS)
            bands = np.ascontiguousarray(rows).view(np.uint64)
            place = np.arange(1, bands.shape[1] + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)
            keys = (bands ^ place) * np.uint64(0x9E3779B97F4A7C15)
            keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            row, band = np.nonzero(bands)
            ids = batch.column("doc_id").to_numpy()[row]
            yield pa.RecordBatch.from_arrays([pa.array(keys[row, band].view(np.int64)), pa.array(ids)], ["key", "doc_id"])

    return sketches.select("doc_id", "registers").mapInArrow(cut, "key long, doc_id long")


def shared_enough(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` of their union or more."""
    # Of two sets in a row, sorted, each shared shingle makes one pair of equal neighbours.
    both = np.concatenate([one, other])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def full_sets(docs: DataFrame, needed: DataFrame, words: int) -> DataFrame:
    """doc_id and all shingles of the documents that ``needed`` names."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), words).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _binary(found)], ["doc_id", "shingles"])

    needed = written(needed.select("doc_id").distinct(), "near-needed")
    texts = likely(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), needed, "doc_id")
    texts = texts.join(needed, "doc_id", "left_semi")
    return written(texts.mapInArrow(sets, "doc_id long, shingles binary"), "near-sets")


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets share ``percent`` of their union or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(batch.column("one"), batch.column("other"))
            linked = [shared_enough(*(np.frombuffer(x.as_buffer(), np.uint64) for x in two), percent) for two in sets]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    pairs = written(pairs, "near-pairs")
    full = full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), words)
    left = full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one"))
    right = full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other"))
    return written(pairs.join(left, "a").join(right, "b").mapInArrow(compare, "a long, b long"), "near-links")


def hopeful(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` whose sketches don't rule out a similarity that counts."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, BUCKETS)
                for c in ("one", "other")
            )
            yield batch.select(["a", "b"]).filter(pa.array(similarity(one, other) >= least))

    left = sketches.select(F.col("doc_id").alias("a"), F.col("registers").alias("one"))
    right = sketches.select(F.col("doc_id").alias("b"), F.col("registers").alias("other"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(judge, "a long, b long").distinct()


GROUP = ["key", "low", "high"]


def by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows in a row with equal ``GROUP`` columns, which come first."""
    current, rows = None, []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[:3] != current:
                if len(rows) > 1:
                    yield current, rows
                current, rows = row[:3], []
            rows.append(row[3:])
    if len(rows) > 1:
        yield current, rows


def open_blocks(rows: DataFrame, sketches: DataFrame, least: float, block: int) -> DataFrame:
    """Which documents still have to meet: ``GROUP``, doc_id, component and whether of the first block.

    ``rows`` has key, doc_id and component. Where documents of different components share a key, they
    are dealt into blocks of about ``block``, and each two blocks make a group. A document stays in a
    group only if its sketch gives hope of a link there that no earlier band of the two has given.
    """
    spread = rows.groupBy("key").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n")
    )
    spread = spread.where("least < most").selectExpr("key", f"cast(ceil(n / {block}) as int) blocks")
    dealt = rows.join(spread, "key").withColumn("own", F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)"))
    dealt = dealt.withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)"))).selectExpr(
        "key", "least(own, with) low", "greatest(own, with) high", "own <= with first", "doc_id", "component"
    )

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, group in by_group(batches):
            registers = np.frombuffer(b"".join(row[3] for row in group), np.uint16).reshape(-1, BUCKETS)
            component, bands = np.array([row[2] for row in group]), registers.view(np.uint64)
            shared = np.flatnonzero((bands == bands[0]).all(axis=0) & (bands[0] != 0))
            if not len(shared):  # two bands met under one key by chance
                continue
            hope = np.zeros(len(group), bool)
            for i in range(len(group)):
                at = i + 1 + np.flatnonzero(component[i + 1 :] != component[i])
                at = at[similarity(registers[i], registers[at]) >= least]
                equal = (bands[at, : shared[0] + 1] == bands[i, : shared[0] + 1]) & (bands[i, : shared[0] + 1] != 0)
                at = at[equal.argmax(axis=1) == shared[0]]
                hope[at] = True
                hope[i] |= len(at) > 0
            left = [(*key, *row[:3]) for row, stays in zip(group, hope) if stays]
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*left), types)], names)

    names = [*GROUP, "first", "doc_id", "component"]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int64()]
    dealt = dealt.join(sketches.select("doc_id", "registers"), "doc_id").select(*names, "registers")
    schema = "key long, low int, high int, first boolean, doc_id long, component long"
    return dealt.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(sift, schema)


def remaining_links(
    rows: DataFrame, sketches: DataFrame, docs: DataFrame, words: int, percent: int, least: float, block: int = 500
) -> DataFrame:
    """Links (a, b) that join the components of documents which share a band but no component yet.

    Full sets are compared within groups of bounded size. A link is left out only if others of its
    group already join the two documents.
    """
    left = written(open_blocks(rows, sketches, least, block), "near-open")
    sets = full_sets(docs, left, words)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, group in by_group(batches):
            first, ids = np.array([row[0] for row in group]), [row[1] for row in group]
            component = np.array([row[2] for row in group])
            sets = [np.frombuffer(row[3], np.uint64) for row in group]
            sizes, links = np.array([len(s) for s in sets]), []
            for i in range(len(group)):
                apart = component != component[i]
                apart[: i + 1] = False
                if key[1] != key[2]:
                    apart &= first != first[i]
                apart &= 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
                for j in np.flatnonzero(apart):
                    if component[j] != component[i] and shared_enough(sets[i], sets[j], percent):
                        links.append((ids[i], ids[j]))
                        component[component == component[j]] = component[i]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])

    met = left.join(sets, "doc_id").select(*GROUP, "first", "doc_id", "component", "shingles")
    met = met.repartition(*GROUP).sortWithinPartitions(*GROUP)
    return written(met.mapInArrow(join, "a long, b long"), "near-links")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents are linked if their sets of ``words``-word shingles share at least ``percent`` of
    their union; component_id is the smallest doc_id reachable over links, and kept marks the
    document that bears it. Null texts and texts without words have an empty set and no links.
    Rows that share a doc_id count as one document; rows without one stay alone, with a null
    component_id. An empty table gives no rows.
    """
    sketches = written(document_sketches(docs, words), "near-sketches")
    filled = sketches.where("doc_id is not null and n_shingles > 0")
    # Equal sets are settled here: only the first document of each goes on.
    equal = filled.groupBy("fingerprint").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last"))
    firsts = filled.join(equal.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi")
    copies = filled.join(equal.where("a < last").select("fingerprint", "a"), "fingerprint")
    links = copies.where("a < doc_id").select("a", F.col("doc_id").alias("b"))
    least = percent / 100 - 0.2
    rows = written(band_rows(firsts), "near-bands")
    leaders = rows.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last")
    # Most bands belong to one document alone; only shared ones go on.
    leaders = written(leaders.select("key", "a"), "near-leaders")
    rows = written(likely(rows, leaders, "key").join(leaders, "key"), "near-shared")
    stars = rows.where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    links = links.union(confirmed(hopeful(stars, firsts, least), docs, words, percent))
    found = components(links).withColumnRenamed("node", "doc_id")
    labelled = rows.drop("a").join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    rest = remaining_links(labelled, firsts, docs, words, percent, least)
    chains = found.select(F.col("component").alias("a"), F.col("doc_id").alias("b"))
    found = components(chains.union(rest)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return sketches.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the first row by doc_id left of each group of near duplicates.

    Rows are compared by their texts, also if their ids are null or repeated.
    """
    rows = numbered(docs, "near-rows")
    gone = near_duplicates(rows.withColumn("doc_id", F.col("_row")), words, percent).where("not kept")
    return rows.join(gone.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(docs.columns)


def document_groups(spark, folder: str) -> DataFrame:
    """Groups of documents of ``folder`` that share 85 percent of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)
