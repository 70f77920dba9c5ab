"""Removes byte strings that an earlier document already holds, found in suffix arrays.

Which texts can share a string of the given width is settled by anchors: the byte group
with the smallest hash in each window of that width. Equal windows have equal anchors, so
only the stretches around anchors that several documents hold need sorting. Stretches with
one anchor meet in one task, which sorts their suffixes by Lyndon grouping, and neighbours
in that order with a common prefix of full width are the repeated strings.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullion.llm.tables import read_table, written

ANCHOR = 32  # bytes; longer ones meet by chance less often, but cut texts into more stretches
# A stretch: ``count`` windows in a row with one anchor. ``tag`` tells rows that share a doc_id apart.
STRETCH = np.dtype([("key", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("count", "<u4"), ("tag", "<u2")])
CUT = np.dtype([("doc", "<i8"), ("start", "<u4"), ("end", "<u4"), ("tag", "<u2")])
DOC = np.dtype([("doc", "<i8"), ("length", "<i8"), ("known", "?")])
PACKED = "part long, data binary"


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The suffixes of ``text`` (small integers) in order, in linear time and without recursion.

    First, suffixes are grouped by their longest Lyndon prefix. Groups start as equal first
    letters and are handled from the last to the first: each member points to the closest
    earlier suffix of a smaller group, and suffixes pointed at move into a group of their own
    behind the one they leave, later the more pointers they get. Then one pass over the
    groups puts every suffix in its place, following the same pointers.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    order = np.argsort(text, kind="stable")
    place, group, size = np.empty(n, np.int64), np.empty(n, np.int64), np.zeros(n + 1, np.int64)
    place[order] = np.arange(n)
    # A group is known by its first place in ``order``; size tells how many it holds.
    firsts = np.flatnonzero(np.diff(text[order], prepend=-1))
    size[firsts] = np.diff(firsts, append=n)
    group[order] = np.repeat(firsts, size[firsts])
    order, place, group, size = order.tolist(), place.tolist(), group.tolist(), size.tolist()
    before = [-1] * n
    end = n
    while end > 0:
        start = group[order[end - 1]]
        members = order[start:end]
        pointed: dict[int, int] = {}
        for i in sorted(members):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        end = start
        if not pointed:
            continue
        by_count: dict[int, list[int]] = {}
        for j, count in pointed.items():
            by_count.setdefault(count, []).append(j)
        for count in sorted(by_count, reverse=True):
            moved: dict[int, list[int]] = {}
            for j in by_count[count]:
                moved.setdefault(group[j], []).append(j)
            for old, members in moved.items():
                left = size[old] - len(members)
                if not left:
                    continue
                new = old + left
                for k, j in enumerate(members):  # to the end of the old group's places
                    here, there = place[j], new + k
                    if here != there:
                        other = order[there]
                        order[here], order[there] = other, j
                        place[other], place[j] = here, there
                for j in order[new : new + len(members)]:
                    group[j] = new
                size[old], size[new] = left, len(members)
    result, free, placed = [0] * n, list(range(n)), [False] * n
    for at in range(-1, n):
        i = (result[at] if at >= 0 else n) - 1
        while i >= 0 and not placed[i]:
            result[free[group[i]]] = i
            free[group[i]] += 1
            placed[i] = True
            i = before[i]
    return np.array(result)


def keep_freed_memory() -> None:
    """Has the C library keep the memory of middle-sized arrays for the next ones.

    It takes the size of the largest block freed so far as its measure. Getting such
    memory anew from the system for each step would take longer than the steps.
    """
    np.ones(31_000_000, np.uint8)


def pack(rows: np.ndarray) -> bytes:
    """``rows`` byte column by byte column, compressed: most columns hardly vary."""
    return squeezed(np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), -1).T.tobytes())


def unpack(data: list[bytes], kind: np.dtype) -> np.ndarray:
    parts = [np.frombuffer(unsqueezed(d), np.uint8).reshape(kind.itemsize, -1).T for d in data]
    return np.ascontiguousarray(np.concatenate(parts)).view(kind).ravel() if parts else np.zeros(0, kind)


def squeezed(data: bytes) -> bytes:
    import zstandard

    return zstandard.compress(data, 1)


def unsqueezed(data: bytes) -> bytes:
    import zstandard

    return zstandard.decompress(data)


def dealt(rows: np.ndarray, part: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """``rows`` packed by the part each belongs to."""
    order = np.argsort(part, kind="stable")
    rows, part = rows[order], part[order]
    edges = np.flatnonzero(np.diff(part)) + 1
    for chunk in np.split(np.arange(len(rows)), edges) if len(rows) else []:
        yield int(part[chunk[0]]), pack(rows[chunk])


def part_count(texts: DataFrame) -> int:
    """How many parts to deal texts and anchors into.

    Each part sends packets to all others, so their number is the square of this one. It grows
    with the root of the input, which keeps packets at one size, until parts would pass 64 MB.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + max(math.isqrt(size // 40_000), size // 64_000_000)


def packed_texts(texts: DataFrame, parts: int) -> DataFrame:
    """The documents packed by part: shuffling them compressed takes less than half the room."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            docs = np.zeros(len(ids), DOC)
            docs["doc"], docs["known"] = ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_valid().to_numpy(False)
            data = [text.as_py().encode("utf-8", "replace") for text in batch.column("text")]
            docs["length"] = [len(text) for text in data]
            part = doc_part(docs["doc"], parts)
            order = np.argsort(part, kind="stable")
            out = []
            for rows in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []:
                head = docs[rows].tobytes()
                out.append((int(part[rows[0]]), squeezed(len(rows).to_bytes(8, "little") + head + b"".join([data[i] for i in rows]))))
            yield _batch(out)

    return texts.mapInArrow(place, PACKED)


def opened_texts(packed: pa.Table) -> Iterator[tuple[int | None, bytes]]:
    """doc_id and text of each document in ``packed``."""
    for data in packed["data"]:
        data = unsqueezed(data.as_buffer())
        count = int.from_bytes(data[:8], "little")
        docs = np.frombuffer(data, DOC, count, 8)
        ends = (8 + docs.nbytes + np.cumsum(docs["length"])).tolist()
        for doc, known, start, end in zip(docs["doc"].tolist(), docs["known"].tolist(), [8 + docs.nbytes, *ends], ends):
            yield doc if known else None, data[start:end]


def doc_part(doc: np.ndarray, parts: int) -> np.ndarray:
    mixed = doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)


def tag(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=2).digest(), "little")


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position of ``data`` on."""
    # Hashes of 1, 2, 4, 8, 16 and then 32 bytes from each position on.
    base = 0x100000001B3
    hashes = data.astype(np.uint64) + np.uint64(1)
    for size in (1, 2, 4, 8, 16):
        hashes = hashes[:-size] * np.uint64(pow(base, size, 1 << 64)) + hashes[size:]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def stretches(texts: list[bytes], docs: list[int], width: int) -> np.ndarray:
    """The stretches of all ``texts`` at least ``width`` bytes long."""
    lengths = np.array([len(text) for text in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < width:
        return np.zeros(0, STRETCH)
    hashes = anchor_hashes(data)
    least, span = hashes, width - ANCHOR + 1
    size = 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < span:
        least = np.minimum(least[: size - span], least[span - size :])
    ends = np.cumsum(lengths)
    row = np.repeat(np.arange(len(texts)), lengths)[: len(least)]
    at = np.flatnonzero(np.arange(len(least)) + width <= ends[row])
    key, row = least[at], row[at]
    new = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (row[1:] != row[:-1])))) if len(at) else at
    out = np.zeros(len(new), STRETCH)
    out["key"], out["doc"] = key[new], np.array(docs, np.int64)[row[new]]
    out["start"] = at[new] - (ends - lengths)[row[new]]
    out["count"] = np.diff(np.concatenate((new, [len(at)])))
    out["tag"] = np.array([tag(text) for text in texts])[row[new]]
    return out


def held_before(texts: list[bytes], docs: np.ndarray, width: int) -> list[np.ndarray]:
    """For each window of each text, the smallest of ``docs`` among the texts that hold it."""
    lengths = np.array([len(text) for text in texts])
    # Letters from 1 on; a 0 ends each text, so that no window reaches into the next.
    data = np.frombuffer(b"".join(text + b"\0" for text in texts), np.uint8).astype(np.int16) + 1
    starts = np.cumsum(lengths + 1) - lengths - 1
    data[starts + lengths] = 0
    row = np.repeat(np.arange(len(texts)), lengths + 1)
    order = suffix_array(data)
    order = order[order + width <= (starts + lengths)[row[order]]]
    views = np.lib.stride_tricks.sliding_window_view(data.astype(np.uint8), width)
    new = np.concatenate(([True], (views[order[1:]] != views[order[:-1]]).any(axis=1)))
    groups = np.flatnonzero(new)
    least = np.minimum.reduceat(docs[row[order]], groups)[np.cumsum(new) - 1]
    result = np.zeros(len(data), np.int64)
    result[order] = least
    return [result[start : start + length - width + 1] for start, length in zip(starts, lengths)]


def with_partners(texts: list[bytes], keys: np.ndarray, width: int) -> np.ndarray:
    """Which of the distinct ``texts`` may share a window with another one of the same key.

    A window that two texts share holds their anchor, and at least half of its other bytes lie on
    one side of it. So texts that agree with no other text on that many bytes next to the anchor,
    on either side, have no partner and need no sorting.
    """
    lengths = np.array([len(text) for text in texts])
    ends = np.cumsum(lengths)
    row = np.repeat(np.arange(len(texts)), lengths)
    hashes = anchor_hashes(np.frombuffer(b"".join(texts), np.uint8))
    row = row[: len(hashes)]
    found = np.flatnonzero(hashes == keys[row])
    row = row[found]
    at, half = found - (ends - lengths)[row], (width - ANCHOR + 1) // 2
    beside: dict[tuple, int] = {}
    paired = np.zeros(len(texts), bool)
    for i, key, start in zip(row.tolist(), keys[row].tolist(), at.tolist()):
        text, stop = texts[i], start + ANCHOR
        sides = []
        if start >= half:
            sides.append((key, 0, text[start - half : start]))
        if stop + half <= len(text):
            sides.append((key, 1, text[stop : stop + half]))
        for side in sides:
            other = beside.setdefault(side, i)
            if other != i:
                paired[i] = paired[other] = True
    return paired


def repeated_cuts(rows: np.ndarray, texts: list[bytes], width: int, most: int = 10_000) -> Iterator[np.ndarray]:
    """Where stretches hold windows of an earlier document, for stretches that are sorted by key.

    About ``most`` bytes are sorted at a time, which keeps the sort within the processor's cache.
    Equal stretches are sorted once, for the earliest document that has them. Where all stretches
    with a key are equal, or one differs from all others beside the anchor, none is: that document is
    the first to hold each of their windows.
    """
    at, keys, docs = 0, rows["key"].tolist(), rows["doc"].tolist()
    while at < len(rows):
        distinct: dict[bytes, int] = {}
        number, first, owner_key, total, size = [], [], [], at, 0
        while total < len(rows) and (size < most or keys[total] == keys[total - 1]):
            text = texts[total]
            i = distinct.setdefault(text, len(distinct))
            if i == len(first):
                first.append(docs[total])
                owner_key.append(keys[total])
                if i and owner_key[i - 1] == keys[total]:
                    size += len(text)
            elif docs[total] < first[i]:
                first[i] = docs[total]
            number.append(i)
            total += 1
        change = np.diff(np.array(owner_key, np.uint64)) != 0
        alone = np.concatenate(([True], change)) & np.concatenate((change, [True]))
        compared = np.flatnonzero(~alone)
        unlike = list(distinct)
        if len(compared):
            compared = compared[with_partners([unlike[i] for i in compared], np.array(owner_key, np.uint64)[compared], width)]
        held = [np.full(len(text) - width + 1, doc) for text, doc in zip(distinct, first)]
        if len(compared):
            found = held_before([unlike[i] for i in compared], np.array(first)[compared], width)
            for i, least in zip(compared, found):
                held[i] = least
        part, number = rows[at:total], np.array(number)
        counts = np.array([len(h) for h in held])
        flat, begin = np.concatenate(held), np.cumsum(counts) - counts
        counts = counts[number]
        owner = np.repeat(np.arange(len(part)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        gone = np.flatnonzero(flat[begin[number[owner]] + offset] < part["doc"][owner])
        owner, offset = owner[gone], offset[gone]
        if len(gone):
            edge = (np.diff(owner) != 0) | (np.diff(offset) != 1)
            new, last = np.concatenate(([True], edge)), np.concatenate((edge, [True]))
            cuts = np.zeros(int(new.sum()), CUT)
            cuts["doc"], cuts["tag"] = part["doc"][owner[new]], part["tag"][owner[new]]
            cuts["start"] = part["start"][owner[new]] + offset[new]
            cuts["end"] = part["start"][owner[last]] + offset[last] + width
            yield cuts
        at = total


def _batch(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
    parts, data = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(data, pa.binary())], ["part", "data"])


def shared_stretches(texts: DataFrame, width: int, parts: int) -> DataFrame:
    """The stretches whose anchor several documents hold, packed by the part their document is in."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_freed_memory()
        waiting, count = [], 0
        for batch in batches:
            docs, data, size = [], [], 0
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py().encode("utf-8", "replace")
                if len(text) >= width:
                    docs.append(doc)
                    data.append(text)
                    size += len(text)
                if size > 250_000:
                    waiting.append(stretches(data, docs, width))
                    count += len(waiting[-1])
                    docs, data, size = [], [], 0
            waiting.append(stretches(data, docs, width))
            count += len(waiting[-1])
            if count > 1_500_000:
                rows, waiting, count = np.concatenate(waiting), [], 0
                yield _batch(list(dealt(rows, (rows["key"] % np.uint64(parts)).astype(np.int64))))
        if waiting:
            rows = np.concatenate(waiting)
            yield _batch(list(dealt(rows, (rows["key"] % np.uint64(parts)).astype(np.int64))))

    def shared(table: pa.Table) -> pa.Table:
        rows = unpack(table["data"].to_pylist(), STRETCH)
        rows = rows[np.argsort(rows["key"], kind="stable")]
        groups = np.flatnonzero(np.concatenate(([True], rows["key"][1:] != rows["key"][:-1])))
        least, most = np.minimum.reduceat(rows["doc"], groups), np.maximum.reduceat(rows["doc"], groups)
        rows = rows[np.repeat(least < most, np.diff(np.concatenate((groups, [len(rows)]))))]
        return pa.Table.from_batches([_batch(list(dealt(rows, doc_part(rows["doc"], parts))))])

    return texts.mapInArrow(anchors, PACKED).groupBy("part").applyInArrow(shared, PACKED)


def repeated_spans(texts: DataFrame, packed: DataFrame, width: int, parts: int) -> DataFrame:
    """The spans of each document that repeat windows of earlier ones, packed by part."""
    shared = written(shared_stretches(texts, width, parts), "shared-stretches")

    def copied(docs: pa.Table, packed: pa.Table) -> pa.Table:
        """Sends the text of each shared stretch to the part of its anchor."""
        rows = unpack(packed["data"].to_pylist(), STRETCH)
        data = {}
        for doc, text in opened_texts(docs):
            if doc is not None:
                data[doc, tag(text)] = text
        part = (rows["key"] % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((rows["key"], part))
        rows, part, out = rows[order], part[order], []
        for chunk in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(part)) + 1) if len(rows) else []:
            some = rows[chunk]
            where = zip(some["doc"].tolist(), some["tag"].tolist(), some["start"].tolist(), some["count"].tolist())
            cut = b"".join([data[doc, mark][start : start + count + width - 1] for doc, mark, start, count in where])
            head = pack(some)
            out.append((int(part[chunk[0]]), len(head).to_bytes(8, "little") + head + squeezed(cut)))
        return pa.Table.from_batches([_batch(out)])

    def sorted_out(packed: pa.Table) -> pa.Table:
        rows, texts = [], []
        for data in packed["data"].to_pylist():
            size = int.from_bytes(data[:8], "little")
            some = unpack([data[8 : 8 + size]], STRETCH)
            cut = unsqueezed(data[8 + size :])
            ends = np.cumsum(some["count"].astype(np.int64) + width - 1).tolist()
            rows.append(some)
            texts += [cut[a:b] for a, b in zip([0, *ends], ends)]
        rows = np.concatenate(rows)
        order = np.argsort(rows["key"], kind="stable")
        cuts = list(repeated_cuts(rows[order], [texts[i] for i in order], width))
        cuts = np.concatenate(cuts) if cuts else np.zeros(0, CUT)
        return pa.Table.from_batches([_batch(list(dealt(cuts, doc_part(cuts["doc"], parts))))])

    sent = packed.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(copied, PACKED)
    return written(sent.groupBy("part").applyInArrow(sorted_out, PACKED), "repeated-spans")


def remove_repeated_strings(docs: DataFrame, width: int = 50) -> DataFrame:
    """Removes each byte covered by a string of ``width`` bytes that also starts in a document with a smaller id.

    Overlaps count, and strings are judged on the texts as they come. Returns doc_id, n_bytes,
    n_removed, n_spans (removed runs), kept_sha256 and kept, the bytes that stay. A null text counts
    as empty. Documents without an id neither lose bytes nor count as earlier ones; rows that share
    one are judged apart, each against smaller ids only. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = part_count(texts)

    packed = packed_texts(texts, parts)
    spans = repeated_spans(texts.where("doc_id is not null"), packed, width, parts)

    def cleaned(docs: pa.Table, packed: pa.Table) -> pa.Table:
        cuts = unpack(packed["data"].to_pylist(), CUT)
        cuts = cuts[np.lexsort((cuts["tag"], cuts["doc"]))]
        edges = np.flatnonzero((np.diff(cuts["doc"]) != 0) | (np.diff(cuts["tag"]) != 0)) + 1
        of = {(int(c["doc"][0]), int(c["tag"][0])): c for c in np.split(cuts, edges) if len(c)}
        rows = []
        for doc, text in opened_texts(docs):
            own, kept, spans = of.get((doc, tag(text))), text, 0
            if own is not None:
                depth = np.zeros(len(text) + 1, np.int64)
                np.add.at(depth, own["start"], 1)
                np.subtract.at(depth, own["end"], 1)
                stays = np.cumsum(depth)[:-1] == 0
                kept = np.frombuffer(text, np.uint8)[stays].tobytes()
                spans = int((np.diff(np.concatenate(([True], stays)).astype(np.int8)) == -1).sum())
            rows.append((doc, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        columns = list(zip(*rows)) or [()] * 6
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return packed.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(cleaned, schema)


def deduplicated_strings(spark, folder: str) -> DataFrame:
    """What every document of ``folder`` loses to strings of 50 bytes that earlier documents have."""
    return remove_repeated_strings(read_table(spark, folder, "documents")).drop("kept")
