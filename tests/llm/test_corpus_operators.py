"""The corpus operators on small tables with odd rows, against plain restatements."""

import hashlib
import zlib

import numpy as np
import pytest

from bullion.llm import (
    decontamination, language, line_dedup, near_dedup, packing, quality, secrets, substring_dedup, token_files, top_k,
)
from bullion.llm.tokenizing import default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, gone string"
PASSAGE = "The keeper of the old lighthouse wrote down every ship that passed the point that winter. "
OTHER = "Nobody in the village could say when the mill had last turned, or who had owned it then. "
ROWS = [
    (1, PASSAGE + "One.", "en", "a", None),
    (2, OTHER + PASSAGE + "é", "en", None, "x"),
    (3, PASSAGE + "One.", None, "a", None),
    (4, None, "en", "a", None),
    (5, "", None, None, None),
    (6, "word " * 3000, "en", "a", None),
    (7, "de", "de", "a", None),
    (7, "de", "de", "a", None),
    (None, OTHER, "en", "a", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_strings_go(docs, nothing):
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_strings(docs).collect()}
    for doc_id, text, *_ in ROWS:
        data, gone = (text or "").encode(), set()
        earlier = [(t or "").encode() for i, t, *_ in ROWS if doc_id and i and i < doc_id]
        for p in range(len(data) - 49):
            if any(data[p : p + 50] in e for e in earlier):
                gone |= set(range(p, p + 50))
        kept = bytes(b for p, b in enumerate(data) if p not in gone)
        row = found[doc_id]
        assert (row.n_bytes, row.n_removed) == (len(data), len(gone))
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert substring_dedup.remove_repeated_strings(nothing).count() == 0


def test_token_files_and_packing_keep_every_id(docs, nothing, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t, *_ in ROWS}
    check = lambda part: zlib.crc32(np.array(part, "<u4").tobytes())
    rows = token_files.read_token_files(token_files.write_token_files(docs, f"{scratch}/ids")).collect()
    start = 0
    for row in sorted(rows, key=lambda r: r.start):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids[row.doc_id]), check(ids[row.doc_id]))
        start += row.n_tokens
    assert [r.doc_id for r in sorted(rows, key=lambda r: r.start)] == [None, 1, 2, 3, 4, 5, 6, 7, 7]
    pieces = packing.pack_documents(docs, capacity=64, piece=16).collect()
    assert sum(p.length for p in pieces) == start
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0) and p.offset + p.length <= 64
        assert p.ids_crc32 == check(ids[p.doc_id][p.start : p.start + p.length])
        filled[p.sequence_id] = p.offset + p.length
    assert packing.pack_documents(nothing).count() == 0


def test_near_copies_share_a_component(docs, nothing):
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs, words=3, percent=85).collect()}
    assert {i: r.component_id for i, r in found.items()} == {1: 1, 2: 2, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, None: None}
    assert found[4].n_shingles == found[5].n_shingles == 0 and found[6].n_shingles == 1
    left = near_dedup.without_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == 7
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_lines_within_one_edit_of_an_earlier_one_go(spark, nothing):
    line = "a line that is long enough"
    rows = [(1, f"{line}\nshort\n{line}"), (2, f"short\nx{line}"), (3, line[1:]), (4, line.replace("long", "lang")),
            (5, line.replace("long", "last")), (6, None), (7, ""), (None, line)]
    cleaned = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_removed) for r in cleaned.collect()} == {
        1: (f"{line}\nshort", 1), 2: ("short", 1), 3: ("", 1), 4: ("", 1), 5: (rows[4][1], 0), 6: (None, 0), 7: ("", 0),
        None: ("", 1),
    }
    assert line_dedup.without_repeated_lines(nothing).count() == 0


def test_lines_of_rows_with_null_or_repeated_ids_are_told_apart(spark):
    lines = [f"{word} is a line found only here" for word in ("alpha", "bravo", "charlie", "delta", "echo", "foxtrot")]
    texts = [f"{lines[i]}\n\n{lines[i + 1]}" for i in (0, 2, 4)]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, f"{lines[4]}\n\nthe second row has this line alone")]
    cleaned = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text, r.n_removed) for r in cleaned.collect()) == [
        (0, texts[0], 0), (0, texts[1], 0), (5, "\nthe second row has this line alone", 1), (5, texts[2], 0),
    ]


def test_leaking_documents_go(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE), (2, None), (3, "de")], "item_id long, text string")
    assert {tuple(r) for r in decontamination.find_leaks(docs, items).collect()} == {(1, 1, 0), (2, 1, 0), (3, 1, 0)}
    left = decontamination.without_leaks(docs, items)
    assert left.columns == docs.columns and left.count() == len(ROWS) - 3
    assert decontamination.without_leaks(docs, items.limit(0)).count() == len(ROWS)


def test_quality_without_labels_and_with(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality.score_quality(docs, none).collect()} == {0.5}
    rows = [(i, PASSAGE if i % 2 else f"## {i} || ## " * 9) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scored = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    assert all(r.predicted == r.doc_id % 2 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scored)


def test_rows_with_null_or_repeated_ids_are_judged_by_their_own_text(spark):
    good, poor = PASSAGE * 2, "## 1 || ## " * 9
    rows = [(i, good if i % 2 else poor) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    rows += [(None, poor), (None, good), (900, poor), (900, good)]
    left = quality.good_documents(spark.createDataFrame(rows, "doc_id long, text string"), labels).where("doc_id is null or doc_id = 900")
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, good), (900, good)]

    texts = spark.createDataFrame([(None, PASSAGE), (None, OTHER), (3, PASSAGE), (3, OTHER + "Or so."), (3, "x")], "doc_id long, text string")
    items = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    clean = decontamination.without_leaks(texts, items).collect()
    assert sorted((r.doc_id or 0, r.text) for r in clean) == [(0, OTHER), (3, OTHER + "Or so."), (3, "x")]
    apart = near_dedup.without_near_duplicates(texts).collect()
    assert sorted((r.doc_id or 0, r.text) for r in apart) == [(3, OTHER + "Or so."), (3, PASSAGE), (3, "x")]


def test_languages_of_odd_texts(spark, nothing):
    english, german = "the ship and the weather of that winter ", "der Müller und die Straße über dem Fluß "
    rows = [(i, (english, german)[i % 2] * 4, ("en", "de")[i % 2]) for i in range(200)]
    rows += [(900, None, "en"), (901, "123 !?", "en"), (902, german, None)]
    found = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i].lang_pred == rows[i][2] for i in range(200))
    assert (found[900].lang_pred, found[901].lang_pred, found[902].lang_pred) == ("und", "und", "de")
    assert language.identify_languages(nothing).count() == 0


def test_every_document_has_a_row_of_secrets(docs, nothing):
    found = secrets.find_secrets(docs).collect()
    assert len(found) == len(ROWS) and {r.base_sha256 for r in found} == {hashlib.sha256(b"").hexdigest()}
    assert secrets.find_secrets(nothing).count() == 0


def test_top_k_leaves_out_unusable_vectors(spark):
    rows = [(0, [0.5, 0.1]), (20, [0.5, 0.1]), (1, [1.0, 0.0]), (2, [float("nan"), 1.0]), (3, None), (4, [None, 1.0]),
            (None, [1.0, 1.0]), (40, [float("inf"), 0.0])]
    found = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [
        (0, 1, 1, 2048), (0, 2, 20, 1060), (20, 1, 1, 2048), (20, 2, 0, 1060)
    ]


def test_top_k_can_be_counted_without_its_columns(spark):
    rows = [(i, [i / 50, 1 - i / 50]) for i in range(50)]
    found = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), k=3)
    assert found.count() == 9 and found.select("rank").count() == 9
