"""Web archives, ranked search and the conversation trie on small odd tables, against plain restatements."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest

from bullion.llm import prefix_trie, ranked_search, warc

# All turns, pages and documents here are made up for the tests.
TURNS = [
    (1, 1, "user", "Hello"),
    (1, 2, "assistant", "Hi. What is it?"),
    (1, 3, "user", "é" * 50),
    (2, 1, "user", "Hello"),
    (2, 2, "assistant", "Hi. What is it?"),
    (2, 3, "assistant", "é" * 50),
    (3, None, "user", "Hello"),
    (3, 1, None, None),
    (3, 1, None, None),
    (4, 1, "user", "Hello"),
    (5, 7, "user", "Hello"),
    (5, 9, "assistant", "Hi. What is it?"),
    (None, 1, "user", "Nobody's"),
    *((6, n, "user", "Hello" if n == 1 else "again " * (n % 3)) for n in range(1, 200)),
    *((7, n, "user", "Hello" if n == 1 else "again " * (n % 3)) for n in range(1, 190)),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def trie(turns, branches):
    """The nodes of the trie from whole lists of turns."""
    own = defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [row[2:] for row in sorted(rows)] for c, rows in own.items()}
    full = {c: own.get(branches[c][0], [])[: branches[c][1]] + own[c][branches[c][1] :] for c in own}
    members, below = defaultdict(list), defaultdict(set)
    for c, rows in full.items():
        for d in range(len(rows) + 1):
            members[tuple(rows[:d])].append(c)
            if d:
                below[tuple(rows[: d - 1])].add(tuple(rows[:d]))
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        last = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * last + sum(saved[n] for n in below[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(full[c]) == len(node))
        found.add((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below[node]),
            leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


@pytest.mark.parametrize("branches", [
    {c: (c, 0) for c in range(1, 8)},
    {1: (1, 2), 2: (6, 150), 3: (99, 2), 4: (1, 8), 5: (5, 9), 6: (7, 3), 7: (6, 188)},
])
def test_trie_equals_whole_lists(spark, branches):
    extra = spark.createDataFrame([(*row, "a", 1) for row in TURNS], SCHEMA + ", f string, depth int")
    rows = spark.createDataFrame([(c, *b) for c, b in branches.items()], "conv_id long, head_id long, head_turns long")
    found = [tuple(row) for row in prefix_trie.prefix_trie(extra, rows).collect()]
    assert set(found) == trie(TURNS, branches) and len(found) == len(set(found))


def test_trie_starts_again_when_different_turns_share_a_fingerprint(spark, monkeypatch):
    contents, seeds = prefix_trie.Products.contents, []

    def weak(self):
        seeds.append(self.seed)
        same = [prefix_trie.F.length("text").cast("long").alias(name) for name in "xy"]
        return contents(self) if self.seed else same

    monkeypatch.setattr(prefix_trie.Products, "contents", weak)
    rows = [(1, 1, "user", "ab"), (2, 1, "user", "cd"), (3, 1, "user", "ab")]
    found = [tuple(row) for row in prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert set(found) == trie(rows, {c: (c, 0) for c in (1, 2, 3)}) and set(seeds) == {0, 1}


def test_empty_tables(spark, scratch):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, f"file://{scratch}")).count() == 0
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.ranked_search(docs, items).count() == 0
    assert ranked_search.ranked_search(docs, items.where("false")).count() == 0


def test_archives_give_every_page_back(spark, scratch):
    long, wide = "<p>one</p>\r\n\r\n" * 90, "é" * 700
    pages = [
        (1, "http://a.example/ x\r\nWARC-Type: odd", long), (2, None, long), (3, "http://b.example/", long + "."), (4, "", None),
        (5, "http://c.example/", ""), (6, "http://c.example/", "short"), (7, "http://c.example/", "short"), (8, None, wide), (9, None, wide),
        (10, None, wide), (None, None, wide), (11, "u", "z" * 100_000), (12, "u", "a\r\n\r\nb"), (13, "u", long * 50), (13, "u", long * 50),
    ]
    table = spark.createDataFrame([(*page, 5, b"x") for page in pages], "page_id long, url string, html string, record int, data binary")
    archives = warc.write_archives(table, f"file://{scratch}", chunk_bytes=333)
    found = [tuple(row) for row in warc.read_archives(archives).collect()]
    wanted, held = [], {wide: 10, long: 2}
    for page_id, _, html in pages:
        data, holder = (html or "").encode(), held.get(html, page_id)
        again = page_id != holder
        wanted.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", holder if again else None))
    wanted[-1] = (*wanted[-1][:3], "revisit", 13)  # of two equal rows, one refers to the other
    assert Counter(found) == Counter(wanted)


def test_archives_open_with_common_tools(spark, scratch):
    import gzip
    import pathlib

    pages = spark.createDataFrame([(1, "http://a.example/", "<p>é</p>")], "page_id long, url string, html string")
    path = warc.write_archives(pages, f"file://{scratch}").first()["path"]
    head, reply, payload = gzip.open(pathlib.Path(path.removeprefix("file://"))).read().split(b"\r\n\r\n")[:3]
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    assert head.startswith(b"WARC/1.1\r\n") and fields["WARC-Target-URI"] == "http://a.example/"
    assert int(fields["Content-Length"]) == len(reply) + 4 + len(payload) and payload.decode() == "<p>é</p>"


def test_search_equals_scoring_every_pair(spark):
    words = ["river", "River", "RIVER9", "été", "ÉTÉ", "x_y", "stone", "the", "the", "the"]
    docs = [(i, " ".join(words[(i * k) % 10] for k in range(i % 13)) + ("\n-" * (i % 3))) for i in range(300)]
    docs += [(None, "river stone"), (None, None), (500, ""), (501, "?!"), (502, "the " * 5000), (7, "river stone"), (8, "river stone")]
    items = [(1, "River, river! stone"), (2, None), (3, "unknown"), (4, "The été x_y ÉTÉ"), (4, "the"), (5, "")]
    term = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    terms = lambda text: Counter(term.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counted = [(i, terms(text)) for i, text in docs if terms(text)]
    n, total = len(counted), sum(c.total() for _, c in counted)
    frequency = Counter(t for _, c in counted for t in c)
    wanted = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in counted:
            norm = 75 + 25 * counts.total() * n // total
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * norm))
                for t, times in terms(text).items() if counts[t]
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        wanted += [(item_id, rank, None if none else i, -s) for rank, (s, none, i) in enumerate(sorted(scores)[:20], 1)]
    docs = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, n_terms int")
    items = spark.createDataFrame(items, "item_id long, text string")
    for options in ({}, {"block_bytes": 10, "width": 2, "rows": 7}):
        found = ranked_search.ranked_search(docs, items, **options).collect()
        assert Counter(tuple(row) for row in found) == Counter(wanted)


def test_sums_in_a_tile_stay_exact():
    weights = {str(i).encode(): 20_000 for i in range(50)}
    tiles = ranked_search.QueryTiles([Counter({term: 10_000 for term in weights})], weights, 2048).tiles
    assert tiles[0][0] == 0 and tiles[-1][1] == 50 and all(a[1] == b[0] for a, b in zip(tiles, tiles[1:]))
    assert all((last - first) * 20_000 * 10_000 * ranked_search.IMPACT < 2**53 for first, last in tiles)
