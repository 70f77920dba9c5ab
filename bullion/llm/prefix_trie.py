"""Shared beginnings of conversations, as a trie of the turns they start with.

A run of turns has a product: the sum of each turn's hash times a base to the power of its
place, modulo a prime. Products compose: one moved k places on is multiplied by the base to
the power of k, and two in a row are added. So a conversation that continues the first turns
of another gets its fingerprints from the two products alone, and its texts are never put
together. Equal fingerprints are then checked against the stored turns they refer to.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bullion.llm.tables import read_table, written

PRIME = 2**31 - 1  # two factors under it multiply within 64 bits
LANES = range(4)  # independent products of 31 bits each
BLOCK = 12  # bits: ids and depths are summed up in blocks of 4096 before they meet
KEY = ["depth", "f", "g"]


class Products:
    """The column arithmetic of products under one choice of hash and bases."""

    def __init__(self, seed: int):
        self.seed = seed
        bases = [random.Random(f"{seed} {lane}").randrange(PRIME // 2, PRIME) for lane in LANES]
        self._powers = [self._tables(base) for base in bases]
        self._inverse = [self._tables(pow(base, -1, PRIME)) for base in bases]

    @staticmethod
    def _tables(base: int) -> list[str]:
        """Powers of ``base`` for each hexadecimal digit of an exponent of up to 36 bits."""
        return [f"array({', '.join(str(pow(base, d << 4 * place, PRIME)) + 'L' for d in range(16))})" for place in range(9)]

    def power(self, lane: int, exponent: str, inverse: bool = False) -> Column:
        """The lane's base to the power of a non-negative column, or of its negative."""
        tables = (self._inverse if inverse else self._powers)[lane]
        result = F.lit(1)
        for place, table in enumerate(tables):
            digit = F.shiftright(F.col(exponent).cast("long"), 4 * place).bitwiseAND(15).cast("int")
            result = result * F.get(F.expr(table), digit) % PRIME
        return result

    def contents(self) -> list[Column]:
        """Two 64-bit hashes of a turn's role and text."""
        return [
            F.xxhash64(F.lit(self.seed), "role", "text").alias("x"),
            F.xxhash64("text", "role", F.lit(self.seed)).alias("y"),
        ]

    @staticmethod
    def turn(lane: int) -> Column:
        """The lane's share of a turn's hashes."""
        return F.pmod(F.shiftrightunsigned("x" if lane < 2 else "y", 31 * (lane % 2)), F.lit(PRIME))


def packed(lanes: list[Column], *names: str) -> list[Column]:
    """Four lanes as two columns."""
    return [(lanes[i] * 2**31 + lanes[i + 1]).alias(name) for i, name in zip((0, 2), names)]


def turn_products(turns: DataFrame, products: Products) -> DataFrame:
    """Each turn's place ``at`` in its conversation, from 1, and the products ``q0`` to ``q3`` up to it.

    The turns are sorted over all tasks, so a very long conversation is spread over many.
    Each part of it has products of its own, which then move behind those of earlier parts.
    """
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    rows = turns.orderBy(*order).select("conv_id", *products.contents(), F.octet_length("text").alias("bytes"))
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "turns")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    inside = Window.partitionBy("conv_id", "part").orderBy("row")
    rows = rows.withColumn("at", F.row_number().over(inside).cast("long"))
    for k in LANES:
        rows = rows.withColumn(f"q{k}", F.sum(products.turn(k) * products.power(k, "at") % PRIME).over(inside) % PRIME)
    parts = rows.groupBy("conv_id", "part").agg(F.max("at").alias("size"), *(F.max_by(f"q{k}", "at").alias(f"q{k}") for k in LANES))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    moved = [F.sum(products.power(k, "before") * F.col(f"q{k}") % PRIME).over(before).alias(f"p{k}") for k in LANES]
    parts = parts.select("conv_id", "part", "before", *moved).where("before > 0")
    rows = rows.join(parts, ["conv_id", "part"], "left").withColumn("before", F.coalesce("before", F.lit(0)))
    whole = [
        ((F.coalesce(f"p{k}", F.lit(0)) + products.power(k, "before") * F.col(f"q{k}")) % PRIME).alias(f"q{k}")
        for k in LANES
    ]
    return written(rows.select("conv_id", (F.col("before") + F.col("at")).alias("at"), "x", "y", "bytes", *whole), "turn-products")


def prefixes(turns: DataFrame, branches: DataFrame, products: Products) -> DataFrame:
    """One row for each conversation and depth: the fingerprints of its turns so far and of those before the last.

    Depth 0 stands for no turns. ``ends`` marks a conversation's whole length.
    """
    sizes = turns.groupBy("conv_id").agg(F.max("at").alias("size"))
    heads = sizes.select(F.col("conv_id").alias("head_id"), F.col("size").alias("head_size"))
    plan = branches.join(sizes, "conv_id").join(heads, "head_id", "left")
    plan = plan.withColumn("taken", F.least("head_turns", F.coalesce("head_size", F.lit(0))))
    plan = plan.withColumn("length", F.col("taken") + F.greatest(F.col("size") - F.col("head_turns"), F.lit(0)))
    head = turns.select(F.col("conv_id").alias("head_id"), F.col("at").alias("taken"), *(F.col(f"q{k}").alias(f"a{k}") for k in LANES))
    left = turns.select("conv_id", F.col("at").alias("head_turns"), *(F.col(f"q{k}").alias(f"b{k}") for k in LANES))
    plan = plan.join(head, ["head_id", "taken"], "left").join(left, ["conv_id", "head_turns"], "left")
    plan = plan.fillna(0, [f"{c}{k}" for c in "ab" for k in LANES])
    plan = written(plan.withColumn("back", F.col("head_turns") - F.col("taken")), "branches")

    last = [products.turn(k) * products.power(k, "at") % PRIME for k in LANES]
    now = [F.col(f"q{k}") for k in LANES]
    earlier = [F.pmod(F.col(f"q{k}") - last[k], F.lit(PRIME)) for k in LANES]

    def joined(lanes: list[Column]) -> list[Column]:
        """The head's product, followed by the own turns that come after the replaced ones."""
        return [
            (F.col(f"a{k}") + products.power(k, "back", True) * F.pmod(lanes[k] - F.col(f"b{k}"), F.lit(PRIME))) % PRIME
            for k in LANES
        ]

    def rows(source: DataFrame, depth: Column, upto: list[Column], above: list[Column]) -> DataFrame:
        ends = (depth == F.col("length")).alias("ends")
        return source.select("conv_id", depth.alias("depth"), *packed(upto, "f", "g"), *packed(above, "up_f", "up_g"), "x", "y", "bytes", ends)

    own = turns.join(plan, "conv_id").where("at > head_turns")
    own = rows(own, F.col("at") - F.col("back"), joined(now), joined(earlier))
    taken = turns.withColumnRenamed("conv_id", "head_id").join(plan.where("taken > 0"), "head_id").where("at <= taken")
    taken = rows(taken, F.col("at"), now, earlier)
    nothing = [F.lit(0).cast("long")] * 4
    blank = plan.select("conv_id", "length", *(F.lit(0).cast("long").alias(c) for c in ("x", "y")), F.lit(0).alias("bytes"))
    return written(own.union(taken).union(rows(blank, F.lit(0).cast("long"), nothing, nothing)), "prefixes")


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids at each node, in ascending order and joined by commas.

    Ids meet in short joined blocks first; a node's digest then reads its blocks in a stream.
    """
    block = F.shiftright("conv_id", BLOCK).alias("block")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = ends.groupBy(*KEY, block).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*KEY, "ids"))):
                if key == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*KEY, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, state.hexdigest())], [*KEY, "ends_sha256"])

    spread = blocks.repartition(*KEY).sortWithinPartitions(*KEY, "block")
    return spread.mapInArrow(digest, "depth long, f long, g long, ends_sha256 string")


def clashing(turns: DataFrame, products: Products, nodes: DataFrame) -> bool:
    """Whether different turns, or different runs of turns, have one fingerprint."""
    if not nodes.where("mixed").isEmpty():
        return True
    stored = turns.select("role", "text", *products.contents())
    shared = stored.groupBy("x", "y").count().where("count > 1").select("x", "y")
    texts = stored.join(shared, ["x", "y"]).groupBy("x", "y", "role", "text").count()
    return not texts.groupBy("x", "y").count().where("count > 1").isEmpty()


def prefix_trie(conversations: DataFrame, branches: DataFrame | None = None) -> DataFrame:
    """The trie of the turns that conversations start with, one row for each node.

    ``conversations`` has conv_id, turn, role and text. ``branches`` (conv_id, head_id,
    head_turns) may say that a conversation continues another one: its first ``head_turns``
    turns are then replaced by those of ``head_id``, as many as there are. A node is a distinct
    sequence of turns that conversations start with, from the root without any; its members
    are those conversations. Columns: conv_id, the smallest member; depth; parent_conv_id, the
    parent's conv_id; n_convs, the members; n_children; n_leaves, the childless nodes in its
    subtree; saved_tokens, the bytes of last turns that members share with others, over its
    subtree; ends_sha256, a digest of the ids of the members that end there.

    Turns are put in order by number, null first; those with the same number by role and text.
    A null role or text counts as empty, and repeated rows are turns of their own. Rows without a
    conv_id belong to no conversation. An empty table has no nodes.
    """
    blank = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turns = conversations.select(F.col("conv_id").cast("long"), "turn", *blank).where("conv_id is not null")
    if branches is None:
        branches = turns.select("conv_id", F.col("conv_id").alias("head_id"), F.lit(0).cast("long").alias("head_turns")).distinct()
    for seed in count():
        products = Products(seed)
        rows = prefixes(turn_products(turns, products), branches, products)
        mixed = [F.min(c) != F.max(c) for c in ("up_f", "up_g", "x", "y")]
        nodes = rows.groupBy(*KEY).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
            F.max("up_f").alias("up_f"), F.max("up_g").alias("up_g"), (mixed[0] | mixed[1] | mixed[2] | mixed[3]).alias("mixed"),
        )
        nodes = written(nodes, "trie-nodes")
        if not clashing(turns, products, nodes):
            return described(nodes, rows)


def described(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """``nodes`` with what lies above and below them.

    A node belongs to its smallest member, so what belongs to one conversation is the lower end of its
    path. Sums over a subtree are then sums over members, less what belongs to the node's own
    conversation further up. No node is paired with the nodes above it.
    """
    above = [(F.col("depth") - 1).alias("depth"), F.col("up_f").alias("f"), F.col("up_g").alias("g")]
    children = nodes.where("depth > 0").select(*above).groupBy(*KEY).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, KEY, "left").fillna(0, ["n_children"])
    nodes = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")).withColumn("block", F.shiftright("depth", BLOCK))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    inside = before.partitionBy("conv_id", "block").orderBy("depth")
    nodes = written(nodes.withColumn("further_up", F.coalesce(F.sum("saved").over(inside), F.lit(0))), "trie-nodes")
    blocks = nodes.groupBy("conv_id", "block").agg(F.sum("saved").alias("saved"))
    blocks = blocks.select("conv_id", "block", F.sum("saved").over(before.partitionBy("conv_id").orderBy("block")).alias("blocks_up"))
    own = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = rows.select("conv_id", *KEY).join(own, "conv_id").groupBy(*KEY)
    below = below.agg(F.sum("saved").alias("members_saved"), F.sum("leaves").alias("n_leaves"))
    root = nodes.where("depth = 0").select("conv_id").first()
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("f").alias("up_f"), F.col("g").alias("up_g"), F.col("conv_id").alias("parent_conv_id"))
    near = nodes.where("depth < 2").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(root and root[0])).cast("long"))
    far = nodes.where("depth > 1").join(parents.where("depth > 1"), ["depth", "up_f", "up_g"])
    saved = F.col("members_saved") - F.col("further_up") - F.coalesce("blocks_up", F.lit(0))
    return (
        near.unionByName(far)
        .join(blocks.where("blocks_up > 0"), ["conv_id", "block"], "left")
        .join(below, KEY)
        .join(id_digests(rows.where("ends").select("conv_id", *KEY)), KEY, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )


def shared_openings(spark, folder: str) -> DataFrame:
    """The trie of ``folder``'s conversations, each continuing the first of its block of five.

    How many turns a conversation takes over, up to eight, follows from the checksum of its id.
    """
    conversations = read_table(spark, folder, "conversations")
    ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
    turns = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9
    return prefix_trie(conversations, ids.select("conv_id", (F.col("conv_id") - F.col("conv_id") % 5).alias("head_id"), turns.alias("head_turns")))
