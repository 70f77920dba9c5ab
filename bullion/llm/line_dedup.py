"""Removes lines that appeared earlier in the collection, also with one character edited.

Two texts are within one edit exactly if deleting one character from either or both
makes them equal. So each line gives one hashed key for every such deletion, and equal
keys bring near copies together without comparing lines pairwise. Only lines that share
one whole half with a line of like length can have a partner; the others give no keys.
Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bullion.llm.tables import likely, numbered, read_table, written

# A line's place in the collection as one number.
PLACE = "cast(_row as decimal(20, 0)) * 4294967296 + line_no"

# Hashes of each half, for the line's own length and for that of a line one longer.
HALVES = """flatten(transform(array(length(line), length(line) + 1), m -> array(
    xxhash64(m, 0, left(line, cast(m / 2 as int))),
    xxhash64(m, 1, right(line, m - cast(m / 2 as int))))))"""

# The line in about sqrt(length) parts: the hash of what lies around a part, and the part itself.
# Long lines then hash each character a few hundred times at most instead of once for each deletion.
PARTS = """transform(sequence(0, cast((m - 1) / step as int)), j -> struct(
    xxhash64(m, j, left(line, j * step), right(line, greatest(0, m - (j + 1) * step))) as around,
    substring(line, j * step + 1,
              length(line) - j * step - greatest(0, m - (j + 1) * step)) as part))"""


def text_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """place and line of every line of numbered ``docs`` that has ``least_chars`` characters or more."""
    lines = docs.selectExpr("_row", "posexplode(split(text, '\n', -1)) as (line_no, line)")
    return lines.where(F.length(F.trim("line")) >= least_chars).select(F.expr(PLACE).alias("place"), "line")


def deletion_keys(lines: DataFrame) -> DataFrame:
    """The keys under which lines within one edit meet: place, side and key.

    ``side`` is 0 for a line without the character at some position, to meet others without
    that at the same position; 1 for such a line that is to meet a whole line; 2 for a whole line.
    """
    short = lines.withColumn("m", F.length("line")).withColumn("whole", F.lit(False))
    whole = lines.withColumn("m", F.length("line") + 1).withColumn("whole", F.lit(True))
    parts = short.unionByName(whole).withColumn("step", F.ceil(F.sqrt("m")).cast("int"))
    parts = parts.select("place", "whole", F.explode(F.expr(PARTS)).alias("p")).select("place", "whole", "p.*")
    deleted = F.expr("transform(sequence(1, length(part)), i -> concat(left(part, i - 1), substring(part, i + 1)))")
    shorter = parts.where("not whole and length(part) > 0")
    shorter = shorter.select("place", "around", F.posexplode(deleted).alias("i", "rest"))
    return (
        shorter.selectExpr("place", "0 side", "xxhash64(around, rest, i) key")
        .unionByName(shorter.selectExpr("place", "1 side", "xxhash64(around, rest) key"))
        .unionByName(parts.where("whole").selectExpr("place", "2 side", "xxhash64(around, part) key"))
    )


def edited_copies(lines: DataFrame) -> DataFrame:
    """The places of the distinct ``lines`` (place, line) that are one edit away from an earlier one.

    A line only looks at the earliest of each group of equal keys. As the lines are distinct, a group
    has no more of them than there are characters to put in one place.
    """
    keys = deletion_keys(lines).withColumn("exchanged", F.expr("side = 0"))
    group = Window.partitionBy("key", "exchanged")
    first = [F.min(F.when(F.col("side") == side, F.col("place"))).over(group) for side in (0, 1, 2)]
    earlier = F.when(F.col("side") == 0, first[0]).when(F.col("side") == 1, first[2]).otherwise(first[1])
    pairs = keys.select("place", earlier.alias("earlier")).where("earlier < place").distinct()
    others = lines.select(F.col("place").alias("earlier"), F.col("line").alias("earlier_line"))
    close = F.levenshtein("line", "earlier_line", 1).between(0, 1)
    return pairs.join(lines, "place").join(others, "earlier").where(close).select("place").distinct()


def first_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """The places of the lines that no earlier line equals or nearly equals."""
    lines = text_lines(docs, least_chars)
    hashed = lines.selectExpr("xxhash64(line) a", "xxhash64(line, 1) b", "place", f"{HALVES} halves")
    distinct = hashed.groupBy("a", "b").agg(F.min("place").alias("place"), F.first("halves").alias("halves"))
    distinct = written(distinct.select("place", "halves"), "lines")
    halves = distinct.select("place", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("place").alias("least"), F.max("place").alias("most"))
    shared = written(shared.where("least < most").select("half"), "shared-halves")
    chosen = likely(halves, shared, "half").join(shared, "half", "left_semi")
    chosen = written(chosen.select("place").distinct(), "likely-places")
    texts = likely(lines, chosen, "place").join(chosen, "place", "left_semi")
    return distinct.select("place").join(edited_copies(written(texts, "likely-lines")), "place", "left_anti")


def without_repeated_lines(docs: DataFrame, least_chars: int = 20) -> DataFrame:
    """``docs`` with each line kept only where it first appears, by doc_id and then by position.

    A line equals an earlier one if at most one character is inserted, deleted or exchanged.
    Lines under ``least_chars`` characters always stay: blank lines, brackets and short
    headings repeat by nature. Adds n_removed, the number of lines that went. Null texts stay
    null and empty ones empty. Each row is a document of its own, also if its doc_id is null
    or repeated; those without one come last. An empty table gives no rows.
    """
    columns, docs = docs.columns, numbered(docs, "line-rows")
    place = F.col("place")
    number = (place - F.floor(place / (1 << 32)) * (1 << 32)).cast("int")
    kept = first_lines(docs, least_chars).groupBy(F.floor(place / (1 << 32)).cast("long").alias("_row"))
    kept = kept.agg(F.sort_array(F.collect_list(number)).alias("_kept"))
    # One flag for each line up to the last one kept, so that a line finds its own at once.
    flags = """flatten(transform(_kept, (n, i) ->
        concat(array_repeat(false, n - if(i = 0, 0, _kept[i - 1] + 1)), array(true))))"""
    kept = kept.selectExpr("_row", f"{flags} _flags")
    stays = f"(line, i) -> length(trim(line)) < {least_chars} or coalesce(get(_flags, i), false)"
    return (
        docs.join(kept, "_row", "left")
        .withColumn("_lines", F.split("text", "\n", -1))
        .withColumn("_left", F.expr(f"filter(_lines, {stays})"))
        .withColumn("text", F.when(F.col("text").isNotNull(), F.array_join("_left", "\n")))
        .withColumn("n_removed", F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines") - F.size("_left")))
        .select(*columns, "n_removed")
    )


def deduplicated_lines(spark, folder: str) -> DataFrame:
    """All documents of ``folder`` without the lines that an earlier document or line already has."""
    return without_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
