"""Reading the document tables, and keeping intermediate tables that outlive an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bullion.session import run_dir

# Has Spark delete an action's shuffle files when the action ends, not when the driver collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    Later steps then start from files every executor can reach, so a lost
    executor costs a reread and not the whole lineage. The shuffle files behind
    the table are of no more use then and make room for those of the next step.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, job: str) -> DataFrame:
    """``docs`` written once, with a number of its own for each row in ``_row``.

    The numbers rise with doc_id; rows without one come last. So rows can be told apart
    and put in order even if their ids are null or repeated.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    rows = rows.orderBy(F.col("doc_id").cast("long").asc_nulls_last(), "_row")
    return written(rows.withColumn("_row", F.monotonically_increasing_id()), job)


def likely(rows: DataFrame, wanted: DataFrame, column: str, words: int = 1 << 18) -> DataFrame:
    """``rows`` without most of those whose ``column`` isn't among the values of ``wanted``.

    The wanted values are marked as bits in at most ``words`` words of 64, however many there are, so
    the marks can be sent to every task. Rows then go before a shuffle that a join would need. A
    join still has to follow: some others share a bit with a wanted value.
    """
    hashed = F.xxhash64(F.col(column), F.lit("mark"))
    word, bit = F.pmod(hashed, F.lit(words)).cast("int"), F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int")
    marks = wanted.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    marks = F.broadcast(marks.groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    marked = rows.withColumn("_word", word).join(marks, "_word")
    return marked.where(F.call_function("getbit", "_bits", bit) == 1).select(rows.columns)


def remainder(column: str, divisor: int):
    """crc32 of an id written as text, modulo ``divisor``: a split that never moves."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
