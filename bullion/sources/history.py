"""A stored, merged bar history that new fetches are upserted into.

The history is Parquet in a fixed number of hash buckets of source_id, each
bucket also split by bar year if the store was created so. An upsert rewrites
only the parts the new rows touch: it combines their stored rows with the new
ones, keeps for every (source, day) the rows of the latest fetch, writes the
result into a new folder, and then appends one pointer row for each part. Readers
take each part's newest folder, so a stop at any moment leaves a whole history.
A ledger holds the row count and checksum of every fetch applied: a rerun skips
those, unless more of their rows have arrived since.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bullion.functions.dates import bar_day
from bullion.schemas import BAR_HISTORY, BAR_HISTORY_COLUMNS
from bullion.session import read_if_written, remove_own_folder
from bullion.sources.bars import latest_per_day

BUCKETS = 64
# Each stored row lists the batches that brought it, written ``writer:number``.
STORED = T.StructType(list(BAR_HISTORY.fields) + [T.StructField("_batches", T.ArrayType(T.StringType()))])
POINTER = "version long, bucket int, bar_year int, folder string"
LEDGER = "source_id string, ingested_at timestamp_ntz, rows long, checksum long, applied_by string, applied_at long"
FETCH = ["source_id", "ingested_at"]
PART = ["bucket", "bar_year"]


class BarHistoryStore:
    """Merged bar history under ``path``: versions of its parts, their pointers and the ledger."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS, by_year: bool = False):
        """``buckets`` and ``by_year`` take effect when the store is created; an existing one keeps its own.

        With ``by_year`` a fetch of recent days leaves older years untouched; use it
        when a bucket holds many files for each year.
        """
        self.spark = spark
        self.path = path.rstrip("/")
        settings = read_if_written(spark, f"{self.path}/settings", "buckets int, by_year boolean")
        if settings is None:
            settings = spark.createDataFrame([(buckets, by_year)], "buckets int, by_year boolean").coalesce(1)
            settings.write.parquet(f"{self.path}/settings")
        self.buckets, self.by_year = settings.first()
        self._made: list[str] = []  # version folders written through this object, oldest first
        self._unread: set[str] = set()  # those of them that no part was read from after the last upsert

    def _parts(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the part each belongs to; bars without a day count as year 0."""
        year = F.coalesce(F.year("day"), F.lit(0)) if self.by_year else F.lit(0)
        bucket = F.pmod(F.xxhash64("source_id"), F.lit(self.buckets)).cast("int")
        return rows.withColumn("bucket", bucket).withColumn("bar_year", year)

    def _pointers(self) -> DataFrame:
        pointers = read_if_written(self.spark, f"{self.path}/pointers", POINTER)
        return self.spark.createDataFrame([], POINTER) if pointers is None else pointers

    def _newest(self) -> list:
        """Each part's newest folder; a part that lost all its rows has none."""
        newest = self._pointers().groupBy(*PART).agg(F.max_by("folder", "version").alias("folder"))
        return newest.where("folder is not null").collect()

    def stored(self) -> DataFrame:
        """The stored rows with their batches and part."""
        folders = [f"{r.folder}/bucket={r.bucket}/bar_year={r.bar_year}" for r in self._newest()]
        rows = self.spark.read.schema(STORED).parquet(*folders) if folders else self.spark.createDataFrame([], STORED)
        return self._parts(rows)

    def read(self) -> DataFrame:
        """The merged history with the bar_history_merge columns."""
        return self.stored().select(*BAR_HISTORY_COLUMNS)

    def applied(self) -> DataFrame:
        """The ledger: every fetch the history holds, with the row count and checksum it last had."""
        ledger = read_if_written(self.spark, f"{self.path}/applied", LEDGER)
        if ledger is None:
            return self.spark.createDataFrame([], LEDGER)
        last = F.max_by(F.struct("rows", "checksum", "applied_by", "applied_at"), F.coalesce("applied_at", F.lit(0)))
        return ledger.groupBy(*FETCH).agg(last.alias("last")).select(*FETCH, "last.*").where("rows > 0")

    def upsert(self, bars: DataFrame, batch: str, whole_fetches: bool) -> None:
        """Apply raw bar rows (price_bars columns) as batch ``batch``, written ``writer:number``.

        With ``whole_fetches`` every fetch in ``bars`` is complete and replaces what is stored of it.
        Otherwise (a stream, where a fetch may span batches) rows add up. A batch
        that comes again replaces itself, and what several writers brought counts once: a
        row is stored as often as the writer that brought it most often did. So a late row joins
        its fetch, and a stream that starts over from the beginning repeats nothing.
        """
        new = self._rows(bars, batch)
        touched = new.select(*PART).distinct()
        stored = self.stored().join(touched, PART, "left_semi")
        if whole_fetches:
            stored = stored.join(new.select(*FETCH).distinct(), FETCH, "left_anti")
            self._write(latest_per_day(stored.unionByName(new)), touched)
            return
        brought = stored.withColumn("_batch", F.explode(F.coalesce("_batches", F.array(F.lit("earlier:0")))))
        brought = brought.where(F.col("_batch") != batch).unionByName(new.withColumn("_batch", F.lit(batch)))
        content, writer = [*BAR_HISTORY_COLUMNS, *PART], F.substring_index("_batch", ":", 1)
        copy = F.row_number().over(Window.partitionBy(*content, writer).orderBy("_batch"))
        copies = latest_per_day(brought).withColumn("_copy", copy).groupBy(*content, "_copy")
        self._write(copies.agg(F.collect_list("_batch").alias("_batches")).drop("_copy"), touched)

    def _rows(self, bars: DataFrame, batch: str) -> DataFrame:
        """Raw bar rows as they are stored."""
        day = bar_day("Date").alias("day")
        rows = bars.select("source_id", day, "Open", "High", "Low", "Close", "Volume", "Dividends", "ingested_at")
        return self._parts(rows.withColumn("_batches", F.array(F.lit(batch))))

    def _write(self, rows: DataFrame, touched: DataFrame) -> None:
        """Write the ``touched`` parts anew from ``rows`` and point readers at them."""
        folder = f"{self.path}/versions/{uuid.uuid4().hex}"
        rows.hint("rebalance", *PART).write.partitionBy(*PART).parquet(folder)
        version = (self._pointers().agg(F.max("version")).first()[0] or 0) + 1
        # Only parts that hold rows have a folder.
        filled = self.spark.read.schema(f"source_id string, {', '.join(f'{c} int' for c in PART)}").parquet(folder)
        filled = filled.select(*PART).distinct().withColumn("folder", F.lit(folder))
        pointers = touched.join(filled, PART, "left").select(F.lit(version).cast("long").alias("version"), *PART, "folder")
        pointers.coalesce(1).write.mode("append").parquet(f"{self.path}/pointers")
        self._made.append(folder)
        self._tidy()

    def _tidy(self) -> None:
        """Remove versions written through this object that have been out of use since before the last upsert.

        A reader that started before it may still need what it replaced, so that stays until the next.
        """
        used = {row.folder for row in self._newest()}
        unread = {folder for folder in self._made if folder not in used}
        for folder in unread & self._unread:
            remove_own_folder(self.spark, folder)
            self._made.remove(folder)
        self._unread = unread - self._unread

    def _fetches(self, bars: DataFrame) -> DataFrame:
        """Every fetch of a feed with its row count and checksum."""
        print_of = F.bit_xor(F.xxhash64(*[c for c in bars.columns if c not in FETCH]))
        return bars.groupBy(*FETCH).agg(F.count("*").alias("rows"), print_of.alias("checksum"))

    def _log(self, fetches: DataFrame, run: str) -> None:
        entry = fetches.select(*FETCH, "rows", "checksum", F.lit(run).alias("applied_by"), F.lit(time.time_ns()).alias("applied_at"))
        entry.write.mode("append").parquet(f"{self.path}/applied")

    def staged(self, rows: DataFrame) -> tuple[DataFrame, str]:
        """``rows`` written once and read back, and the folder to remove afterwards."""
        path = f"{self.path}/staging/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path), path

    def apply_new_fetches(self, bars: DataFrame, run: str | None = None) -> int:
        """Upsert the fetches of ``bars`` that are new or have changed; returns how many were applied.

        The history is updated before the ledger; a stop in between only means the next
        run applies those fetches again, which leaves the same history.
        """
        run = run or uuid.uuid4().hex
        known = [*FETCH, "rows", "checksum"]
        pending, path = self.staged(self._fetches(bars).join(self.applied().select(*known), known, "left_anti"))
        count = pending.count()
        if count:
            rows = bars.join(pending.select(*FETCH), FETCH, "left_semi")
            self.upsert(rows, f"run-{run}:0", whole_fetches=True)
            self._log(pending, run)
        remove_own_folder(self.spark, path)
        return count

    def follow(self, bars: DataFrame) -> None:
        """Make the history the merge of exactly ``bars``, a feed that may also have lost fetches since.

        Days that a lost fetch had won go back to the fetch before it, so the sources
        it belongs to are merged anew from the feed. All other sources only receive what is new.
        """
        run = uuid.uuid4().hex
        lost, path = self.staged(self.applied().join(self._fetches(bars).select(*FETCH), FETCH, "left_anti"))
        if not lost.isEmpty():
            sources = lost.select("source_id").distinct()
            rows = self._rows(bars.join(sources, "source_id", "left_semi"), f"run-{run}:0")
            stored = self.stored()
            touched = stored.join(sources, "source_id", "left_semi").select(*PART).union(rows.select(*PART)).distinct()
            others = stored.join(touched, PART, "left_semi").join(sources, "source_id", "left_anti")
            self._write(others.unionByName(latest_per_day(rows)), touched)
            self._log(lost.withColumn("rows", F.lit(0).cast("long")), run)
        remove_own_folder(self.spark, path)
        self.apply_new_fetches(bars, run)
