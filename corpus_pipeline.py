"""Turns a folder of raw documents into packed training sequences, stage by stage.

Documents of poor quality go first, then lines that appeared before, near copies of
other documents, and documents that hold benchmark passages. What is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bullion.llm.decontamination import without_leaks
from bullion.llm.line_dedup import without_repeated_lines
from bullion.llm.near_dedup import without_near_duplicates
from bullion.llm.packing import pack_documents
from bullion.llm.quality import good_documents
from bullion.llm.tables import read_table, written


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the classifier, trained on the folder's labels, rejects."""
    return good_documents(docs, read_table(spark, folder, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops lines that appeared before, and documents of which nothing is left."""
    cleaned = without_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & (F.trim("text") == "")
    cleaned = cleaned.where(~F.coalesce(emptied, F.lit(False)))
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold an item of the folder's benchmark."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the ids of the documents left into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``; each one's result is written before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
