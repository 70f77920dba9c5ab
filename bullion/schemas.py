"""Declared schemas for the raw feeds and for the landed and modelled tables.

Raw feeds are always read with these schemas rather than inferred ones, so a
feed that changes shape fails loudly instead of silently re-typing columns.
"""

from pyspark.sql import types as T

PRICE_BARS = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
    T.StructField("Dividends", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

MACRO_OBSERVATIONS = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

SOURCE_MANIFEST = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("measure", T.StringType()),
    T.StructField("area", T.StringType()),
])

INGEST_LOG = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("last_updated", T.TimestampNTZType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

WORKBOOK_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

RAW_TABLES = {
    "price_bars": PRICE_BARS,
    "macro_observations": MACRO_OBSERVATIONS,
    "source_manifest": SOURCE_MANIFEST,
    "ingest_log": INGEST_LOG,
    "workbook_files": WORKBOOK_FILES,
}

# Merged bar history: one bar day per row, the winning fetch's values.
BAR_HISTORY = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
    T.StructField("Dividends", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

BAR_HISTORY_COLUMNS = [f.name for f in BAR_HISTORY.fields]

MARKET_SUMMARY = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("avg_gold_price_usd", T.DoubleType()),
    T.StructField("avg_gold_price_usd_ton", T.DoubleType()),
    T.StructField("total_gold_reserves_tonnes", T.DoubleType()),
    T.StructField("avg_fx_usd_eur", T.DoubleType()),
    T.StructField("rolling_corr_12m", T.DoubleType()),
    T.StructField("gold_price_eur", T.DoubleType()),
])
