"""The merged bar history kept current from a stream of fetches.

Each micro-batch is upserted into a BarHistoryStore. Rows are tagged with
their query and micro-batch: a batch replayed after a restart replaces exactly the
rows it wrote before, while rows of one fetch that arrive in several batches
accumulate. Late fetches are never dropped; a fetch arriving after a newer
one simply loses to it for the days both carry.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from bullion.sources.history import BarHistoryStore


def start_bar_merge(stream: DataFrame, store: BarHistoryStore, checkpoint: str, available_now: bool = True):
    """Start the streaming merge; returns the StreamingQuery."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        # The checkpoint names its query; a new checkpoint is another writer of the same fetches.
        query = json.loads(batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        store.upsert(batch, f"{query}:{batch_id}", whole_fetches=False)

    writer = stream.writeStream.foreachBatch(upsert_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
