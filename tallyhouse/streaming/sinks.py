"""Upsert sink for streaming aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.model import Table
from tallyhouse.sources.tables import TableStore
from tallyhouse.streaming.feeds import start


def start_upsert_stream(
    aggregated_df: DataFrame,
    store: TableStore,
    table: Table,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the groups updated by each micro-batch into ``table``.

    Rows hold full aggregate values rather than deltas, so replaying a batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.update(lambda txn: txn.append({table: batch_df}))

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(store.spark, writer, checkpoint, every)
