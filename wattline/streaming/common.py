"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(df: DataFrame, checkpoint: str, sink: str | None = None, batch_writer=None,
          trigger: dict | None = None, output_mode: str = "append") -> StreamingQuery:
    """Start ``df`` into a Parquet ``sink`` or a ``foreachBatch`` writer, with a checkpoint."""
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    w = w.trigger(**(trigger or {"availableNow": True}))
    if batch_writer is not None:
        return w.foreachBatch(batch_writer).start()
    return w.format("parquet").option("path", sink).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has consumed everything, then raise any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
