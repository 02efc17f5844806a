"""Continuous ingest of requests.

Each micro-batch runs the batch ingest chain with the micro-batch id as its
batch id: a replay after a restart overwrites that batch's partitions, so
nothing is stored twice.  Requests that arrive again in a later micro-batch are
recognised in the table of outcomes, so the stream keeps no state for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattline.plans.ingest import IngestTables, ingest_batch
from wattline.sources.store import append_batch
from wattline.streaming.common import start


def ingest_stream(spark: SparkSession, posts: DataFrame, registry: DataFrame, secret: str, tables: IngestTables,
                  checkpoint: str, forest=None, sample_size: int = 256,
                  trigger: dict | None = None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        _, touched = ingest_batch(spark, batch, registry, secret, tables, str(batch_id), forest, sample_size)
        seen = touched.where("last_seen IS NOT NULL").select("mac_address", "last_seen")
        append_batch(seen, f"{tables.root}/last_seen", str(batch_id))

    return start(posts, checkpoint, batch_writer=write, trigger=trigger)
