"""Archiving stored readings by day, each reading once.

Agents send a reading again when they get no answer, so a table of accepted
readings holds copies.  A reading is what its payload says: copies agree in
every column but ``id`` and ``created_at``, however far apart they arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.identity import row_identity
from wattline.functions.times import event_time
from wattline.sources.readings import HARDWARE_FIELDS, REQUIRED_FIELDS

PAYLOAD = [*REQUIRED_FIELDS, *HARDWARE_FIELDS]


def sort_out(readings: DataFrame) -> DataFrame:
    """Add ``event_date``, ``kept_id`` and ``outcome``: stored, copy, or quarantined without a usable time.

    The copy with the smallest ``id`` is stored.  Only payloads that occur
    more than once come back from the aggregation, as a digest and an id.
    """
    dated = readings.withColumn("event_date", F.to_date(event_time(F.col("timestamp_utc"))))
    dated = dated.withColumn("_payload", F.when(F.col("event_date").isNotNull(), row_identity(readings.select(*PAYLOAD))))
    copied = (dated.where("_payload IS NOT NULL").groupBy("_payload").agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .where("_n > 1").drop("_n"))
    kept = F.when(F.col("event_date").isNotNull(), F.coalesce("_first", "id"))
    outcome = F.when(F.col("event_date").isNull(), "quarantined").when(F.col("kept_id") == F.col("id"), "stored").otherwise("copy")
    return (dated.join(copied, "_payload", "left").withColumn("kept_id", kept).withColumn("outcome", outcome)
            .drop("_payload", "_first"))


def archive_readings(readings: DataFrame, out: str) -> DataFrame:
    """Write ``readings`` under ``out``, split by outcome and day; returns id, event_date, outcome and kept_id.

    One pass writes everything.  Of copies only the id and that of the stored
    reading are kept.
    """
    sorted_out = sort_out(readings.drop("event_date"))
    dropped = F.col("outcome") == "copy"
    columns = [F.when(~dropped, F.col(c)).alias(c) if c not in ("id", "event_date", "kept_id", "outcome") else c for c in sorted_out.columns]
    (sorted_out.select(*columns).hint("rebalance", "outcome", "event_date")
     .write.mode("errorifexists").partitionBy("outcome", "event_date").parquet(out))
    return readings.sparkSession.read.parquet(out).select("id", "event_date", "outcome", "kept_id")


def archived(spark: SparkSession, out: str, outcome: str = "stored") -> DataFrame:
    """The stored (or quarantined) readings of an archive with all their columns, and ``event_date``."""
    return spark.read.parquet(f"{out.rstrip('/')}/outcome={outcome}").drop("kept_id")
