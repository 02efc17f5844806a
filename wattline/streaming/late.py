"""Telling late hardware samples from those that continue their device's history.

A device's position is the greatest ``(ts, id)`` among its samples that arrived
earlier.  A sample behind it is late and kept apart, so that whatever folds the
samples in order, such as the deadband, only meets new ones.

Positions are a table in parts, one version for each micro-batch, so a batch
that is repeated after a stop continues where the batch before it ended.
Samples received again are recognised among the few that are not new: their
ids are looked up under the day of the sample, however long ago it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.ordered import greatest_before
from wattline.session import materialize
from wattline.sources.store import PartTable, append_batch, read_batches

POSITION_PARTS = 64
RECEIVED = "id long, day string, batch string"
LATE = "id long, device_id string, ts timestamp, position_ts timestamp, position_id long, batch string"


class LateSamples:
    """Splits received samples into new ones, in ``<out>/in_order.parquet``, and late ones, in ``<out>/late``.

    ``arrival`` names the time of arrival and a number that orders equal times.
    """

    def __init__(self, spark: SparkSession, out: str, arrival: tuple[str, str] = ("received_at", "upload_id")):
        self.spark, self.out, self.arrival = spark, out, arrival
        part = F.pmod(F.xxhash64("device_id"), F.lit(POSITION_PARTS)).cast("string")
        self.positions = PartTable(spark, f"{out}/positions", "device_id string, position struct<ts:timestamp,id:long>", part)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Sort out a micro-batch of uploads; of an id only the first arrival counts."""
        first = batch.groupBy("id").agg(F.min_by(F.struct("*"), F.struct(*self.arrival)).alias("row"))
        samples = materialize(first.select("row.*").withColumn("place", F.struct("ts", "id")))
        before = self.positions.read(self.positions.parts_of(samples), before=batch_id)
        found = greatest_before(samples, ["device_id"], *self.arrival, F.col("place"), "earlier")
        found = materialize(found.join(before, "device_id", "left").withColumn("position", F.greatest("position", "earlier")))
        new = F.col("position").isNull() | (F.col("place") > F.col("position"))
        day = F.date_format("ts", "yyyy-MM-dd")
        append_batch(found.where(new).select(*batch.columns), f"{self.out}/in_order.parquet", str(batch_id))

        behind = found.where("place < position").withColumn("day", day)
        days = [r.day for r in behind.select("day").distinct().collect()]
        known = (read_batches(self.spark, f"{self.out}/received", RECEIVED)
                 .where(F.col("day").isin(days) & (F.col("batch").cast("long") < batch_id)).select("id", "day"))
        late = behind.join(known, ["id", "day"], "left_anti").select(
            "id", "device_id", "ts", F.col("position.ts").alias("position_ts"), F.col("position.id").alias("position_id"))
        append_batch(late, f"{self.out}/late", str(batch_id))

        append_batch(samples.select("id", day.alias("day")), f"{self.out}/received", str(batch_id), split_by=["day"])
        ahead = samples.groupBy("device_id").agg(F.max("place").alias("place")).join(before, "device_id", "left")
        self.positions.merge(materialize(ahead.select("device_id", F.greatest("place", "position").alias("position"))), ["device_id"], batch_id)

    def late(self) -> DataFrame:
        return read_batches(self.spark, f"{self.out}/late", LATE).drop("batch")
