"""Daily quota per user as readings arrive.

The kWh counted so far are a table in parts, one for each local day.  A
micro-batch reads and rewrites only the days it has readings of, so a day costs
nothing once its readings are in, and one that comes a year late still finds
its exact total.  Within a batch, running totals are taken in chunks of time,
which spreads a login that many devices share.

Every micro-batch makes a version of the table.  One that is repeated after a
stop starts from the version of the batch before it and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.times import DEFAULT_ZONE, event_time, local_date
from wattline.operators.ordered import running_total
from wattline.operators.quota import DAILY_LIMIT_KWH, grade_usage, minute_kwh
from wattline.session import materialize
from wattline.sources.store import PartTable, append_batch, read_batches

ROWS = ("id long, user_id string, local_date date, daily_usage_kwh double, daily_remaining_kwh double, daily_percentage double, "
        "alert_level string, batch string")


class DailyQuota:
    """Keeps every user's kWh of each local day under ``out`` and grades each reading as it arrives."""

    def __init__(self, spark: SparkSession, out: str, limit_kwh: float = DAILY_LIMIT_KWH, zone: str = DEFAULT_ZONE):
        self.spark, self.out, self.limit_kwh, self.zone = spark, out, limit_kwh, zone
        self.totals = PartTable(spark, f"{out}/totals", "user_id string, local_date date, kwh double", F.col("local_date").cast("string"))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Count a micro-batch of readings in order of arrival."""
        key = ["user_id", "local_date"]
        counted = materialize(batch.withColumn("local_date", local_date(event_time(F.col("timestamp_utc")), self.zone))
                              .where("local_date IS NOT NULL AND user_id IS NOT NULL")
                              .select("id", *key, "created_at", minute_kwh(F.col("system_power_watt")).alias("added")))
        before = self.totals.read(self.totals.parts_of(counted), before=batch_id)
        so_far = F.coalesce("kwh", F.lit(0.0))
        running = running_total(counted, key, "created_at", "id", F.col("added"), "usage").join(before, key, "left")
        graded = grade_usage(running.select("id", *key, (so_far + F.col("usage")).alias("daily_usage_kwh")), "daily_usage_kwh", self.limit_kwh,
                             0.8, 0.95)
        append_batch(graded.drop("alert_message"), f"{self.out}/rows", str(batch_id))
        sums = counted.groupBy(*key).agg(F.sum("added").alias("added")).join(before, key, "left")
        self.totals.merge(materialize(sums.select(*key, (so_far + F.col("added")).alias("kwh"))), key, batch_id)

    def rows(self) -> DataFrame:
        return read_batches(self.spark, f"{self.out}/rows", ROWS).drop("batch")
