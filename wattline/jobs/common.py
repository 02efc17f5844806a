"""Defaults shared by the table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.session import use_utc
from wattline.sources.tables import read_table

# Reporting window of the forecast error reports (UTC midnights, end exclusive).
REPORT_START = "2026-02-02 00:00:00"
REPORT_END = "2026-03-02 00:00:00"
# Instant the dashboard and threshold jobs report "as of".
REPORT_AS_OF = "2026-03-01 12:00:00"
# Instant of the single forecast run.
FORECAST_AS_OF = "2026-02-25 10:07:30"
# Day recomputed by the forecast backfill.
BACKFILL_DAY = "2026-02-20"
# Secret key of the device certificates in the stored requests.
CERTIFICATE_KEY = "demo-fleet-secret-7391"
# Split instant that turns the stored forecasts into a current table and a new batch.
UPSERT_SPLIT = "2026-02-20 00:00:00"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def distinct_ids(df: DataFrame, col: str = "id") -> DataFrame:
    """Rows logged twice (identical, same id) kept once."""
    return df.dropDuplicates([col])


def ts_literal(text: str):
    return F.lit(text).cast("timestamp")
