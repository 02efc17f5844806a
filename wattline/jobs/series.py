"""Jobs building the regular fleet power series and training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.jobs.common import load
from wattline.operators import forecasts as fc
from wattline.operators import series as ser
from wattline.session import materialize


def readings(spark: SparkSession, root: str, keys=()) -> DataFrame:
    """All non-null (ts, watts) cleaned readings."""
    return ser.scan_power(load(spark, root, "energy_cleaned"), keys=keys)


def resample_power(spark: SparkSession, root: str, step_min: int = 1) -> DataFrame:
    """Fleet-wide mean watts per minute, empty minutes shown as null."""
    return ser.resample_power(readings(spark, root), step_min)


def filled_series(spark: SparkSession, root: str) -> DataFrame:
    """The filled minute series, stored once: it is small (one row per minute) and read many times."""
    return materialize(ser.fill_gaps(materialize(resample_power(spark, root))).select("bucket_start", "power_w"))


def fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The minute series with every empty minute filled."""
    return ser.fill_gaps(resample_power(spark, root)).select("bucket_start", "power_w")


def make_sequences(spark: SparkSession, root: str, window: int = ser.SEQUENCE_WINDOW) -> DataFrame:
    """Sliding windows of 72 minutes, each labelled with the minute that follows."""
    return ser.make_sequences(filled_series(spark, root), window)


def chronological_split(spark: SparkSession, root: str, train: float = 0.8) -> DataFrame:
    """Train / validation split of the sequences in time order."""
    return ser.chronological_split(materialize(make_sequences(spark, root)), train).select("seq_index", "split")


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """The filled series scaled to [0, 1] by its minimum and maximum, and scaled back."""
    return ser.minmax_scale(filled_series(spark, root)).select("bucket_start", "power_w", "scaled", "restored",
                                                           "min_w", "max_w")


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out RMSE and MAPE of the persistence forecast (last value of each window)."""
    split = ser.chronological_split(materialize(make_sequences(spark, root)))
    val = split.where(F.col("split") == "validation").withColumn("prediction", F.element_at("features", -1))
    return fc.forecast_accuracy(val)


def device_hourly_power(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled hourly mean watts for every device."""
    rd = readings(spark, root, keys=["device_id"]).where(F.col("device_id").isNotNull())
    hourly = materialize(ser.resample_power(rd, step_min=60, keys=["device_id"]))
    filled = ser.fill_gaps(hourly, keys=["device_id"], with_flag=True)
    return filled.select("device_id", F.col("bucket_start").alias("hour_start"), "readings", "power_w", "filled")
