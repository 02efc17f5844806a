"""Forecast runs: from the latest readings to graded, stored forecasts.

A run at ``as_of`` forecasts the step that starts at ``timestamp_from =
floor(as_of + step) - step``, from the readings of the look-back window
``(timestamp_from - lookback, timestamp_from]``: resampled to the step,
gap-filled, the last ``window`` grid values fed to the model.  Many runs
(a backfill) are computed in one job: readings are aggregated once per
(key, bucket) with the part of each bucket that lies exactly on its start
kept apart, so every run's edge buckets are exact without rereading.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.carbon import EMISSION_FACTOR
from wattline.functions.times import floor_to_minutes, seconds_between
from wattline.operators import forecaster as fcast
from wattline.operators import forecasts as fc
from wattline.operators.series import scan_power
from wattline.sources.store import PartTable

LOOKBACK_MIN = 720
WINDOW = 72
STEP_MIN = 1
OUTPUT_COLUMNS = ["timestamp_from", "timestamp_to", "horizon_steps", "model_version", "status", "points",
                  "predicted_power_w", "predicted_co2_kg", "last_reading_age_s", "load_level"]

FORECASTS = ("timestamp_to timestamp, model_version string, timestamp_from timestamp, horizon_steps int, predicted_power_w double, "
             "predicted_co2_kg double, recommended_strategy struct<load_level:string,summary:string,recommendations:array<string>>")


def forecast_table(spark: SparkSession, base: str) -> PartTable:
    """A lasting forecast table kept by day of ``timestamp_to``, so that one forecast rewrites one day."""
    return PartTable(spark, base, FORECASTS, F.date_format("timestamp_to", "yyyy-MM-dd"))


def run_times(as_of: DataFrame, step_min: int = STEP_MIN) -> DataFrame:
    """``timestamp_to = floor(as_of + step)`` and ``timestamp_from = timestamp_to - step`` per ``as_of``."""
    to = floor_to_minutes(F.col("as_of") + F.expr(f"INTERVAL {step_min} MINUTES"), step_min)
    return (as_of.withColumn("timestamp_to", to)
            .withColumn("timestamp_from", F.col("timestamp_to") - F.expr(f"INTERVAL {step_min} MINUTES")))


def _windows(window: int, step_min: int, keys: list[str]):
    step = np.timedelta64(step_min * 60_000_000, "us")

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket")
        buckets = pdf["bucket"].to_numpy(dtype="datetime64[us]")
        first, last = buckets[0], buckets[-1]
        points = int((last - first) // step) + 1
        grid = np.full(points, np.nan)
        grid[((buckets - first) // step).astype(np.int64)] = pdf["mean"].to_numpy(dtype=np.float64)
        idx = np.where(~np.isnan(grid), np.arange(points), 0)
        np.maximum.accumulate(idx, out=idx)
        filled = grid[idx]
        win = filled[-window:].tolist() if points >= window else None
        row = {c: pdf[c].iloc[0] for c in ["timestamp_from", *keys]}
        row.update(points=points, last_ts=pdf["tmax"].max(), window=win)
        return pd.DataFrame([row])
    return build


def bucket_stats(readings: DataFrame, keys: Sequence[str] = (), step_min: int = STEP_MIN) -> DataFrame:
    """Per (key, bucket): sum, count and latest time of readings, with the part exactly on the bucket start."""
    b = floor_to_minutes(F.col("ts"), step_min)
    on_start = F.col("ts") == F.col("bucket")
    return (readings.withColumn("bucket", b).groupBy(*keys, "bucket").agg(
        F.sum("power_w").alias("s"), F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.when(on_start, F.col("power_w"))), F.lit(0.0)).alias("s0"),
        F.count_if(on_start).alias("n0"), F.max("ts").alias("tmax")))


def merge_stats(stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Combine partial bucket statistics (for example one set per micro-batch)."""
    return stats.groupBy(*keys, "bucket").agg(F.sum("s").alias("s"), F.sum("n").alias("n"),
                                              F.sum("s0").alias("s0"), F.sum("n0").alias("n0"),
                                              F.max("tmax").alias("tmax"))


def forecast_runs(spark: SparkSession, readings: DataFrame, runs: DataFrame, models: dict[str, dict],
                  keys: Sequence[str] = (), step_min: int = STEP_MIN, window: int = WINDOW,
                  lookback_min: int = LOOKBACK_MIN, hidden: int = 64, stats: DataFrame | None = None) -> DataFrame:
    """Forecast for every run (``timestamp_from``) and key with readings in the look-back.

    ``readings`` has ``ts``, ``power_w`` and the key columns (or pass
    ``stats`` from ``bucket_stats``).  Returns ``timestamp_from``, keys,
    ``points``, ``last_reading_age_s``, ``status`` and ``predicted_power_w``
    (null when fewer than ``window`` points).
    """
    keys = list(keys)
    agg = stats if stats is not None else bucket_stats(readings, keys, step_min)
    lookback = F.expr(f"INTERVAL {lookback_min} MINUTES")
    pairs = runs.select("timestamp_from", F.explode(F.sequence(F.col("timestamp_from") - lookback,
                                                                F.col("timestamp_from"),
                                                                F.expr(f"INTERVAL {step_min} MINUTES"))).alias("bucket"))
    j = pairs.join(agg, "bucket")
    first = F.col("bucket") == F.col("timestamp_from") - lookback
    last = F.col("bucket") == F.col("timestamp_from")
    j = (j.withColumn("_n", F.when(first, F.col("n") - F.col("n0")).when(last, F.col("n0")).otherwise(F.col("n")))
         .withColumn("_s", F.when(first, F.col("s") - F.col("s0")).when(last, F.col("s0")).otherwise(F.col("s")))
         .withColumn("tmax", F.when(last, F.col("timestamp_from")).otherwise(F.col("tmax")))
         .where(F.col("_n") > 0)
         .withColumn("mean", F.col("_s") / F.col("_n")))
    key_ddl = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in agg.schema.fields if f.name in keys)
    built = (j.select("timestamp_from", *keys, "bucket", "mean", "tmax")
             .groupBy("timestamp_from", *keys)
             .applyInPandas(_windows(window, step_min, keys),
                            f"timestamp_from timestamp{key_ddl}, points int, last_ts timestamp, window array<double>"))
    built = built.withColumn(fcast.KEY_COL, fcast.series_key(keys))
    pred = fcast.predict_windows(spark, built, models, hidden)
    return pred.select(
        "timestamp_from", *keys, "points",
        seconds_between(F.col("timestamp_from"), F.col("last_ts")).alias("last_reading_age_s"),
        F.when(F.col("window").isNull(), F.lit("insufficient_data")).otherwise(F.lit("ok")).alias("status"),
        F.when(F.col("window").isNotNull(), F.col("prediction")).alias("predicted_power_w"))


def finish(df: DataFrame, step_min: int, model_version: str) -> DataFrame:
    """Add the forecast table's columns: times, horizon, CO2, version."""
    p = F.col("predicted_power_w")
    return (df.withColumn("timestamp_to", F.col("timestamp_from") + F.expr(f"INTERVAL {step_min} MINUTES"))
            .withColumn("horizon_steps", F.lit(1))
            .withColumn("model_version", F.lit(model_version))
            .withColumn("predicted_co2_kg", p / 1000.0 / 60.0 * EMISSION_FACTOR))


def as_forecast_rows(df: DataFrame) -> DataFrame:
    """Rows shaped like the forecast table, with the strategy struct, for upserting."""
    return df.select("timestamp_to", "model_version", "timestamp_from", F.col("horizon_steps").cast("int"),
                     "predicted_power_w", "predicted_co2_kg",
                     fc.advice(F.col("load_level")).alias("recommended_strategy"))


def readings_for(cleaned: DataFrame, keys: Sequence[str] = (), first: Column | None = None, last: Column | None = None,
                 days: int = 30) -> DataFrame:
    """Readings that forecasts made from ``first`` to ``last`` look at, for themselves and their grades; all without bounds."""
    start = None if first is None else first - F.make_dt_interval(days=F.lit(days))
    end = None if last is None else last + F.expr("INTERVAL 1 MINUTE")
    return scan_power(cleaned, start, end, keys=list(keys))
