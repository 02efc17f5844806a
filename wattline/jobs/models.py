"""Jobs that train, store and apply the anomaly model and the power forecaster.

Models live in a store under the session's shared checkpoint folder, one
store per table root.  Forecast and scoring jobs load the stored version and
train it first only when it is missing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.times import event_time
from wattline.jobs.common import BACKFILL_DAY, FORECAST_AS_OF, load, ts_literal
from wattline.operators import anomaly
from wattline.operators import forecaster as fcast
from wattline.operators import forecasts as fc
from wattline.operators import series as ser
from wattline.operators.thresholds import trailing_percentiles
from wattline.plans import forecasting as plan
from wattline.plans import training
from wattline.session import checkpoint_root, scratch_path
from wattline.sources.models import has_model, load_model, save_model, versions

ANOMALY_KIND = "anomaly_forest"
ANOMALY_META = "anomaly_forest_meta"


def model_store(spark: SparkSession, root: str) -> str:
    """The model store of the tables under ``root``."""
    return f"{checkpoint_root(spark)}/models/{_root_tag(root)}"


def _root_tag(root: str) -> str:
    """A short name for a table root, the same from any working folder."""
    whole = root if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", root) else os.path.abspath(root)
    return hashlib.sha1(whole.rstrip("/").encode()).hexdigest()[:12]


# Anomaly model -------------------------------------------------------------

def anomaly_training_rows(cleaned: DataFrame) -> DataFrame:
    """Readings labelled normal (null labels excluded) with all four features present."""
    cond = F.col("is_anomaly") == F.lit(False)
    for c in anomaly.FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cleaned.where(cond).select("id", *anomaly.FEATURES)


def fit_and_store_anomaly_model(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    version = version or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d")
    nodes, meta = anomaly.fit_isolation_forest(anomaly_training_rows(load(spark, root, "energy_cleaned")))
    store = model_store(spark, root)
    save_model(nodes, store, ANOMALY_KIND, version)
    summary = spark.createDataFrame([(version, meta["n_train"], meta["trees"], meta["sample_size"],
                                      meta["max_depth"])],
                                    "model_version string, n_train long, trees int, sample_size int, max_depth int")
    save_model(summary.drop("model_version"), store, ANOMALY_META, version)
    return summary


def train_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the isolation forest on normal readings and store it as today's version."""
    return fit_and_store_anomaly_model(spark, root)


def current_anomaly_model(spark: SparkSession, root: str, train_if_missing: bool = True):
    """(node table, sample size) of the newest stored version, or ``(None, 0)``."""
    store = model_store(spark, root)
    found = versions(spark, store, ANOMALY_KIND)
    if not found and train_if_missing:
        fit_and_store_anomaly_model(spark, root)
        found = versions(spark, store, ANOMALY_KIND)
    if not found:
        return None, 0
    version = found[-1]
    meta = load_model(spark, store, ANOMALY_META, version).first()
    return load_model(spark, store, ANOMALY_KIND, version), int(meta.sample_size)


def score_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Flag unusual cleaned readings with the current anomaly model."""
    nodes, sample_size = current_anomaly_model(spark, root)
    cleaned = load(spark, root, "energy_cleaned").select("id", *anomaly.FEATURES)
    out = anomaly.score_anomalies(spark, cleaned, nodes, sample_size or anomaly.SAMPLE)
    return out.select("id", "anomaly_score", "is_anomaly", "anomaly_reason")


def anomaly_rate_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Per device and day, the share of readings that the model flags beside the share that the stored labels flag."""
    nodes, sample_size = current_anomaly_model(spark, root)
    cleaned = load(spark, root, "energy_cleaned").select(
        "device_id", F.to_date(event_time(F.col("timestamp_utc"))).alias("day"), F.col("is_anomaly").alias("label"), *anomaly.FEATURES)
    scored = anomaly.score_anomalies(spark, cleaned.where("device_id IS NOT NULL AND day IS NOT NULL"), nodes, sample_size or anomaly.SAMPLE)
    counts = scored.groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("is_anomaly").alias("flagged"), F.count("label").alias("labelled"),
        F.count_if("label").alias("label_anomalies"), F.count_if(F.col("is_anomaly") & F.col("label")).alias("both"))
    return counts.select("device_id", "day", "readings", "flagged", (F.col("flagged") / F.col("readings")).alias("flagged_share"), "labelled",
                         "label_anomalies", F.try_divide("label_anomalies", "labelled").alias("label_share"), "both")


# Forecaster ----------------------------------------------------------------

def train_forecaster(spark: SparkSession, root: str) -> DataFrame:
    """Train the fleet-wide forecaster on the whole cleaned history and store it as ``lstm_v1``."""
    report = training.train_forecaster(spark, load(spark, root, "energy_cleaned"), model_store(spark, root))
    return report.drop(fcast.KEY_COL)


def fit_forecaster(spark: SparkSession, root: str) -> DataFrame:
    """Fit the recurrent forecaster with early stopping; report epochs and validation loss."""
    report = training.train_forecaster(spark, load(spark, root, "energy_cleaned"), model_store(spark, root),
                                       version="lstm_fit")
    return report.select("model_version", "n_train", "n_validation", "epochs_run", "rmse_w", "mape_pct")


def model_store_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every stored model version with its row count, after making sure both models exist."""
    store = model_store(spark, root)
    current_anomaly_model(spark, root)
    training.forecaster_models(spark, load(spark, root, "energy_cleaned"), store)
    rows = []
    for kind in (ANOMALY_KIND, training.FORECASTER):
        for v in versions(spark, store, kind):
            rows.append((kind, v, load_model(spark, store, kind, v).count()))
    return spark.createDataFrame(rows, "kind string, model_version string, rows long")


def _models(spark: SparkSession, root: str, keys=()):
    return training.forecaster_models(spark, load(spark, root, "energy_cleaned"), model_store(spark, root), keys)


def _graded_single(readings: DataFrame, out: DataFrame, as_of) -> DataFrame:
    th = fc.power_thresholds(readings, as_of)
    return out.crossJoin(F.broadcast(th)).withColumn(
        "load_level", fc.band(F.col("predicted_power_w"), F.col("p20"), F.col("p80")))


def _upsert(spark: SparkSession, root: str, rows: DataFrame, out: str | None) -> None:
    """Merge the forecasts made into the newest state of the forecast table; runs without enough data change nothing."""
    base = out or f"{checkpoint_root(spark)}/forecasts/{_root_tag(root)}"
    table = plan.forecast_table(spark, base)
    if not table.exists():
        table.replace(fc.current_forecasts(load(spark, root, "forecasts")).select(*fc.FORECAST_KEY, *fc.FORECAST_VALUES))
    table.merge(plan.as_forecast_rows(rows.where("status = 'ok'")), fc.FORECAST_KEY)


def _runs(spark: SparkSession, root: str, as_of: DataFrame, first, last, keys=(), out: str | None = None,
          grade: str = "single", as_of_value=None) -> DataFrame:
    readings = plan.readings_for(load(spark, root, "energy_cleaned"), keys, first, last)
    models = _models(spark, root, keys)
    runs = plan.run_times(as_of)
    res = plan.forecast_runs(spark, readings, runs.select("timestamp_from"), models, keys)
    if keys:
        df = runs.join(res, "timestamp_from", "inner")
    else:
        df = runs.join(res, "timestamp_from", "left").fillna({"status": "insufficient_data", "points": 0})
    df = plan.finish(df.drop("timestamp_to"), plan.STEP_MIN, training.FORECASTER_VERSION)
    if grade == "single":
        df = _graded_single(readings, df, as_of_value)
    else:
        th = trailing_percentiles(readings, as_of.select(F.col("as_of").alias("at")), on_minutes=False)
        df = df.join(th, df["as_of"] == th["at"], "left").withColumn(
            "load_level", fc.band(F.col("predicted_power_w"), F.col("p20"), F.col("p80")))
    df = df.checkpoint(eager=True)
    if not keys:
        _upsert(spark, root, df, out)
    return df


def run_forecast(spark: SparkSession, root: str, as_of=FORECAST_AS_OF, out: str | None = None) -> DataFrame:
    """One fleet-wide next-minute forecast at ``as_of``, graded and upserted into the forecast table."""
    checkpoint_root(spark)
    runs = spark.range(1).select(ts_literal(as_of).alias("as_of"))
    df = _runs(spark, root, runs, ts_literal(as_of), ts_literal(as_of), out=out, as_of_value=as_of)
    return df.select(*plan.OUTPUT_COLUMNS)


def backfill_forecasts(spark: SparkSession, root: str, day=BACKFILL_DAY, out: str | None = None) -> DataFrame:
    """Forecasts for every minute of a past day, as if the job had run each minute, upserted at once."""
    checkpoint_root(spark)
    start = ts_literal(f"{day} 00:00:30")
    runs = spark.range(1440).select((start + F.make_dt_interval(mins=F.col("id").cast("int"))).alias("as_of"))
    df = _runs(spark, root, runs, start, start + F.expr("INTERVAL 1 DAY"), out=out, grade="trailing")
    return df.select(*plan.OUTPUT_COLUMNS)


def forecast_by_location(spark: SparkSession, root: str, as_of=FORECAST_AS_OF) -> DataFrame:
    """Next-minute forecasts per site, each from its own series and its own model."""
    checkpoint_root(spark)
    runs = spark.range(1).select(ts_literal(as_of).alias("as_of"))
    df = _runs(spark, root, runs, ts_literal(as_of), ts_literal(as_of), keys=["location"], as_of_value=as_of)
    return df.select("location", "timestamp_to", "status", "points", "predicted_power_w", "predicted_co2_kg",
                     "last_reading_age_s")


def forecast_next(spark: SparkSession, root: str, window: int = plan.WINDOW) -> DataFrame:
    """The next value after the end of the filled fleet series, from its last 72 grid values."""
    checkpoint_root(spark)
    cleaned = load(spark, root, "energy_cleaned")
    models = _models(spark, root)
    filled = ser.fill_gaps(ser.resample_power(ser.scan_power(cleaned), 1))
    last = filled.orderBy(F.col("bucket_start").desc()).limit(window)
    agg = last.agg(F.sort_array(F.collect_list(F.struct("bucket_start", "power_w"))).alias("_pts"),
                   F.max("bucket_start").alias("last_bucket"), F.count(F.lit(1)).alias("points"))
    agg = (agg.withColumn("window", F.when(F.col("points") >= window, F.transform("_pts", lambda p: p["power_w"])))
           .withColumn(fcast.KEY_COL, F.lit("{}")))
    pred = fcast.predict_windows(spark, agg, models, 64)
    return pred.select(fcast.KEY_COL, "last_bucket",
                       (F.col("last_bucket") + F.expr("INTERVAL 1 MINUTE")).alias("next_bucket"),
                       F.col("points").cast("int").alias("points"),
                       F.col("prediction").alias("predicted_power_w"),
                       (F.col("prediction") / 1000.0 / 60.0 * 0.502).alias("predicted_co2_kg"))
