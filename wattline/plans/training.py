"""Training the forecaster and the anomaly model from the cleaned history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import forecaster as fcast
from wattline.operators import series as ser
from wattline.operators.forecasts import DOUBLE_EPSILON
from wattline.session import checkpoint_root
from wattline.sources.models import has_model, load_model, save_model

FORECASTER = "forecaster"
FORECASTER_VERSION = "lstm_v1"


def training_sequences(cleaned: DataFrame, keys: Sequence[str] = (), window: int = ser.SEQUENCE_WINDOW,
                       train: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Raw-watt sequences with their split, and the per-key series statistics.

    The scaler is fitted on each key's whole filled series, before the split.
    """
    keys = list(keys)
    readings = ser.scan_power(cleaned, keys=keys)
    # One row per key and minute; cut the lineage once so the scaler and the sequences share it.
    filled = ser.fill_gaps(ser.resample_power(readings, 1, keys), keys).checkpoint(eager=True)
    stats = filled.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_points"), F.min("power_w").alias("min_w"),
                                      F.max("power_w").alias("max_w"))
    seqs = ser.chronological_split(ser.make_sequences(filled, window, keys=keys), train, keys)
    seqs = seqs.withColumn(fcast.KEY_COL, fcast.series_key(keys))
    stats = stats.withColumn(fcast.KEY_COL, fcast.series_key(keys))
    return seqs, stats


def _scaled(seqs: DataFrame, stats: DataFrame) -> DataFrame:
    df = seqs.join(stats.select(fcast.KEY_COL, "min_w", "max_w"), fcast.KEY_COL)
    span = F.col("max_w") - F.col("min_w")
    scale = lambda c: F.when(span == 0, F.lit(0.0)).otherwise((c - F.col("min_w")) / span)
    return df.select(fcast.KEY_COL, "seq_index", "split", F.transform("features", scale).alias("features"),
                     scale(F.col("label")).alias("label"))


def forecaster_kind(keys: Sequence[str] = ()) -> str:
    """Store kind of the forecaster trained with ``keys`` (one model per key value)."""
    return FORECASTER if not keys else f"{FORECASTER}_by_{'_'.join(keys)}"


def train_forecaster(spark: SparkSession, cleaned: DataFrame, store: str, keys: Sequence[str] = (),
                     version: str = FORECASTER_VERSION, config: fcast.TrainConfig = fcast.TrainConfig()) -> DataFrame:
    """Train, report hold-out error in watts, and save weights with their scaler under ``version``.

    Returns one report row per key.  Fails when there are no sequences.
    """
    checkpoint_root(spark)
    keys = list(keys)
    seqs, stats = training_sequences(cleaned, keys, 72)
    seqs = seqs.checkpoint(eager=True)
    counts = {r[fcast.KEY_COL]: r for r in seqs.groupBy(fcast.KEY_COL).agg(
        F.count(F.lit(1)).alias("n_sequences"), F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "validation").alias("n_validation")).collect()}
    if not counts:
        raise ValueError("no training sequences: the series is shorter than the window")
    stat_rows = {r[fcast.KEY_COL]: r for r in stats.collect()}
    stats = spark.createDataFrame([(k, float(r.min_w), float(r.max_w)) for k, r in stat_rows.items()],
                                  f"{fcast.KEY_COL} string, min_w double, max_w double")
    fitted = fcast.fit_forecaster(spark, _scaled(seqs, stats), config)
    for key, m in fitted.items():
        m["min_w"], m["max_w"] = stat_rows[key].min_w, stat_rows[key].max_w
    val = seqs.where(F.col("split") == "validation").select(fcast.KEY_COL, "features", "label")
    preds = fcast.predict_windows(spark, val, fitted, config.hidden, features_col="features")
    err = F.col("prediction") - F.col("label")
    acc = {r[fcast.KEY_COL]: r for r in preds.groupBy(fcast.KEY_COL).agg(
        F.sqrt(F.avg(err * err)).alias("rmse_w"),
        (F.avg(F.abs(err) / F.greatest(F.abs(F.col("label")), F.lit(DOUBLE_EPSILON))) * 100.0).alias("mape_pct")
    ).collect()}
    save_model(fcast.models_to_frame(spark, fitted), store, forecaster_kind(keys), version)
    seqs.unpersist()
    rows = []
    for key in sorted(fitted):
        c, s, a = counts.get(key), stat_rows[key], acc.get(key)
        rows.append((key, version, int(s.n_points), int(c.n_sequences) if c else 0, int(c.n_train) if c else 0,
                     int(c.n_validation) if c else 0, float(s.min_w), float(s.max_w), int(fitted[key]["epochs_run"]),
                     a.rmse_w if a else None, a.mape_pct if a else None))
    return spark.createDataFrame(rows, f"{fcast.KEY_COL} string, model_version string, n_points long, "
                                       "n_sequences long, n_train long, n_validation long, min_w double, max_w double, "
                                       "epochs_run int, rmse_w double, mape_pct double")


def forecaster_models(spark: SparkSession, cleaned: DataFrame, store: str, keys: Sequence[str] = (),
                      version: str = FORECASTER_VERSION) -> dict[str, dict]:
    """Load a stored forecaster version, training and saving it first when the store lacks it."""
    kind = forecaster_kind(keys)
    if not has_model(spark, store, kind, version):
        train_forecaster(spark, cleaned, store, keys, version)
    return fcast.frame_to_models(load_model(spark, store, kind, version))
