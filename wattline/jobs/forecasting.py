"""Jobs over the forecast table: merging new forecasts and grading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.jobs.common import UPSERT_SPLIT, load, ts_literal
from wattline.operators import forecasts as fc
from wattline.operators.series import scan_power
from wattline.operators.thresholds import trailing_percentiles
from wattline.session import scratch_path
from wattline.sources.store import write_snapshot

UPSERT_COLUMNS = ["timestamp_to", "model_version", "timestamp_from", "horizon_steps", "predicted_power_w",
                  "predicted_co2_kg", "recommended_strategy"]


def upsert_forecasts(spark: SparkSession, root: str, split_at=UPSERT_SPLIT, out: str | None = None) -> DataFrame:
    """Merge the forecasts created after ``split_at`` into those created before, as a new snapshot."""
    forecasts = load(spark, root, "forecasts")
    cut = ts_literal(split_at)
    current = fc.current_forecasts(forecasts.where(F.col("created_at") < cut))
    batch = fc.current_forecasts(forecasts.where(F.col("created_at") >= cut))
    merged = fc.upsert_forecasts(current, batch).select(*UPSERT_COLUMNS)
    return write_snapshot(merged, out or scratch_path(spark, "forecasts"))


def graded_forecasts(forecasts: DataFrame, readings: DataFrame, days: int = 30) -> DataFrame:
    """Current forecasts with trailing p20 / p80 at their start and the load grade with advice."""
    current = fc.current_forecasts(forecasts)
    th = trailing_percentiles(readings, current.select(F.col("timestamp_from").alias("at")), days)
    df = current.join(th, current["timestamp_from"] == th["at"], "left").drop("at")
    return fc.recommend(df)


def recommend_strategy(spark: SparkSession, root: str) -> DataFrame:
    """Every current forecast graded HIGH / MID / LOW against trailing 30-day thresholds, with advice."""
    forecasts = load(spark, root, "forecasts")
    first, last = (ts_literal(t) for t in forecasts.agg(F.min("timestamp_from").cast("string"), F.max("timestamp_from").cast("string")).first())
    readings = scan_power(load(spark, root, "energy_cleaned"), first - F.expr("INTERVAL 30 DAYS"), last + F.expr("INTERVAL 1 MINUTE"))
    df = graded_forecasts(forecasts, readings)
    return df.select("timestamp_to", "model_version", "predicted_power_w", "p20", "p80", "load_level", "summary",
                     "recommendations")
