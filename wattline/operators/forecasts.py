"""Forecast bookkeeping and error reports.

The forecast table is appended to by every forecast run; a key
``(timestamp_to, model_version)`` that was run again holds several rows and
the newest ``created_at`` is current.  Reports pair each minute's actual fleet
power with the forecast for that minute and aggregate the errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.carbon import EMISSION_FACTOR
from wattline.operators.ordered import _key_join
from wattline.operators.series import _ts, regular_grid

FORECAST_KEY = ("timestamp_to", "model_version")
FORECAST_VALUES = ("timestamp_from", "horizon_steps", "predicted_power_w", "predicted_co2_kg",
                   "recommended_strategy")
DEFAULT_THRESHOLDS = (100.0, 400.0)
# Machine epsilon of a double: the floor under |actual| in percentage errors.
DOUBLE_EPSILON = 2.220446049250313e-16


def current_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per ``(timestamp_to, model_version)``: the newest ``created_at``.

    Ties go to the larger prediction.  ``max_by`` aggregates partially before
    the shuffle, so a key run many times costs no more than one.
    """
    cols = [c for c in forecasts.columns if c not in FORECAST_KEY]
    best = F.max_by(F.struct(*cols), F.struct("created_at", "predicted_power_w"))
    return (forecasts.groupBy(*FORECAST_KEY).agg(best.alias("_row"))
            .select(*FORECAST_KEY, *[F.col(f"_row.{c}").alias(c) for c in cols]))


def minute_kwh(watts: Column) -> Column:
    return watts / 1000.0 / 60.0


def join_actual_forecast(actual: DataFrame, forecasts: DataFrame, start, end,
                         model_version: str = "lstm_v1", align: str = "bucket") -> DataFrame:
    """Pair actual minute buckets with the current forecast for that minute.

    ``actual`` is a resampled series (``bucket_start``, ``power_w``).  With
    ``align='bucket'`` a bucket joins the forecast whose ``timestamp_from``
    equals its start (the forecast is made for the minute that begins there);
    ``'exact'`` joins on ``timestamp_to`` instead.  Buckets or forecasts
    without a partner, or with a null wattage, are dropped.
    """
    lo, hi = _ts(start), _ts(end)
    act = (actual.where(F.col("power_w").isNotNull() & (F.col("bucket_start") >= lo) & (F.col("bucket_start") < hi))
           .select(F.col("bucket_start").alias("ts"), F.col("power_w").alias("actual_power_w")))
    join_col = "timestamp_from" if align == "bucket" else "timestamp_to"
    fc = (current_forecasts(forecasts.where(F.col("model_version") == model_version))
          .where(F.col("predicted_power_w").isNotNull())
          .select(F.col(join_col).alias("ts"), "predicted_power_w", "predicted_co2_kg"))
    j = act.join(fc, "ts", "inner")
    a, p = F.col("actual_power_w"), F.col("predicted_power_w")
    abs_err = F.abs(a - p)
    return j.select(
        "ts", "actual_power_w", "predicted_power_w",
        minute_kwh(a).alias("actual_kwh"), minute_kwh(p).alias("predicted_kwh"),
        (minute_kwh(a) * EMISSION_FACTOR).alias("actual_co2_kg"), "predicted_co2_kg",
        abs_err.alias("abs_err"), (abs_err * abs_err).alias("sq_err"),
        F.when(a != 0, abs_err / a * 100.0).alias("ape"))


def _error_aggs() -> list[Column]:
    return [F.avg("actual_power_w").alias("actual_power_w"), F.avg("predicted_power_w").alias("predicted_power_w"),
            F.sum("actual_co2_kg").alias("actual_co2_kg"), F.sum("predicted_co2_kg").alias("predicted_co2_kg"),
            F.sum("actual_kwh").alias("actual_kwh"), F.sum("predicted_kwh").alias("predicted_kwh"),
            F.avg("abs_err").alias("avg_mae_w"), F.sqrt(F.avg("sq_err")).alias("avg_rmse_w"),
            F.avg("ape").alias("avg_mape_w")]


GRANULARITY_MINUTES = {"minute": 1, "hour": 60}


def emissions_series(joined: DataFrame, gran: str = "hour") -> DataFrame:
    """Per UTC minute, hour or day: mean watts, summed energy and CO2, MAE, RMSE, MAPE.

    Buckets run from the first to the last one holding a joined row; an empty
    bucket has sums 0 and null means.
    """
    if gran not in ("minute", "hour", "day"):
        raise ValueError("gran must be 'minute', 'hour' or 'day'")
    agg = joined.groupBy(F.date_trunc(gran, F.col("ts")).alias("timestamp")).agg(*_error_aggs())
    bounds = agg.agg(F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi")).where(F.col("_lo").isNotNull())
    if gran == "day":
        grid = bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("timestamp"))
    else:
        grid = regular_grid(bounds, [], "_lo", "_hi", GRANULARITY_MINUTES[gran], out="timestamp")
    out = grid.join(agg, "timestamp", "left")
    for c in ("actual_co2_kg", "predicted_co2_kg", "actual_kwh", "predicted_kwh"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    return out.select("timestamp", "actual_power_w", "predicted_power_w", "actual_co2_kg", "predicted_co2_kg",
                      "actual_kwh", "predicted_kwh", "avg_mae_w", "avg_rmse_w", "avg_mape_w")


def band(value: Column, p20: Column, p80: Column) -> Column:
    """HIGH at or above p80 (tested first), LOW at or below p20, else MID; null stays null."""
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(value >= p80, F.lit("HIGH")).when(value <= p20, F.lit("LOW")).otherwise(F.lit("MID")))


def compare_segments(joined: DataFrame) -> DataFrame:
    """Error and CO2 per load band, banded by p20 / p80 of actual watts in the input.

    The exact percentile keeps a value -> count map; the joined input has at
    most one row per minute, so the map stays small.
    """
    th = joined.agg(F.percentile("actual_power_w", F.array(F.lit(0.2), F.lit(0.8))).alias("_p"))
    th = th.select(F.col("_p")[0].alias("p20"), F.col("_p")[1].alias("p80"))
    df = joined.crossJoin(F.broadcast(th)).withColumn("band", band(F.col("actual_power_w"), F.col("p20"), F.col("p80")))
    return (df.groupBy("band").agg(
        F.avg("abs_err").alias("MAE_W"), F.sqrt(F.avg("sq_err")).alias("RMSE_W"), F.avg("ape").alias("MAPE_W"),
        F.sum("predicted_co2_kg").alias("pred_co2_sum"), F.sum("actual_co2_kg").alias("actual_co2_sum"),
        F.first("p20").alias("p20"), F.first("p80").alias("p80")))


def forecast_model_comparison(actual: DataFrame, forecasts: DataFrame, start, end) -> DataFrame:
    """Daily error of every model version against the same actual series."""
    lo, hi = _ts(start), _ts(end)
    act = (actual.where(F.col("power_w").isNotNull() & (F.col("bucket_start") >= lo) & (F.col("bucket_start") < hi))
           .select(F.col("bucket_start").alias("ts"), F.col("power_w").alias("actual_power_w")))
    fc = (current_forecasts(forecasts).where(F.col("predicted_power_w").isNotNull())
          .select("model_version", F.col("timestamp_from").alias("ts"), "predicted_power_w", "predicted_co2_kg"))
    j = fc.join(act, "ts", "inner")
    a, p = F.col("actual_power_w"), F.col("predicted_power_w")
    err = F.abs(a - p)
    return (j.groupBy("model_version", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("minutes"), F.avg(err).alias("mae_w"), F.sqrt(F.avg(err * err)).alias("rmse_w"),
        F.avg(F.when(a != 0, err / a * 100.0)).alias("mape_pct"),
        F.sum(minute_kwh(a) * EMISSION_FACTOR).alias("actual_co2_kg"),
        F.sum("predicted_co2_kg").alias("predicted_co2_kg")))


def latest_kpi(forecasts: DataFrame, readings: DataFrame, as_of) -> DataFrame:
    """The latest forecast of any model version beside the actual power of its minute.

    One row; with no forecast at all, ``ts = as_of`` and everything else null.
    ``readings`` are scanned readings (``ts``, ``power_w``).
    """
    cols = [c for c in forecasts.columns if c != "timestamp_to"]
    last = forecasts.agg(F.max_by(F.struct("timestamp_to", *cols),
                                  F.struct("timestamp_to", "created_at", "model_version")).alias("f"))
    last = last.select(F.col("f.timestamp_to").alias("_to"), F.col("f.timestamp_from").alias("_from"),
                       F.col("f.model_version").alias("model_version"),
                       F.col("f.predicted_power_w").alias("predicted_power_w"),
                       F.col("f.predicted_co2_kg").alias("predicted_co2_kg"))
    minute = (readings.withColumn("_from", F.date_trunc("minute", F.col("ts")))
              .join(F.broadcast(last.select("_from").where(F.col("_from").isNotNull())), "_from", "left_semi")
              .groupBy("_from").agg(F.avg("power_w").alias("actual_power_w")))
    out = last.join(minute, "_from", "left")
    a = F.col("actual_power_w")
    return out.select(
        F.coalesce(F.col("_to"), _ts(as_of)).alias("ts"), "model_version", "predicted_power_w", "predicted_co2_kg",
        minute_kwh(F.col("predicted_power_w")).alias("predicted_kwh"), "actual_power_w",
        minute_kwh(a).alias("actual_kwh"), (minute_kwh(a) * EMISSION_FACTOR).alias("actual_co2_kg"))


def power_thresholds(readings: DataFrame, as_of=None, days: int = 30, keys: Sequence[str] = (),
                     default: tuple[float, float] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Interpolated p20 and p80 of watts over ``[as_of - days, as_of]``; defaults when empty.

    The exact percentile aggregates partially as a value -> count map; agent
    watts carry two decimals and a bounded range, so the map stays bounded
    however many readings there are.
    """
    df = readings
    if as_of is not None:
        hi = _ts(as_of)
        df = df.where((F.col("ts") >= hi - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("ts") <= hi))
    agg = df.groupBy(*keys).agg(F.percentile("power_w", F.array(F.lit(0.2), F.lit(0.8))).alias("_p"))
    return agg.select(*keys, F.coalesce(F.col("_p")[0], F.lit(default[0])).alias("p20"),
                      F.coalesce(F.col("_p")[1], F.lit(default[1])).alias("p80"))


def approx_power_thresholds(readings: DataFrame, keys: Sequence[str] = ("device_id",),
                            accuracy: int = 1000) -> DataFrame:
    """Per key, p20 and p80 within a rank error of ``1 / accuracy``.

    ``percentile_approx`` keeps a bounded sketch per key instead of every
    value, so hot keys cost no more memory than quiet ones; with at most
    ``accuracy / 10`` values a key's answer is the exact lower quantile.
    """
    agg = readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("power_w", F.array(F.lit(0.2), F.lit(0.8)), accuracy).alias("_p"))
    return agg.select(*keys, "readings", F.col("_p")[0].alias("p20"), F.col("_p")[1].alias("p80"))


# Advice attached to a graded forecast: (summary, recommendations) per load level.
STRATEGY_ADVICE = {
    "HIGH": ("High load expected; reduce consumption.",
             ["Limit GPU power", "Move batch jobs off-peak", "Stop background programs"]),
    "MID": ("Moderate load expected; keep watching.", ["Keep monitoring"]),
    "LOW": ("Low load expected; a good time for heavy chores.",
            ["Run backups or model training now", "Do scheduled maintenance"]),
}


def advice(level: Column) -> Column:
    """``recommended_strategy`` struct for a load level; null level gives null."""
    def pick(i: int) -> Column:
        expr = None
        for name, adv in STRATEGY_ADVICE.items():
            val = F.lit(adv[0]) if i == 0 else F.array(*[F.lit(r) for r in adv[1]])
            expr = F.when(level == name, val) if expr is None else expr.when(level == name, val)
        return expr
    return F.when(level.isNotNull(), F.struct(level.alias("load_level"), pick(0).alias("summary"),
                                              pick(1).alias("recommendations")))


def recommend(df: DataFrame, value_col: str = "predicted_power_w") -> DataFrame:
    """Grade ``value_col`` against ``p20`` / ``p80`` columns and attach advice."""
    level = band(F.col(value_col), F.col("p20"), F.col("p80"))
    return (df.withColumn("load_level", level)
            .withColumn("_strategy", advice(F.col("load_level")))
            .withColumn("summary", F.col("_strategy.summary"))
            .withColumn("recommendations", F.col("_strategy.recommendations"))
            .drop("_strategy"))


def upsert_forecasts(current: DataFrame, new: DataFrame) -> DataFrame:
    """Insert new keys; replace every value column of keys already present.

    Both inputs must hold one row per key.  Idempotent: applying the same
    batch again changes nothing.
    """
    cols = [*FORECAST_KEY, *FORECAST_VALUES]
    kept = current.select(*cols).join(new.select(*FORECAST_KEY), list(FORECAST_KEY), "left_anti")
    return kept.unionByName(new.select(*cols))


def forecast_accuracy(preds: DataFrame, pred_col: str = "prediction", label_col: str = "label",
                      keys: Sequence[str] = ()) -> DataFrame:
    """Hold-out RMSE and MAPE in watts; a zero label divides by machine epsilon."""
    err = F.col(pred_col) - F.col(label_col)
    return preds.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse_w"),
        (F.avg(F.abs(err) / F.greatest(F.abs(F.col(label_col)), F.lit(DOUBLE_EPSILON))) * 100.0).alias("mape_pct"))


__all__ = ["current_forecasts", "join_actual_forecast", "emissions_series", "compare_segments",
           "forecast_model_comparison", "latest_kpi", "power_thresholds", "approx_power_thresholds",
           "recommend", "upsert_forecasts", "forecast_accuracy", "_key_join"]
