"""Forecasting every minute from the readings that have arrived by then.

A reading has two times: the minute it tells about and the minute it arrived.
The power series is kept per pair of the two, split by day, so what a run could
see is a sum over the pairs up to its own minute, however late readings come.

A micro-batch makes the runs that became due with its newest arrival, and again
those that saw too little because readings came out of order.  Runs are spread
by the hour: an hour's task gets at most one row for each minute of its
look-back and each minute of arrival within the hour, whatever the fleet's size.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.times import event_time, floor_to_minutes
from wattline.operators import forecaster as fcast
from wattline.operators import forecasts as fc
from wattline.plans import forecasting as plan
from wattline.session import materialize
from wattline.sources.store import append_batch, read_batches
from wattline.streaming.common import start

SERIES = "bucket timestamp, arrived timestamp, s double, n long, s0 double, n0 long, day string, batch string"
LEVELS = "power_w double, arrived_day date, n long, day string, batch string"
THRESHOLD_DAYS = 30


def _next_minute(ts: str) -> Column:
    """The first whole minute that is not before ``ts``."""
    return floor_to_minutes(F.timestamp_micros(F.unix_micros(ts) - 1), 1) + F.expr("INTERVAL 1 MINUTE")


def _at(minute: int) -> Column:
    """The instant that begins a minute counted from 1970."""
    return F.timestamp_seconds(F.lit(minute * 60))


def _day(minute: int) -> dt.date:
    return dt.datetime.fromtimestamp(minute * 60, dt.timezone.utc).date()


def _spread_runs(first: int, last: int, lookback: int, window: int):
    """Per hour: the last ``window`` values of the filled series that each run from ``first`` to ``last`` could see."""
    minute = np.timedelta64(1, "m")

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        hour = np.datetime64(pd.Timestamp(key[0]), "m")
        rows = rows.sort_values("seen")
        bucket = (rows["bucket"].to_numpy("datetime64[m]") - (hour - lookback * minute)) // minute
        borders = np.searchsorted((rows["seen"].to_numpy("datetime64[m]") - hour) // minute, np.arange(61))
        parts = rows[["s", "n", "s0", "n0"]].to_numpy(dtype=np.float64).T
        total = np.zeros((4, lookback + 60))
        times, windows = [], []
        for k in range(60):
            new = slice(borders[k], borders[k + 1])
            np.add.at(total, (slice(None), bucket[new]), parts[:, new])
            if not first <= hour.astype(np.int64) + k <= last:
                continue
            s, n, s0, n0 = total[:, k:k + lookback + 1].copy()
            s[0], n[0] = s[0] - s0[0], n[0] - n0[0]  # the look-back starts after its first instant
            s[-1], n[-1] = s0[-1], n0[-1]            # and ends with the run's own
            filled = np.flatnonzero(n > 0)
            if len(filled) and filled[-1] - filled[0] + 1 >= window:
                wanted = np.arange(filled[-1] - window + 1, filled[-1] + 1)
                source = filled[np.searchsorted(filled, wanted, side="right") - 1]
                times.append(hour + k * minute)
                windows.append((s[source] / n[source]).tolist())
        return pd.DataFrame({"timestamp_from": np.array(times, dtype="datetime64[us]"), "window": pd.Series(windows, dtype=object)})
    return build


def _windows(series: DataFrame, first: int, last: int) -> DataFrame:
    """``timestamp_from`` and ``window`` of every run from ``first`` to ``last`` that has enough points."""
    until = F.col("bucket") + F.expr(f"INTERVAL {plan.LOOKBACK_MIN} MINUTES")
    hours = F.sequence(F.date_trunc("hour", F.greatest("bucket", "arrived", _at(first))), F.date_trunc("hour", F.least(until, _at(last))),
                       F.expr("INTERVAL 1 HOUR"))
    seen = series.where((F.greatest("arrived", "bucket") <= _at(last)) & (until >= F.greatest("arrived", _at(first))))
    return (seen.select("bucket", "arrived", "s", "n", "s0", "n0", F.explode(hours).alias("hour"))
            .groupBy("hour", "bucket", F.greatest("arrived", "hour").alias("seen"))
            .agg(*[F.sum(c).alias(c) for c in ("s", "n", "s0", "n0")])
            .groupBy("hour").applyInPandas(_spread_runs(first, last, plan.LOOKBACK_MIN, plan.WINDOW),
                                           "timestamp_from timestamp, window array<double>"))


def _thresholds(levels: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per day, p20 and p80 of the 30 days before it, from the readings that had arrived when it began."""
    known, until = F.greatest(F.to_date("day"), "arrived_day"), F.date_add(F.to_date("day"), THRESHOLD_DAYS)
    days = F.sequence(F.greatest(F.date_add(known, 1), F.lit(first)), F.least(until, F.lit(last)))
    return (levels.where((known < F.lit(last)) & (known < until) & (until >= F.lit(first)))
            .select("power_w", "n", F.explode(days).alias("run_day")).groupBy("run_day", "power_w").agg(F.sum("n").alias("n"))
            .groupBy("run_day").agg(F.percentile("power_w", F.array(F.lit(0.2), F.lit(0.8)), F.col("n")).alias("p")))


class ForecastService:
    """Stores what arrives under ``out`` and makes forecasts for the whole minutes from ``first`` to ``last``.

    Minutes are counted from 1970.
    """

    def __init__(self, spark: SparkSession, models: dict, out: str, first: int, last: int, model_version: str = "lstm_v1"):
        self.spark, self.models, self.out = spark, models, out
        self.first, self.last, self.model_version = first, last, model_version
        self.table = plan.forecast_table(spark, f"{out}/forecasts")

    def _newest(self, before: int) -> tuple[int, int]:
        """The last micro-batch below ``before`` and the minute up to which runs have been made."""
        number = F.col("batch").cast("long")
        done = read_batches(self.spark, f"{self.out}/progress", "newest long, batch string").where(number < before)
        batch, newest = done.agg(F.max(number), F.max("newest")).first()
        return -1 if batch is None else batch, self.first - 1 if newest is None else newest

    def _stored(self, name: str, schema: str, first: dt.date, last: dt.date) -> DataFrame:
        return read_batches(self.spark, f"{self.out}/{name}", schema).where(F.col("day").between(str(first), str(last)))

    def _run(self, first: int, last: int, version: int) -> None:
        """Make the runs from ``first`` to ``last`` and merge their forecasts into version ``version`` of the table."""
        first, last = max(first, self.first), min(last, self.last)
        if first > last:
            return
        begin, end = _day(first), _day(last)
        runs = _windows(self._stored("series", SERIES, _day(first - plan.LOOKBACK_MIN), end), first, last)
        made = fcast.predict_windows(self.spark, runs.withColumn(fcast.KEY_COL, fcast.series_key([])), self.models, 64, out="predicted_power_w")
        thresholds = _thresholds(self._stored("levels", LEVELS, begin - dt.timedelta(days=THRESHOLD_DAYS), end), begin, end)
        made = made.withColumn("run_day", F.to_date("timestamp_from")).join(thresholds, "run_day", "left")
        low, high = (F.coalesce(F.col("p")[k], F.lit(fc.DEFAULT_THRESHOLDS[k])) for k in (0, 1))
        graded = plan.finish(made, plan.STEP_MIN, self.model_version).withColumn("load_level", fc.band(F.col("predicted_power_w"), low, high))
        self.table.merge(materialize(plan.as_forecast_rows(graded)), fc.FORECAST_KEY, version)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch of readings and make the runs that are due."""
        batch = materialize(batch.withColumn("bucket", floor_to_minutes("ts", 1)).withColumn("arrived", _next_minute("created_at"))
                            .withColumn("day", F.date_format("ts", "yyyy-MM-dd")))
        on_start = F.col("ts") == F.col("bucket")
        series = batch.groupBy("bucket", "arrived", "day").agg(
            F.sum("power_w").alias("s"), F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum(F.when(on_start, F.col("power_w"))), F.lit(0.0)).alias("s0"), F.count_if(on_start).alias("n0"))
        append_batch(series, f"{self.out}/series", str(batch_id), split_by=["day"])
        levels = batch.groupBy("power_w", F.to_date("created_at").alias("arrived_day"), "day").agg(F.count(F.lit(1)).alias("n"))
        append_batch(levels, f"{self.out}/levels", str(batch_id), split_by=["day"])
        _, done = self._newest(batch_id)
        oldest, newest = batch.agg(F.floor(F.unix_seconds(F.min(F.greatest("arrived", "bucket"))) / 60),
                                   F.floor(F.unix_seconds(F.max("created_at")) / 60)).first()
        if newest is not None:
            # readings that come out of order change runs that were already made
            newest = max(done, newest)
            self._run(min(done + 1, oldest), newest, batch_id + 1)
            append_batch(self.spark.createDataFrame([(newest,)], "newest long"), f"{self.out}/progress", str(batch_id))

    def finish(self) -> None:
        """Make the runs after the last arrival; the next micro-batch makes them again with what came since."""
        batch, done = self._newest(2**62)
        self._run(done + 1, self.last, batch + 2)


def forecast_stream(service: ForecastService, cleaned: DataFrame, forecasts: DataFrame | None, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Feed a stream of cleaned readings to ``service``, whose table starts with the stored ``forecasts``.

    A batch that is repeated after a stop starts from the version of the table
    that the batch before it left.  Batches without a forecast change nothing.
    """
    if forecasts is not None and not service.table.exists():
        service.table.replace(fc.current_forecasts(forecasts).select(*fc.FORECAST_KEY, *fc.FORECAST_VALUES), version=0)
    readings = (cleaned.select(event_time(F.col("timestamp_utc")).alias("ts"), F.col("system_power_watt").cast("double").alias("power_w"),
                               "created_at")
                .where("ts IS NOT NULL AND power_w IS NOT NULL AND created_at IS NOT NULL"))
    return start(readings, checkpoint, batch_writer=service.add, trigger=trigger)
