"""Anomaly forest and forecaster on small data built by the tests."""

import datetime as dt
import math

import numpy as np

from wattline.operators import forecaster as fcast
from wattline.operators import series as ser
from wattline.plans import forecasting as plan


def _readings(spark, minutes, start=dt.datetime(2026, 2, 1)):
    # A made-up periodic fleet load, one reading every minute.
    rows = [(i, start + dt.timedelta(minutes=i, seconds=10), 200.0 + 50.0 * math.sin(2 * math.pi * i / 60))
            for i in range(minutes)]
    return spark.createDataFrame(rows, "id long, ts timestamp, power_w double")


def test_forecaster_trains_and_forecasts_runs(spark):
    readings = _readings(spark, 400)
    filled = ser.fill_gaps(ser.resample_power(readings, 1))
    seqs = ser.chronological_split(ser.make_sequences(filled, 12)).withColumn(fcast.KEY_COL, fcast.series_key([]))
    span = (250.0, 150.0)
    scaled = seqs.selectExpr(fcast.KEY_COL, "seq_index", "split",
                             f"transform(features, x -> (x - {span[1]}) / {span[0] - span[1]}) AS features",
                             f"(label - {span[1]}) / {span[0] - span[1]} AS label")
    fitted = fcast.fit_forecaster(spark, scaled, fcast.TrainConfig(hidden=8, epochs=3, batch=32))
    model = fitted["{}"]
    assert 1 <= model["epochs_run"] <= 3 and np.isfinite(model["val_loss"])
    model.update(min_w=span[1], max_w=span[0])
    runs = spark.createDataFrame([(dt.datetime(2026, 2, 1, 6, 0),), (dt.datetime(2026, 2, 1, 0, 5),)],
                                 "timestamp_from timestamp")
    out = {r.timestamp_from: r for r in plan.forecast_runs(spark, readings, runs, fitted, window=12, hidden=8,
                                                            lookback_min=720).collect()}
    late = out[dt.datetime(2026, 2, 1, 6, 0)]
    assert late.status == "ok" and late.points == 360 and late.predicted_power_w is not None
    assert abs(late.last_reading_age_s - 50.0) < 1e-6
    early = out[dt.datetime(2026, 2, 1, 0, 5)]
    assert early.status == "insufficient_data" and early.points == 5 and early.predicted_power_w is None


def test_what_training_returns_to_the_driver_does_not_grow_with_the_shards(spark, monkeypatch):
    filled = ser.fill_gaps(ser.resample_power(_readings(spark, 200), 1))
    seqs = (ser.chronological_split(ser.make_sequences(filled, 12)).withColumn(fcast.KEY_COL, fcast.series_key([]))
            .selectExpr(fcast.KEY_COL, "seq_index", "split", "transform(features, x -> x / 250) AS features", "label / 250 AS label")).cache()
    frame = type(seqs)
    collect, returned = frame.collect, []

    def counted(df):
        rows = collect(df)
        returned.append(sum(len(v) for row in rows for v in row if isinstance(v, (bytes, bytearray))))
        return rows

    monkeypatch.setattr(frame, "collect", counted)
    sent = []
    for shards in (1, 4):
        returned.clear()
        model = fcast.fit_forecaster(spark, seqs, fcast.TrainConfig(hidden=8, epochs=1, batch=32), shards)["{}"]
        assert np.isfinite(model["val_loss"])
        sent.append(sum(returned))
    assert sent[0] == sent[1] > 0
