"""Streaming jobs equal their batch definitions across micro-batches and a restart."""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from tests.conftest import sf_dir
from wattline.jobs import fleet, streams
from wattline.jobs.common import CERTIFICATE_KEY
from wattline.streaming.late import LateSamples

SOURCE = sf_dir("sf0.01")


def split_table(dest: str, name: str, order: list[str], parts: int, first: int | None = None):
    """Write ``name`` sorted by ``order`` as ``parts`` files, oldest first; return a writer for the rest."""
    table = pq.read_table(f"{SOURCE}/{name}.parquet").sort_by([(c, "ascending") for c in order])
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]

    def write(lo, hi):
        for i in range(lo, hi):
            pq.write_table(chunks[i], os.path.join(folder, f"part-{i:05d}.parquet"))
            time.sleep(0.02)

    write(0, first if first is not None else parts)
    return lambda: write(first, parts) if first is not None else None


def link_tables(dest: str, names: list[str]):
    for n in names:
        os.symlink(f"{SOURCE}/{n}.parquet", os.path.join(dest, f"{n}.parquet"))


@pytest.fixture
def folder(spark):
    return tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))


def test_stream_drift_equals_batch_across_restart(spark, folder):
    rest = split_table(folder, "energy_raw", ["id"], 6, first=3)
    out = os.path.join(folder, "out")
    streams.stream_fingerprint_drift(spark, folder, out=out, files_per_trigger=1)
    rest()
    got = {tuple(r) for r in streams.stream_fingerprint_drift(spark, folder, out=out, files_per_trigger=1).collect()}
    want = {tuple(r) for r in fleet.fingerprint_drift(spark, SOURCE).collect()}
    assert got == want


def test_stream_quota_follows_arrival_order(spark, folder):
    rest = split_table(folder, "energy_raw", ["created_at", "id"], 5, first=2)
    out = os.path.join(folder, "out")
    streams.stream_quota(spark, folder, out=out, files_per_trigger=1)
    rest()
    got = {r.id: r for r in streams.stream_quota(spark, folder, out=out, files_per_trigger=1).collect()}
    readings = fleet._with_ts(fleet._raw(spark, SOURCE)).toPandas()
    readings = readings[readings["ts"].notna() & readings["user_id"].notna()]
    readings = readings.sort_values(["created_at", "id"])
    totals, want = {}, {}
    for r in readings.itertuples():
        day = (r.ts.tz_localize("UTC") if r.ts.tzinfo is None else r.ts).tz_convert("Asia/Taipei").date()
        kwh = 0.0 if r.system_power_watt != r.system_power_watt else r.system_power_watt / 1000 / 60
        totals[(r.user_id, day)] = totals.get((r.user_id, day), 0.0) + kwh
        want[r.id] = (r.user_id, day, totals[(r.user_id, day)])
    assert set(got) == set(want)
    for i, (user, day, usage) in want.items():
        g = got[i]
        assert (g.user_id, g.local_date) == (user, day)
        assert abs(g.daily_usage_kwh - usage) < 1e-9
        assert g.alert_level == ("exceeded" if usage >= 100 else "critical" if usage >= 95
                                 else "warning" if usage >= 80 else "normal")


def test_samples_logged_twice_in_different_batches_are_not_late(spark, folder):
    table = pq.read_table(f"{SOURCE}/hw_samples.parquet").slice(0, 400).sort_by([("ts", "ascending"), ("id", "ascending")])
    os.makedirs(f"{folder}/hw_samples.parquet")
    for k, part in enumerate((table.slice(0, 200), table.slice(150))):
        pq.write_table(part, f"{folder}/hw_samples.parquet/part-{k}.parquet")
        time.sleep(0.02)
    out = os.path.join(folder, "out")
    streams.stream_deadband(spark, folder, out=out, files_per_trigger=1)
    assert LateSamples(spark, out).late().count() == 0


def late_by_replay(uploads):
    """id -> (device, ts, position) of the samples that a device's newer one had overtaken."""
    seen, position, late = set(), {}, {}
    for u in sorted(uploads, key=lambda u: (u["received_at"], u["upload_id"])):
        if u["id"] not in seen:
            seen.add(u["id"])
            here, ahead = (u["ts"], u["id"]), position.get(u["device_id"])
            if ahead and here < ahead:
                late[u["id"]] = (u["device_id"], u["ts"], *ahead)
            position[u["device_id"]] = max(here, ahead or here)
    return late


def test_late_samples_equal_a_replay_across_batches_and_a_restart(spark, folder):
    rest = split_table(folder, "sample_uploads", ["received_at", "upload_id"], 5, first=2)
    want = late_by_replay(pq.read_table(f"{SOURCE}/sample_uploads.parquet", columns=["upload_id", "received_at", "id", "ts", "device_id"]).to_pylist())
    found = []
    for out, files in ((os.path.join(folder, "parts"), 1), (os.path.join(folder, "whole"), None)):
        if files:
            streams.stream_late_samples(spark, folder, out=out, files_per_trigger=files)
            rest()
        found.append(streams.stream_late_samples(spark, folder, out=out, files_per_trigger=files).collect())
    for rows in found:
        utc = lambda t: t.replace(tzinfo=None)
        assert {r.id: tuple(r)[1:] for r in rows} == {i: (d, utc(t), utc(p), k) for i, (d, t, p, k) in want.items()} and len(rows) == len(want) > 0


def _service(spark, folder, out, first, last):
    from wattline.operators import lstm
    from wattline.streaming.forecast import ForecastService

    # Untrained weights are enough to check what every run saw.
    models = {"{}": {"params": lstm.init_params(lstm.Shape(64), 3), "min_w": 50.0, "max_w": 800.0, "epochs_run": 0, "val_loss": 0.0}}
    return ForecastService(spark, models, out, first, last), models


def _feed(spark, service, folder, out, files):
    from wattline.sources.streams import stream_table
    from wattline.streaming.common import run_to_end
    from wattline.streaming.forecast import forecast_stream

    run_to_end(forecast_stream(service, stream_table(spark, folder, "energy_cleaned", files), spark.read.parquet(f"{SOURCE}/forecasts.parquet"),
                               os.path.join(out, "_checkpoint")))
    service.finish()


def test_forecast_service_sees_what_had_arrived(spark, folder):
    from pyspark.sql import functions as F

    from wattline.operators import forecasts as fc
    from wattline.plans import forecasting as plan

    first = 29499840 + 8 * 1440  # 2026-02-10 00:00 UTC, in minutes since 1970
    last = first + 2000
    rest = split_table(folder, "energy_cleaned", ["created_at", "id"], 9, first=4)
    results = []
    for out, files in ((os.path.join(folder, "parts"), 1), (os.path.join(folder, "whole"), None)):
        service, models = _service(spark, folder, out, first, last)
        _feed(spark, service, folder, out, files)
        if files:
            rest()
            _feed(spark, service, folder, out, files)  # continues after the stop
        results.append({(r.timestamp_to, r.model_version): r for r in service.table.read().collect()})
    parts, whole = results
    stored = {(r.timestamp_to, r.model_version): r for r in fc.current_forecasts(spark.read.parquet(f"{SOURCE}/forecasts.parquet")).collect()}
    assert set(parts) == set(whole) >= set(stored)
    for key, r in whole.items():
        assert abs(parts[key].predicted_power_w - r.predicted_power_w) < 1e-6 and parts[key].recommended_strategy == r.recommended_strategy
    cleaned = spark.read.parquet(f"{SOURCE}/energy_cleaned.parquet")
    for minute in (first, first + 1, first + 777, last - 60, last):
        as_of = F.timestamp_seconds(F.lit(minute * 60))
        runs = plan.run_times(spark.range(1).select(as_of.alias("as_of")))
        arrived = plan.readings_for(cleaned.where(F.col("created_at") <= as_of), (), as_of, as_of)
        want = plan.forecast_runs(spark, arrived, runs.select("timestamp_from"), models).first()
        key = (runs.first().timestamp_to, "lstm_v1")
        assert want.points >= 72 and abs(whole[key].predicted_power_w - want.predicted_power_w) < 1e-6
        assert abs(whole[key].predicted_co2_kg - whole[key].predicted_power_w / 1000 / 60 * 0.502) < 1e-12
    untouched = [k for k in stored if k[1] != "lstm_v1" or not first * 60 <= k[0].timestamp() - 60 <= last * 60]
    assert untouched and all(tuple(whole[k][c] for c in fc.FORECAST_VALUES) == tuple(stored[k][c] for c in fc.FORECAST_VALUES) for k in untouched)


def test_forecast_service_skips_short_series(spark, folder):
    os.makedirs(f"{folder}/energy_cleaned.parquet")
    pq.write_table(pq.read_table(f"{SOURCE}/energy_cleaned.parquet").slice(0, 3), f"{folder}/energy_cleaned.parquet/part.parquet")
    service, _ = _service(spark, folder, f"{folder}/out", 29499840, 29499840 + 40_000)
    _feed(spark, service, folder, f"{folder}/out", None)
    assert service.table.read().count() == spark.read.parquet(f"{SOURCE}/forecasts.parquet").select("timestamp_to", "model_version").distinct().count()
