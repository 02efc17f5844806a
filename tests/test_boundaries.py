"""Hand-worked boundary cases on small rows built by the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattline.functions.identity import fingerprint, hmac_sha256_hex, normalise_mac
from wattline.functions.times import local_text
from wattline.operators import carbon, forecasts as fc, series as ser
from wattline.plans.forecasting import run_times


def one(spark, ddl, row):
    return spark.createDataFrame([row], ddl)


def _body(**over):
    base = {"timestamp_utc": "2026-02-10T03:04:05.678Z", "gpu_model": "X", "gpu_usage_percent": 10,
            "gpu_power_watt": 10, "cpu_power_watt": 10, "memory_used_mb": 10, "disk_read_mb_s": 1,
            "disk_write_mb_s": 1, "system_power_watt": 100, "device_id": "d", "user_id": "u",
            "agent_version": "v", "os_type": "o", "os_version": "1", "location": "l"}
    base.update(over)
    import json
    return json.dumps(base)


def test_energy_and_carbon(spark):
    r = carbon.energy_and_carbon(one(spark, "system_power_watt double", (600.0,))).first()
    assert abs(r.kwh - 0.01) < 1e-15 and abs(r.co2_kg - 0.00502) < 1e-15


def test_identity_examples(spark):
    df = one(spark, "a string, g string, o string, v string, m string",
             ("v1.4.0", "NVIDIA GeForce RTX 4070", "Windows", "10.0.22631", "aa-bb-cc-00-11-22"))
    r = df.select(fingerprint(F.col("a"), F.col("g"), F.col("o"), F.col("v")).alias("fp"),
                  hmac_sha256_hex("fixture-key", normalise_mac(F.col("m"))).alias("cert")).first()
    # The key is a made-up test key.
    assert r.fp == "9a7ca746dd902a46"
    assert r.cert == "7dcda321bd8da2cb3a7d11dac344a77defcdef6c304eeac66cfc125fd52d5abc"


def test_thresholds_and_grading(spark):
    t0 = dt.datetime(2026, 2, 10)
    df = spark.createDataFrame([(t0, float(v)) for v in (10, 20, 30, 40, 50)], "ts timestamp, power_w double")
    r = fc.power_thresholds(df).first()
    assert (round(r.p20, 9), round(r.p80, 9)) == (18.0, 42.0)
    empty = fc.power_thresholds(df.where("false")).first()
    assert (empty.p20, empty.p80) == (100.0, 400.0)
    g = spark.createDataFrame([(5.0, 5.0, 5.0)], "predicted_power_w double, p20 double, p80 double")
    assert fc.recommend(g).first().load_level == "HIGH"


def test_resample_and_fill(spark):
    t0 = dt.datetime(2026, 2, 10, 1)
    df = spark.createDataFrame([(1, t0, 10.0), (2, t0 + dt.timedelta(seconds=30), 20.0),
                                (3, t0 + dt.timedelta(minutes=3), 40.0)], "id long, ts timestamp, power_w double")
    rs = ser.resample_power(df)
    assert [r.power_w for r in rs.orderBy("bucket_start").collect()] == [15.0, None, None, 40.0]
    assert [r.power_w for r in ser.fill_gaps(rs).orderBy("bucket_start").collect()] == [15.0, 15.0, 15.0, 40.0]


@pytest.mark.parametrize("points,expected", [(100, 27), (73, 0), (74, 1)])
def test_sequences_and_split(spark, points, expected):
    t0 = dt.datetime(2026, 2, 10)
    df = spark.createDataFrame([(t0 + dt.timedelta(minutes=i), float(i)) for i in range(points)],
                               "bucket_start timestamp, power_w double")
    seqs = ser.make_sequences(df, 72, block=40)
    rows = seqs.orderBy("seq_index").collect()
    assert len(rows) == expected
    if expected:
        assert list(rows[0].features) == [float(i) for i in range(72)] and rows[0].label == 72.0
    if points == 100:
        split = [r.split for r in ser.chronological_split(seqs).orderBy("seq_index").collect()]
        assert split.count("train") == 21 and split.count("validation") == 6


def test_join_zero_actual_gives_null_ape(spark):
    t0 = dt.datetime(2026, 2, 10, 1)
    actual = spark.createDataFrame([(t0, 0.0)], "bucket_start timestamp, power_w double")
    fcst = spark.createDataFrame([(t0 + dt.timedelta(minutes=1), t0, 1, 10.0, 0.1, "m", t0)],
                                 "timestamp_to timestamp, timestamp_from timestamp, horizon_steps int, "
                                 "predicted_power_w double, predicted_co2_kg double, model_version string, "
                                 "created_at timestamp")
    r = fc.join_actual_forecast(actual, fcst, "2026-02-01", "2026-03-01", "m").first()
    assert r.abs_err == 10.0 and r.ape is None


def test_local_text_and_run_times(spark):
    df = spark.createDataFrame([("2025-10-03T16:30:00.123Z",), ("junk",), ("",)], "t string")
    assert [r.lt for r in df.select(local_text(F.col("t")).alias("lt")).collect()] == \
        ["2025-10-04 00:30:00", "junk", None]
    runs = run_times(spark.createDataFrame([(dt.datetime(2026, 2, 25, 10, 7, 30),)], "as_of timestamp"), 5).first()
    assert (runs.timestamp_from, runs.timestamp_to) == (dt.datetime(2026, 2, 25, 10, 5), dt.datetime(2026, 2, 25, 10, 10))


def test_scan_power_prunes_event_date_partitions(spark, tmp_path):
    from wattline.operators.series import scan_power
    rows = [(1, "2026-02-10T23:30:00.000-02:00", 100.0, dt.date(2026, 2, 10)),
            (2, "2026-02-12T00:00:00.000Z", 200.0, dt.date(2026, 2, 12)),
            (3, "2026-02-20T00:00:00.000Z", 300.0, dt.date(2026, 2, 20))]
    path = str(tmp_path / "cleaned")
    spark.createDataFrame(rows, "id long, timestamp_utc string, system_power_watt double, event_date date") \
        .write.partitionBy("event_date").parquet(path)
    df = scan_power(spark.read.parquet(path), "2026-02-11 00:00:00", "2026-02-13 00:00:00")
    assert sorted(r.id for r in df.collect()) == [1, 2]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
