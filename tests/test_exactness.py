"""Text, requests and rows that must come through unchanged, in whatever order they arrive."""

import json
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattline.functions.identity import python_json_string
from wattline.jobs import fleet, streams
from wattline.operators import forecaster
from wattline.sources.store import PartTable


def test_json_text_with_line_ends(spark):
    texts = ["a", "a\n", "a\u0085", "a\u2028", "a\r\n", "é"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", python_json_string(F.col("t")).alias("j"))
    assert [r.j for r in rows.collect()] == [json.dumps(t) for t in texts]


def test_quota_stream_keeps_rows_that_arrive_out_of_order(spark):
    folder = tempfile.mkdtemp(prefix="quota-")
    columns = "id long, timestamp_utc string, user_id string, system_power_watt double, created_at timestamp"
    for day in (9, 3, 6):  # files written in this order
        rows = spark.range(5).selectExpr("id", f"'2026-02-0{day}T01:00:00.000Z'", "'u'", "60000D",
                                         f"timestamp'2026-02-0{day} 02:00:00'").toDF(*[c.split()[0] for c in columns.split(", ")])
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/energy_raw.parquet")
    got = streams.stream_quota(spark, folder, out=f"{folder}/out", files_per_trigger=1).collect()
    assert len(got) == 15 and max(r.daily_usage_kwh for r in got) == pytest.approx(5.0)


def test_each_key_trains_by_itself(spark):
    t = np.arange(120) / 9
    rows = [(key, k, [float(x) for x in np.sin(t[k:k + 6] * f)], float(np.sin(t[k + 6] * f)), "train" if k < 80 else "validation")
            for key, f in (("a", 1), ("b", 2)) for k in range(110)]
    df = spark.createDataFrame(rows, "series_key string, seq_index long, features array<double>, label double, split string")
    config = forecaster.TrainConfig(hidden=4, epochs=2)
    both = forecaster.fit_forecaster(spark, df, config)
    assert set(both) == {"a", "b"} and both["a"]["epochs_run"] == 2
    other = forecaster.fit_each_key(df.where("series_key = 'a'"), config)
    assert np.array_equal(other["a"]["params"], both["a"]["params"])


def test_a_merge_rewrites_only_the_parts_it_touches(spark):
    table = PartTable(spark, os.path.join(tempfile.mkdtemp(prefix="parts-"), "t"), "day string, id int, v string", F.col("day"))
    rows = lambda *r: spark.createDataFrame(r, "day string, id int, v string")
    assert not table.exists() and table.read().count() == 0
    table.merge(rows(("a/1", 1, "x"), ("a/1", 2, "x"), ("b", 1, "x")), ["day", "id"], version=0)
    before, earlier = table._folders(None), table.read()
    table.merge(rows(("b", 1, "y"), ("c", 9, "y")), ["day", "id"], version=1)
    after = table._folders(None)
    assert after["a/1"] == before["a/1"] and after["b"] != before["b"] and set(after) == {"a/1", "b", "c"}
    want = [("a/1", 1, "x"), ("a/1", 2, "x"), ("b", 1, "y"), ("c", 9, "y")]
    assert sorted(map(tuple, table.read().collect())) == want
    assert earlier.where("day = 'b'").first().v == "x"  # a reader of the version before is not disturbed
    table.merge(rows(("b", 1, "z")), ["day", "id"], version=1)  # the same change again starts from version 0
    assert sorted(map(tuple, table.read().collect())) == [*want[:2], ("b", 1, "z")]
    table.merge(rows(), ["day", "id"])
    assert table.read(["b"]).first().v == "z" and table.read(before=1).count() == 3



def test_daily_peak_load(spark):
    """Made-up readings: device means add up, and an earlier hour wins a tie."""
    folder = tempfile.mkdtemp(prefix="peak-")
    rows = [(1, "2026-02-10T01:10:00.000Z", "A", 100.0), (2, "2026-02-10T01:20:00.000Z", "A", 200.0),
            (3, "2026-02-10T01:30:00.000Z", "B", 50.0), (4, "2026-02-10T03:00:00.000Z", "A", 200.0), (5, "N/A", "A", 9e9),
            (6, "2026-02-10T04:00:00.000Z", None, 900.0)]
    spark.createDataFrame(rows, "id long, timestamp_utc string, device_id string, system_power_watt double").write.parquet(
        f"{folder}/energy_cleaned.parquet")
    [row] = fleet.daily_peak_load(spark, folder).collect()
    assert (str(row.local_date), row.peak_hour, row.peak_load_w, row.peak_devices, row.mean_load_w) == ("2026-02-10", 9, 200.0, 2, 200.0)
