"""Archived readings, access periods and anomaly shares against plain replays."""

import math
import os
import tempfile
from collections import defaultdict

import pytest

from tests import brute
from tests.conftest import sf_dir
from wattline.jobs import models
from wattline.operators.series import scan_power
from wattline.plans import archive


@pytest.fixture
def folder(spark):
    return tempfile.mkdtemp(prefix="archive-", dir=spark.conf.get("spark.checkpoint.dir"))


def expected_outcomes(rows):
    """id -> (outcome, kept_id), with each reading's payload as its identity."""
    def same(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else v + 0.0
        return v

    first, found = {}, {}
    for r in sorted(rows, key=lambda r: r["id"]):
        payload = tuple((c, same(r[c])) for c in archive.PAYLOAD)
        first.setdefault(payload, r["id"])
        found[r["id"]] = ("stored" if first[payload] == r["id"] else "copy", first[payload])
    return found


def test_copies_are_equal_in_every_value(spark, folder):
    base = {c: "x" for c in archive.PAYLOAD if c not in archive.PAYLOAD[2:9]} | {c: 1.0 for c in archive.PAYLOAD[2:9]}
    base |= {"timestamp_utc": "2026-02-10T00:00:00Z", "cpu_count": 4, "total_memory": 1, "disk_partitions": 1, "network_interfaces": None}
    changes = [{}, {"created_at": "2026-02-12 00:00:00"}, {"gpu_power_watt": 0.0}, {"gpu_power_watt": -0.0}, {"gpu_power_watt": float("nan")},
               {"gpu_power_watt": float("nan")}, {"gpu_power_watt": None}, {"user_id": "X"}, {"user_id": "x "}, {"user_id": None}, {"user_id": ""},
               {"timestamp_utc": "2026-02-10T08:00:00+08:00"}, {"timestamp_utc": "N/A"}, {"timestamp_utc": "N/A"}, {"user_id": None}]
    rows = [{"id": k, "created_at": "2026-02-11 00:00:00", **base, **c} for k, c in enumerate(changes)]
    kinds = {c: "double" for c in archive.PAYLOAD[2:9]} | {"id": "long", "cpu_count": "int", "total_memory": "long", "disk_partitions": "int",
                                                           "network_interfaces": "int"}
    readings = spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in rows[0]))
    kept = {r.id: r.kept_id for r in archive.archive_readings(readings, folder + "/out").collect()}
    assert kept == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10, 11: 11, 12: None, 13: None, 14: 9}


def replay_periods(registry, changes, requests):
    """mac -> list of [active, start, end, times of requests]."""
    spans = {m: [[bool(a), None, None, []]] for m, a in registry.items()}
    at = defaultdict(dict)
    for c in sorted(changes, key=lambda c: (c["ts"], c["id"])):
        at[brute.norm_mac(c["mac_address"])][c["ts"]] = c["op"] == "add"
    for mac, states in at.items():
        own = spans.get(mac, [[False, None, None, []]])
        for ts, active in states.items():
            if active != own[-1][0]:
                own[-1][2] = ts
                own.append([active, ts, None, []])
        if mac in spans or len(own) > 1:
            spans[mac] = own
    for mac, ts in requests:
        own = spans.setdefault(mac, [[False, None, None, []]])
        next(s for s in own if (s[1] is None or s[1] <= ts) and (s[2] is None or ts < s[2]))[3].append(ts)
    return {(m, k + 1): (a, s, e, len(r), min(r, default=None), max(r, default=None)) for m, own in spans.items() for k, (a, s, e, r) in enumerate(own)}


def test_anomaly_shares_add_up(spark):
    root = sf_dir("sf0.001")
    scored = {r.id: r.is_anomaly for r in models.score_anomalies(spark, root).collect()}
    from pyspark.sql import functions as F

    from wattline.functions.times import event_time

    want = defaultdict(lambda: [0] * 5)
    for r in spark.read.parquet(f"{root}/energy_cleaned.parquet").withColumn("day", F.to_date(event_time(F.col("timestamp_utc")))).collect():
        if r.device_id is not None and r.day is not None:
            flags = (True, scored[r.id], r.is_anomaly is not None, bool(r.is_anomaly), bool(scored[r.id] and r.is_anomaly))
            want[r.device_id, r.day] = [n + f for n, f in zip(want[r.device_id, r.day], flags)]
    got = models.anomaly_rate_by_device(spark, root).collect()
    assert {(r.device_id, r.day): [r.readings, r.flagged, r.labelled, r.label_anomalies, r.both] for r in got} == dict(want)
    for r in got:
        assert r.flagged_share == r.flagged / r.readings and r.label_share == (r.label_anomalies / r.labelled if r.labelled else None)
