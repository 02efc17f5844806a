"""Approximate reports against brute-force rank and count checks."""

import math

import pytest

from tests.conftest import DATA_DIR, sf_dir
from wattline.jobs import fleet, reports


@pytest.mark.parametrize("root", [sf_dir("sf0.01"), f"{DATA_DIR}/odd"])
def test_approx_thresholds_within_rank_error(spark, root):
    got = {r.device_id: r for r in reports.approx_power_thresholds(spark, root).collect()}
    from wattline.operators.series import scan_power
    from wattline.jobs.common import load
    rows = scan_power(load(spark, root, "energy_cleaned"), keys=["device_id"]).where("device_id IS NOT NULL").collect()
    values = {}
    for r in rows:
        values.setdefault(r.device_id, []).append(r.power_w)
    assert set(got) == set(values)
    for dev, vals in values.items():
        vals.sort()
        n = len(vals)
        g = got[dev]
        assert g.readings == n
        for q, v in ((0.2, g.p20), (0.8, g.p80)):
            if n <= 100:
                assert v == vals[math.ceil(q * n) - 1]
            else:
                ranks = [i + 1 for i, x in enumerate(vals) if x == v]
                assert ranks and min(abs(r / n - q) for r in ranks) <= 0.01


def test_approx_daily_devices_exact_when_small(spark):
    root = sf_dir("sf0.01")
    got = {r.day: r for r in fleet.approx_daily_devices(spark, root).collect()}
    rows = fleet._with_ts(fleet._raw(spark, root)).where("ts IS NOT NULL").collect()
    want = {}
    for r in rows:
        d = want.setdefault(r.ts.date(), [0, set(), set()])
        d[0] += 1
        if r.device_id is not None:
            d[1].add(r.device_id)
        if r.user_id is not None:
            d[2].add(r.user_id)
    assert set(got) == set(want)
    for day, (n, devs, users) in want.items():
        assert (got[day].readings, got[day].devices, got[day].users) == (n, len(devs), len(users))
