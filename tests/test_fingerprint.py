"""Identity drift against a plain-Python replay."""

import hashlib
import json

import pytest

from tests.conftest import DATA_DIR, sf_dir
from wattline.jobs import fleet


def py_fingerprint(r) -> str:
    d = {k: (r[k] if r[k] is not None else "unknown") for k in ("agent_version", "gpu_model", "os_type", "os_version")}
    return hashlib.sha256(json.dumps(d).encode()).hexdigest()[:16]


def replay(rows):
    out, last = {}, {}
    for r in sorted(rows, key=lambda r: r["id"]):
        slots = last.setdefault(r["device_id"], [])
        fp = py_fingerprint(r)
        saved = [f for f, keep in slots if keep]
        if not saved:
            res = ("new_device", "low", 1.0)
        else:
            diff = sum(1 for a, b in zip(fp, saved[0]) if a != b)
            sim = 1 - diff / 16
            res = ("verified", "low" if sim > 0.9 else "medium" if sim > 0.7 else "high", sim)
        slots.append((fp, res[1] != "high"))
        del slots[:-5]
        out[r["id"]] = (fp, *res)
    return out


@pytest.mark.parametrize("root", [sf_dir("sf0.01"), f"{DATA_DIR}/odd"])
def test_fingerprint_drift_matches_replay(spark, root):
    rows = [r.asDict() for r in spark.read.parquet(f"{root}/energy_raw.parquet").collect()]
    want = replay(rows)
    got = {r.id: (r.fingerprint, r.status, r.risk_level, r.similarity)
           for r in fleet.fingerprint_drift(spark, root).collect()}
    assert got == want


def test_risk_summary_sums_to_rows(spark):
    root = sf_dir()
    total = spark.read.parquet(f"{root}/energy_raw.parquet").count()
    assert sum(r.readings for r in fleet.risk_summary(spark, root).collect()) == total
