"""Plain-Python restatements of job rules, used as independent checks."""

from __future__ import annotations

import hashlib
import hmac
import json
import math
import re

REQUIRED = ["timestamp_utc", "gpu_model", "gpu_usage_percent", "gpu_power_watt", "cpu_power_watt",
            "memory_used_mb", "disk_read_mb_s", "disk_write_mb_s", "system_power_watt", "device_id", "user_id",
            "agent_version", "os_type", "os_version", "location"]
MEASURES = REQUIRED[2:9]
RANGES = {"gpu_usage_percent": (0, 100), "gpu_power_watt": (0, 1000), "cpu_power_watt": (0, 1000),
          "memory_used_mb": (0, 128000), "system_power_watt": (0, 1500)}
NUM = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$|^\s*[+-]?(nan|inf|infinity)\s*$", re.I)


def parse(body):
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUM.match(v):
        return float(v)
    return None


def validate(body) -> list[str]:
    obj = parse(body)
    if obj is None:
        return ["body"]
    errs = set()
    for f in REQUIRED:
        v = obj.get(f)
        if v is None:
            errs.add(f)
            continue
        if f in MEASURES:
            x = number(v)
            if x is None:
                errs.add(f)
            elif f in RANGES and not (RANGES[f][0] <= x <= RANGES[f][1]):
                errs.add(f)
    c = obj.get("confidence_score")
    if c is not None:
        x = number(c)
        if x is None or math.isnan(x) or not (0 <= x <= 1):
            errs.add("confidence_score")
    return sorted(errs)


def norm_mac(m):
    return m.upper().replace("-", ":")


def certificate(key: str, mac: str) -> str:
    return hmac.new(key.encode(), mac.encode(), hashlib.sha256).hexdigest()


def audit(post: dict, active_macs: set, key: str, compat: bool = True):
    mac, cert, ip = post["mac_address"], post["device_certificate"], post["client_ip"]
    if mac and cert:
        m = norm_mac(mac)
        if cert != certificate(key, m):
            return (False, "rejected", m, False)
        listed = m in active_macs
        return (True, "whitelist_auth" if listed else "fingerprint_auth", m, listed)
    if compat:
        return (True, "legacy_mode", f"legacy-{ip}", False)
    return (False, "rejected", f"legacy-{ip}", False)


def replay_registry(registry: dict, changes: list[dict]):
    """registry: mac -> dict(active, fields); changes sorted by (ts, id). Returns outcomes and final."""
    reg = {k: dict(v) for k, v in registry.items()}
    outcomes = []
    for ch in changes:
        m = norm_mac(ch["mac_address"])
        cur = reg.get(m)
        if ch["op"] == "add":
            if cur is None:
                reg[m] = dict(active=True, device_name=ch["device_name"], user_name=ch["user_name"],
                              notes=ch["notes"], registered_date=ch["ts"], last_seen=None)
                outcomes.append((ch["id"], m, "add", "inserted", True))
            elif not cur["active"]:
                cur.update(active=True, device_name=ch["device_name"], user_name=ch["user_name"],
                           notes=ch["notes"], registered_date=ch["ts"])
                outcomes.append((ch["id"], m, "add", "reactivated", True))
            else:
                outcomes.append((ch["id"], m, "add", "already_active", False))
        else:
            if cur is None:
                outcomes.append((ch["id"], m, "remove", "unknown_mac", False))
            else:
                cur["active"] = False
                outcomes.append((ch["id"], m, "remove", "deactivated", True))
    return outcomes, reg
