"""Schedule gate and deadband over a stream of hardware samples.

State per device: whether input activity was seen since the last
off-schedule sample, the last kept values, and the last processed
``(ts, id)``.  Samples that are not newer have been sorted out before (see
``late``); one that comes here again is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wattline.functions.schedule import in_schedule
from wattline.functions.times import DEFAULT_ZONE
from wattline.operators.activity import DEADBAND_THRESHOLD
from wattline.operators.power import estimate_cpu_power, estimate_gpu_power, memory_mb

OUT_SCHEMA = "id long, device_id string, ts timestamp"
STATE_SCHEMA = ("seen boolean, has_base boolean, cpu double, gpu double, mem double, "
                "last_ts timestamp, last_id long")


def _fold(threshold: float):
    def fold(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if not b.empty]
        if not frames:
            return
        pdf = pd.concat(frames).sort_values(["ts", "id"], kind="mergesort").drop_duplicates("id")
        if state.exists:
            seen, has_base, cpu, gpu, mem, last_ts, last_id = state.get
            base = np.array([cpu, gpu, mem], dtype=np.float64)
            last = (pd.Timestamp(last_ts), int(last_id)) if last_ts is not None else None
        else:
            seen, has_base, base, last = False, False, None, None
        out_id, out_ts = [], []
        values = pdf[["cpu_power_watt", "gpu_power_watt", "memory_used_mb"]].to_numpy(dtype=np.float64,
                                                                                       na_value=np.nan)
        for i, (rid, ts, sched, active) in enumerate(zip(pdf["id"], pdf["ts"], pdf["in_schedule"],
                                                        pdf["user_active"])):
            here = (pd.Timestamp(ts), int(rid))
            if last is not None and here <= last:
                continue
            last = here
            active = bool(active) if active is not None and not pd.isna(active) else False
            if sched:
                passed, seen = True, seen or active
            else:
                passed, seen = seen or active, False
            if not passed:
                continue
            if not has_base or np.any(np.abs(values[i] - base) > threshold):
                base, has_base = values[i], True
                out_id.append(rid), out_ts.append(ts)
        if last is not None:
            b = base if has_base else np.array([np.nan] * 3)
            state.update((bool(seen), bool(has_base), float(b[0]), float(b[1]), float(b[2]),
                          last[0].to_pydatetime(), int(last[1])))
        if out_id:
            yield pd.DataFrame({"id": out_id, "device_id": key[0], "ts": out_ts})
    return fold


def deadband_stream(samples: DataFrame, zone: str = DEFAULT_ZONE, threshold: float = DEADBAND_THRESHOLD) -> DataFrame:
    """Samples that pass the schedule gate and moved enough from the device's last kept one."""
    df = memory_mb(estimate_gpu_power(estimate_cpu_power(samples)))
    df = df.withColumn("in_schedule", in_schedule(F.col("ts"), zone)).select(
        "id", "device_id", "ts", "in_schedule", "user_active", "cpu_power_watt", "gpu_power_watt", "memory_used_mb")
    return df.groupBy("device_id").applyInPandasWithState(_fold(threshold), OUT_SCHEMA, STATE_SCHEMA, "append",
                                                          GroupStateTimeout.NoTimeout)
