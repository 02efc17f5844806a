"""Identity drift as readings arrive.

State per device: its last five readings' fingerprints with whether each was
saved.  Rows of a micro-batch are scored in id order against that state with
the same rule as the batch job, so any split into micro-batches gives the
same scores.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wattline.operators.fingerprint import DriftState, fingerprint_readings

OUT_SCHEMA = "id long, device_id string, fingerprint string, status string, risk_level string, similarity double"


def _fold(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    slots = json.loads(state.get[0]) if state.exists else []
    drift = DriftState([tuple(s) for s in slots])
    frames = [b for b in batches if not b.empty]
    if not frames:
        return
    pdf = pd.concat(frames).sort_values("id", kind="mergesort")
    scored = [drift.score(fp) for fp in pdf["fingerprint"]]
    state.update((json.dumps([list(s) for s in drift.slots]),))
    yield pd.DataFrame({"id": pdf["id"].to_numpy(), "device_id": key[0], "fingerprint": pdf["fingerprint"].to_numpy(),
                        "status": [s[0] for s in scored], "risk_level": [s[1] for s in scored],
                        "similarity": [s[2] for s in scored]})


def drift_stream(readings: DataFrame) -> DataFrame:
    df = fingerprint_readings(readings.select("id", "device_id", "agent_version", "gpu_model", "os_type",
                                              "os_version")).select("id", "device_id", "fingerprint")
    return df.groupBy("device_id").applyInPandasWithState(_fold, OUT_SCHEMA, "slots string", "append",
                                                          GroupStateTimeout.NoTimeout)
