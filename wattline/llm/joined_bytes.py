"""Joining many short byte strings from a table at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def joined_runs(table: pa.Array, codes: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """The entries of a binary ``table`` that ``codes`` name, joined over runs of ``counts`` codes each."""
    entries = table.take(pa.array(codes))
    _, offsets, data = entries.buffers()
    ends = np.frombuffer(offsets, dtype=np.int32)[entries.offset:][np.concatenate([[0], np.cumsum(counts)])].tolist()
    whole = data.to_pybytes() if data is not None else b""
    return [whole[start:end] for start, end in zip(ends, ends[1:])]
