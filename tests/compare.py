"""Comparing a Spark result with a DuckDB statement."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (pd.Timestamp, np.datetime64)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.to_datetime64().astype("datetime64[us]")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, np.generic):
        return v.item()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows(records: list[dict], cols: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in cols) for r in records]


def assert_same(spark_df, duck_con, sql: str, key: list[str] | None = None, rel: float = 1e-9,
                abs_: float = 1e-9) -> int:
    """Assert equal columns and rows (floats within tolerance); returns the row count."""
    left = [r.asDict(recursive=True) for r in spark_df.collect()]
    rel_ = duck_con.execute(sql)
    names = [d[0] for d in rel_.description]
    right = [dict(zip(names, r)) for r in rel_.fetchall()]
    cols = list(spark_df.columns)
    assert cols == names, f"columns differ: {cols} vs {names}"
    lrows, rrows = rows(left, cols), rows(right, cols)
    lead = [cols.index(k) for k in (key or [])]
    sort_cols = lead + [i for i in range(len(cols)) if i not in lead]

    def sort_key(r):
        return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in (r[i] for i in sort_cols))

    lrows.sort(key=sort_key)
    rrows.sort(key=sort_key)
    assert len(lrows) == len(rrows), f"row counts differ: {len(lrows)} vs {len(rrows)}"
    for a, b in zip(lrows, rrows):
        assert _close(a, b, rel, abs_), f"rows differ:\n spark {a}\n duck  {b}"
    return len(lrows)
