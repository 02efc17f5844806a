"""Exact trailing percentiles of power at many instants.

Grading a forecast needs p20 and p80 of all readings in the 30 days up to
the forecast's start, for every forecast minute.  Joining each instant to its
window would touch every reading once per minute of the window.  Instead the
window of an instant ``t`` on UTC day ``D`` is split into

* the 29 whole days ``D-29 .. D-1``, the same for every instant of day ``D``;
* day ``D-30`` from ``t - 30 days`` on, and day ``D`` up to ``t``.

Readings are reduced to value histograms: per (day, value) for whole days and
per (minute, value) for the partial days, with a separate count of readings
exactly on the minute.  Each day of instants is one group that receives its
histograms and sweeps its instants in time order with numpy.  Work per group
is bounded by the number of distinct values, not the number of readings;
agent watts carry two decimals below a fixed cap, so that number is bounded.
Instants must lie on whole minutes (forecast minutes do).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.forecasts import DEFAULT_THRESHOLDS
from wattline.session import materialize

_SCHEMA = "kind string, at timestamp, m timestamp, power_w double, n long, n0 long"


def _quantile(values: np.ndarray, cum: np.ndarray, q: float) -> float:
    n = int(cum[-1])
    pos = q * (n - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    v_lo = values[np.searchsorted(cum, lo, side="right")]
    if hi == lo:
        return float(v_lo)
    v_hi = values[np.searchsorted(cum, hi, side="right")]
    return float((hi - pos) * v_lo + (pos - lo) * v_hi)


def _sweeper(days: int, qs: tuple[float, ...], default: tuple[float, ...]):
    span = np.timedelta64(days, "D")

    def sweep(pdf: pd.DataFrame) -> pd.DataFrame:
        ats = np.sort(pdf.loc[pdf["kind"] == "at", "at"].to_numpy(dtype="datetime64[us]"))
        data = pdf[pdf["kind"] != "at"]
        values = np.unique(data["power_w"].to_numpy(dtype="float64"))
        idx = lambda s: np.searchsorted(values, s.to_numpy(dtype="float64"))
        counts = np.zeros(len(values), dtype=np.int64)
        full = data[data["kind"] == "full"]
        np.add.at(counts, idx(full["power_w"]), full["n"].to_numpy(dtype=np.int64))
        head = data[data["kind"] == "head"].sort_values("m")
        tail = data[data["kind"] == "tail"].sort_values("m")
        hm, hi, hn = head["m"].to_numpy(dtype="datetime64[us]"), idx(head["power_w"]), head["n"].to_numpy(np.int64)
        tm, ti = tail["m"].to_numpy(dtype="datetime64[us]"), idx(tail["power_w"])
        tn, t0 = tail["n"].to_numpy(np.int64), tail["n0"].to_numpy(np.int64)
        np.add.at(counts, hi, hn)
        h_ptr = t_ptr = 0
        out = []
        for t in ats:
            start = t - span
            while h_ptr < len(hm) and hm[h_ptr] < start:
                counts[hi[h_ptr]] -= hn[h_ptr]
                h_ptr += 1
            while t_ptr < len(tm) and tm[t_ptr] < t:
                counts[ti[t_ptr]] += tn[t_ptr]
                t_ptr += 1
            exact = slice(t_ptr, int(np.searchsorted(tm, t, side="right")))
            np.add.at(counts, ti[exact], t0[exact])
            cum = np.cumsum(counts)
            if len(cum) and cum[-1] > 0:
                out.append((t, *[_quantile(values, cum, q) for q in qs]))
            else:
                out.append((t, *default))
            np.subtract.at(counts, ti[exact], t0[exact])
        cols = ["at", *[f"p{int(round(q * 100))}" for q in qs]]
        return pd.DataFrame(out, columns=cols)
    return sweep


def trailing_percentiles(readings: DataFrame, instants: DataFrame, days: int = 30, qs=(0.2, 0.8),
                         default=DEFAULT_THRESHOLDS, on_minutes: bool = True) -> DataFrame:
    """Interpolated percentiles of ``power_w`` over ``[at - days, at]`` for every instant ``at``.

    ``readings`` has ``ts`` and ``power_w`` (non-null); ``instants`` has
    ``at``.  With ``on_minutes`` every instant must lie on a whole minute and
    the partial days are reduced to minute histograms; otherwise they keep
    each reading's own time, which is exact for any instant.  Returns ``at``
    and one column per quantile (``p20``, ``p80``); an empty window gives
    ``default``.
    """
    if on_minutes:
        m = F.date_trunc("minute", "ts")
        r = readings.select(m.alias("m"), "power_w", (F.col("ts") == m).alias("_on_minute"))
    else:
        r = readings.select(F.col("ts").alias("m"), "power_w", F.lit(True).alias("_on_minute"))
    # The histogram is read three times (whole days, first and last partial day); store it once.
    minute_hist = materialize(r.groupBy("m", "power_w").agg(F.count(F.lit(1)).alias("n"),
                                                            F.count_if("_on_minute").alias("n0")))
    day_hist = minute_hist.groupBy(F.to_date("m").alias("day"), "power_w").agg(F.sum("n").alias("n"))
    ats = instants.select("at").distinct().withColumn("block", F.to_date("at"))
    blocks = ats.select("block").distinct()
    full = (day_hist.select(F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days - 1))).alias("block"),
                            "power_w", "n")
            .join(blocks, "block", "left_semi")
            .select("block", F.lit("full").alias("kind"), F.lit(None).cast("timestamp").alias("at"),
                    F.lit(None).cast("timestamp").alias("m"), "power_w", "n", F.lit(0).cast("long").alias("n0")))
    head = (minute_hist.withColumn("block", F.date_add(F.to_date("m"), days)).join(blocks, "block", "left_semi")
            .select("block", F.lit("head").alias("kind"), F.lit(None).cast("timestamp").alias("at"), "m", "power_w",
                    "n", "n0"))
    tail = (minute_hist.withColumn("block", F.to_date("m")).join(blocks, "block", "left_semi")
            .select("block", F.lit("tail").alias("kind"), F.lit(None).cast("timestamp").alias("at"), "m", "power_w",
                    "n", "n0"))
    marks = ats.select("block", F.lit("at").alias("kind"), "at", F.lit(None).cast("timestamp").alias("m"),
                       F.lit(None).cast("double").alias("power_w"), F.lit(0).cast("long").alias("n"),
                       F.lit(0).cast("long").alias("n0"))
    rows = full.unionByName(head).unionByName(tail).unionByName(marks)
    qcols = ", ".join(f"p{int(round(q * 100))} double" for q in qs)
    return rows.groupBy("block").applyInPandas(_sweeper(days, tuple(qs), tuple(default)), f"at timestamp, {qcols}")
