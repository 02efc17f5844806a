"""Regular power series: scan, resample, fill, scale and cut into sequences.

With no keys the fleet is one series.  A window over one global series would
put every row in one task, so each pass here works on day blocks: values are
aggregated to the grid first, windows run per (key, day), and only one row
per day (its last value, or its first) crosses day borders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.times import event_time, floor_to_minutes
from wattline.operators.ordered import _key_join

DAY_US = 86_400_000_000
SEQUENCE_WINDOW = 72
SEQUENCE_BLOCK = 1440


def scan_power(cleaned: DataFrame, start=None, end=None, closed: str = "left",
               time_col: str = "timestamp_utc", value_col: str = "system_power_watt",
               keys: Sequence[str] = ()) -> DataFrame:
    """Non-null ``(id, ts, power_w)`` readings in a time range.

    ``closed='left'`` keeps ``start <= ts < end`` (reports), ``'right'``
    keeps ``start < ts <= end`` (forecast look-back); a missing bound is open.
    """
    src = cleaned
    if "event_date" in cleaned.columns:
        # Tables stored partitioned by event date: prune partitions, with a day of margin for
        # event-time text written with a zone offset.
        if start is not None:
            src = src.where(F.col("event_date") >= F.date_sub(F.to_date(_ts(start)), 1))
        if end is not None:
            src = src.where(F.col("event_date") <= F.date_add(F.to_date(_ts(end)), 1))
    df = src.select("id", *keys, event_time(F.col(time_col)).alias("ts"),
                    F.col(value_col).cast("double").alias("power_w"))
    df = df.where(F.col("ts").isNotNull() & F.col("power_w").isNotNull())
    lo_ok = {"left": lambda c, v: c >= v, "right": lambda c, v: c > v}[closed]
    hi_ok = {"left": lambda c, v: c < v, "right": lambda c, v: c <= v}[closed]
    if start is not None:
        df = df.where(lo_ok(F.col("ts"), _ts(start)))
    if end is not None:
        df = df.where(hi_ok(F.col("ts"), _ts(end)))
    return df


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def _step_interval(step_min: int) -> Column:
    return F.expr(f"INTERVAL {int(step_min)} MINUTES")


def regular_grid(bounds: DataFrame, keys: Sequence[str], lo: str, hi: str, step_min: int,
                 out: str = "bucket_start") -> DataFrame:
    """Every step from ``lo`` to ``hi`` (inclusive) per key, generated a day at a time."""
    keys = list(keys)
    days = bounds.select(*keys, lo, hi, F.explode(F.sequence(
        F.date_trunc("day", F.col(lo)), F.date_trunc("day", F.col(hi)), F.expr("INTERVAL 1 DAY"))).alias("_day"))
    days = days.repartition(*[F.col(k) for k in keys], F.col("_day"))
    last_in_day = F.col("_day") + F.expr("INTERVAL 1 DAY") - _step_interval(step_min)
    return days.select(*keys, F.explode(F.sequence(
        F.greatest(F.col("_day"), F.col(lo)), F.least(last_in_day, F.col(hi)), _step_interval(step_min))).alias(out))


def bucket_means(readings: DataFrame, step_min: int = 1, keys: Sequence[str] = (), value_col: str = "power_w") -> DataFrame:
    """Mean power and number of readings of every left-closed bucket that holds any."""
    return (readings.withColumn("bucket_start", floor_to_minutes(F.col("ts"), step_min))
            .groupBy(*keys, "bucket_start")
            .agg(F.avg(value_col).alias("power_w"), F.count(F.lit(1)).alias("readings")))


def resample_power(readings: DataFrame, step_min: int = 1, keys: Sequence[str] = (),
                   value_col: str = "power_w") -> DataFrame:
    """Mean power per left-closed bucket, on a full grid per key.

    Buckets between a key's first and last reading that hold no reading
    appear with ``power_w`` null and ``readings`` 0.  Readings are averaged,
    not summed: with no keys the series is the mean device of the fleet.
    """
    keys = list(keys)
    agg = bucket_means(readings, step_min, keys, value_col)
    bounds = agg.groupBy(*keys).agg(F.min("bucket_start").alias("_lo"), F.max("bucket_start").alias("_hi"))
    grid = regular_grid(bounds, keys, "_lo", "_hi", step_min)
    out = _key_join(grid, agg, [*keys, "bucket_start"])
    return out.select(*keys, "bucket_start", "power_w",
                      F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"))


def fill_gaps(series: DataFrame, keys: Sequence[str] = (), value_col: str = "power_w",
              ts_col: str = "bucket_start", with_flag: bool = False) -> DataFrame:
    """Forward-fill nulls, back-fill leading nulls, drop what is still null.

    Forward fill runs per (key, day); a day's leading nulls take the last
    non-null value of the latest earlier day that has one, found on a small
    one-row-per-day table.  Non-null values are unchanged.  With
    ``with_flag`` a ``filled`` column marks replaced values.
    """
    keys = list(keys)
    v = F.col(value_col)
    df = series.withColumn("_day", F.date_trunc("day", F.col(ts_col)))
    w = (Window.partitionBy(*keys, "_day").orderBy(ts_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumn("_ff", F.last(v, ignorenulls=True).over(w))
    day_last = (df.where(v.isNotNull()).groupBy(*keys, "_day")
                .agg(F.max_by(v, F.col(ts_col)).alias("_day_last")))
    days = _key_join(df.select(*keys, "_day").distinct(), day_last, [*keys, "_day"])
    wd = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = days.select(*keys, "_day", F.last("_day_last", ignorenulls=True).over(wd).alias("_carry"))
    first_value = (df.where(v.isNotNull()).groupBy(*keys)
                   .agg(F.min_by(v, F.col(ts_col)).alias("_first")))
    df = _key_join(df, carry, [*keys, "_day"])
    df = _key_join(df, first_value, keys) if keys else df.crossJoin(F.broadcast(first_value))
    filled = F.coalesce(v, F.col("_ff"), F.col("_carry"), F.col("_first"))
    out = (df.withColumn("_filled_flag", v.isNull()).withColumn(value_col, filled)
           .where(F.col(value_col).isNotNull()))
    if with_flag:
        out = out.withColumnRenamed("_filled_flag", "filled")
    return out.drop("_day", "_ff", "_carry", "_first", "_filled_flag")


def grid_position(series: DataFrame, step_min: int, keys: Sequence[str] = (), ts_col: str = "bucket_start",
                  out: str = "_pos") -> DataFrame:
    """Index of each bucket on its key's regular grid (0 for the first bucket)."""
    keys = list(keys)
    first = series.groupBy(*keys).agg(F.min(ts_col).alias("_t0"))
    df = _key_join(series, first, keys) if keys else series.crossJoin(F.broadcast(first))
    step_us = step_min * 60_000_000
    return (df.withColumn(out, ((F.unix_micros(F.col(ts_col)) - F.unix_micros(F.col("_t0"))) / step_us).cast("long"))
            .drop("_t0"))


def make_sequences(series: DataFrame, window: int = SEQUENCE_WINDOW, step_min: int = 1,
                   keys: Sequence[str] = (), value_col: str = "power_w", ts_col: str = "bucket_start",
                   block: int = SEQUENCE_BLOCK) -> DataFrame:
    """Sliding windows of ``window`` values, each labelled with the value that follows.

    From ``n`` points this yields ``n - window - 1`` rows: the last possible
    window is left out.  The series must be a regular grid (as ``fill_gaps``
    returns it).  Points are grouped in blocks of ``block`` positions; each
    block also receives the ``window + 1`` points that follow it, so every
    window is cut inside one block and the work spreads over blocks.
    """
    keys = list(keys)
    df = grid_position(series, step_min, keys, ts_col).select(*keys, "_pos", F.col(ts_col).alias("_t"),
                                                              F.col(value_col).alias("_v"))
    # A window starting at i reads points i .. i + window + 1, so point p is needed by the
    # blocks holding starts p - window - 1 .. p.
    first_block = F.greatest(F.floor((F.col("_pos") - window - 1) / block), F.lit(0))
    blocks = df.withColumn("_block", F.explode(F.sequence(first_block.cast("long"),
                                                          F.floor(F.col("_pos") / block).cast("long"))))
    w = Window.partitionBy(*keys, "_block").orderBy("_pos")
    frame = w.rowsBetween(Window.currentRow, window - 1)
    seqs = (blocks.withColumn("features", F.collect_list("_v").over(frame))
            .withColumn("label", F.lead("_v", window).over(w))
            .withColumn("label_ts", F.lead("_t", window).over(w))
            .withColumn("_after", F.lead("_pos", window + 1).over(w)))
    seqs = seqs.where((F.floor(F.col("_pos") / block) == F.col("_block")) & F.col("_after").isNotNull()
                      & (F.size("features") == window))
    return seqs.select(*keys, F.col("_pos").alias("seq_index"), "label_ts", "features", "label")


def chronological_split(seqs: DataFrame, train: float = 0.8, keys: Sequence[str] = ()) -> DataFrame:
    """The first ``floor(train * n)`` sequences by ``seq_index`` train, the rest validate.

    Sequence indexes must run 0..n-1 per key, as ``make_sequences`` numbers them.
    """
    keys = list(keys)
    counts = seqs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    df = _key_join(seqs, counts, keys) if keys else seqs.crossJoin(F.broadcast(counts))
    cut = F.floor(F.col("_n") * F.lit(float(train)))
    return df.withColumn("split", F.when(F.col("seq_index") < cut, F.lit("train")).otherwise(F.lit("validation"))) \
             .drop("_n")


def minmax_stats(series: DataFrame, keys: Sequence[str] = (), value_col: str = "power_w") -> DataFrame:
    return series.groupBy(*keys).agg(F.min(value_col).alias("min_w"), F.max(value_col).alias("max_w"))


def minmax_scale(series: DataFrame, stats: DataFrame | None = None, keys: Sequence[str] = (),
                 value_col: str = "power_w") -> DataFrame:
    """Map to [0, 1] by min and max (no clipping); a constant series maps to 0.

    ``restored`` inverts the scaling.  Pass ``stats`` (``min_w``, ``max_w``)
    to reuse a fit, for example one fitted on training data only.
    """
    keys = list(keys)
    stats = stats if stats is not None else minmax_stats(series, keys, value_col)
    df = _key_join(series, stats, keys) if keys else series.crossJoin(F.broadcast(stats))
    span = F.col("max_w") - F.col("min_w")
    scaled = F.when(span == 0, F.lit(0.0)).otherwise((F.col(value_col) - F.col("min_w")) / span)
    return (df.withColumn("scaled", scaled)
            .withColumn("restored", F.col("scaled") * span + F.col("min_w")))
