"""Admin reports over stored readings: counts, newest rows, per-device views.

Counts for one response are computed in a single aggregate per table and
joined as one-row results; newest-row views use ``orderBy + limit`` (a
top-k) or a per-device ``row_number`` limit, which Spark evaluates partly
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.times import DEFAULT_ZONE, local_text, seconds_between


def _today_text(as_of) -> Column:
    return F.date_format(F.lit(as_of).cast("timestamp"), "yyyy-MM-dd")


def dashboard_summary(raw: DataFrame, registry: DataFrame, as_of) -> DataFrame:
    """Readings, exact distinct devices, readings of the UTC day of ``as_of``, active devices.

    "Today" is a text prefix test on the stored event-time text.
    """
    today = _today_text(as_of)
    counts = raw.agg(F.count(F.lit(1)).alias("total_readings"),
                     F.count_distinct("device_id").alias("unique_devices"),
                     F.count_if(F.col("timestamp_utc").startswith(today)).alias("readings_today"))
    active = registry.agg(F.count_if(F.col("is_active")).alias("active_devices"))
    return counts.crossJoin(active)


def ingest_metrics(raw_scored: DataFrame, cleaned: DataFrame, registry: DataFrame, as_of) -> DataFrame:
    """Today's raw and cleaned counts, success rate, active devices and medium / high risk rows."""
    today = _today_text(as_of)
    is_today = F.col("timestamp_utc").startswith(today)
    raw = raw_scored.agg(F.count_if(is_today).alias("raw_today"),
                         F.count_if(is_today & (F.col("risk_level") == "high")).alias("high_risk_today"),
                         F.count_if(is_today & (F.col("risk_level") == "medium")).alias("medium_risk_today"))
    cl = cleaned.agg(F.count_if(is_today).alias("cleaned_today"))
    active = registry.agg(F.count_if(F.col("is_active")).alias("active_devices"))
    df = raw.crossJoin(cl).crossJoin(active)
    rate = F.when(F.col("raw_today") == 0, F.lit("0%")).otherwise(
        F.format_string("%.1f%%", F.col("cleaned_today") / F.col("raw_today") * 100.0))
    return df.select("raw_today", "cleaned_today", rate.alias("success_rate"), "active_devices",
                     "high_risk_today", "medium_risk_today",
                     (F.col("high_risk_today") + F.col("medium_risk_today")).alias("total_anomalies"))


def newest_first(ts_text: str = "timestamp_utc", tie: str = "id"):
    """Order by stored event-time text (code point order, nulls last), then id, both descending."""
    return [F.col(ts_text).desc_nulls_last(), F.col(tie).desc()]


def latest_readings(cleaned: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest rows by stored event-time text, with their rank."""
    top = cleaned.orderBy(*newest_first()).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())))


def latest_per_device(scored: DataFrame) -> DataFrame:
    """Per device: attributes and risk of its newest row (by event-time text, then id) and its row count."""
    newest = F.max_by(F.struct("user_id", "timestamp_utc", "gpu_model", "os_type", "risk_level", "similarity"),
                      F.struct("timestamp_utc", "id"))
    return (scored.where(F.col("device_id").isNotNull()).groupBy("device_id")
            .agg(newest.alias("_n"), F.count(F.lit(1)).alias("readings"))
            .select("device_id", F.col("_n.user_id").alias("user_id"), F.col("_n.timestamp_utc").alias("last_seen"),
                    F.col("_n.gpu_model").alias("gpu_model"), F.col("_n.os_type").alias("os_type"),
                    F.col("_n.risk_level").alias("risk_level"), F.col("_n.similarity").alias("similarity"),
                    "readings"))


def recent_devices(raw: DataFrame, scan: int = 200) -> DataFrame:
    """Devices among the fleet's newest ``scan`` rows, each from its newest row in that set."""
    top = raw.orderBy(*newest_first()).limit(scan)
    newest = F.max_by(F.struct(*[c for c in top.columns if c != "device_id"]), F.struct("timestamp_utc", "id"))
    agg = top.groupBy("device_id").agg(newest.alias("_n"))
    return agg.select("device_id", "_n.*")


def device_detail(raw: DataFrame, n: int = 10, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per device, its ``n`` newest rows in local time with total count and first / last seen.

    ``first_seen`` is the oldest of the ``n`` rows, not of all rows.  The
    per-device limit runs partly before the shuffle, so a busy device ships
    at most ``n`` rows per input partition.
    """
    dev = raw.where(F.col("device_id").isNotNull())
    w = Window.partitionBy("device_id").orderBy(*newest_first())
    top = (dev.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
           .withColumn("local_time", local_text(F.col("timestamp_utc"), zone)))
    counts = dev.groupBy("device_id").agg(F.count(F.lit(1)).alias("total_readings"))
    wd = Window.partitionBy("device_id")
    top = (top.withColumn("last_seen", F.min_by(F.col("local_time"), F.col("rank")).over(wd))
           .withColumn("first_seen", F.max_by(F.col("local_time"), F.col("rank")).over(wd)))
    return top.join(counts, "device_id")


def late_arrivals(readings: DataFrame, lateness_min: float = 10.0) -> DataFrame:
    """Rows stored more than ``lateness_min`` minutes after their event time, with the delay."""
    delay = seconds_between(F.col("created_at"), F.col("ts"))
    return (readings.where(F.col("ts").isNotNull()).withColumn("delay_seconds", delay)
            .where(F.col("delay_seconds") > lateness_min * 60.0))


def approx_daily_devices(readings: DataFrame, rsd: float = 0.01, exact_below: int = 100,
                         margin: float = 1.2) -> DataFrame:
    """Per UTC day: exact readings, estimated distinct devices and users.

    HyperLogLog++ (``approx_count_distinct``) estimates the distinct counts
    with relative standard deviation ``rsd``.  Days whose estimate is below
    ``exact_below * margin`` are recounted exactly: only their rows are
    re-read, and only distinct (day, id) pairs are shuffled, so small days
    are exact at a cost that does not grow with the big days.
    """
    df = readings.where(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))
    est = df.groupBy("day").agg(F.count(F.lit(1)).alias("readings"),
                                F.approx_count_distinct("device_id", rsd).alias("_dev_est"),
                                F.approx_count_distinct("user_id", rsd).alias("_usr_est"))
    limit = exact_below * margin
    small = est.where((F.col("_dev_est") < limit) | (F.col("_usr_est") < limit)).select("day")
    exact = (df.join(F.broadcast(small), "day", "left_semi").groupBy("day")
             .agg(F.count_distinct("device_id").alias("_dev"), F.count_distinct("user_id").alias("_usr")))
    out = est.join(exact, "day", "left")
    dev = F.when(F.col("_dev_est") < limit, F.col("_dev")).otherwise(F.col("_dev_est"))
    usr = F.when(F.col("_usr_est") < limit, F.col("_usr")).otherwise(F.col("_usr_est"))
    return out.select("day", "readings", dev.cast("long").alias("devices"), usr.cast("long").alias("users"))
