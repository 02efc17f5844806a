"""Jobs over stored readings (``energy_raw``, ``energy_cleaned``) and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.times import DEFAULT_ZONE, event_time
from wattline.jobs.common import REPORT_AS_OF, load
from wattline.operators import carbon, fingerprint, quota, reports
from wattline.operators.series import scan_power as scan
from wattline.session import scratch_path
from wattline.sources.store import write_snapshot


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "energy_raw")


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "energy_cleaned")


def _with_ts(df: DataFrame) -> DataFrame:
    return df.withColumn("ts", event_time(F.col("timestamp_utc")))


def dashboard_summary(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Headline counts: readings, distinct devices, readings today, active registered devices."""
    return reports.dashboard_summary(_raw(spark, root), load(spark, root, "authorized_devices"), as_of)


def drift_scores(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Identity drift of every stored raw reading."""
    raw = _raw(spark, root).select("id", "device_id", "agent_version", "gpu_model", "os_type", "os_version",
                                   *extra)
    return fingerprint.fingerprint_drift(raw)


def ingest_metrics(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Today's raw and cleaned counts, success rate, active devices and risky readings."""
    scored = drift_scores(spark, root, ("timestamp_utc",))
    return reports.ingest_metrics(scored, _cleaned(spark, root), load(spark, root, "authorized_devices"), as_of)


def latest_readings(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The newest cleaned readings by stored event-time text."""
    return reports.latest_readings(_cleaned(spark, root), n).select(
        "rank", "id", "timestamp_utc", "device_id", "system_power_watt", "is_anomaly")


def latest_per_device(spark: SparkSession, root: str) -> DataFrame:
    """Every device seen with the attributes and identity risk of its newest reading."""
    scored = drift_scores(spark, root, ("user_id", "timestamp_utc"))
    return reports.latest_per_device(scored)


def recent_devices(spark: SparkSession, root: str, scan_rows: int = 200) -> DataFrame:
    """Devices in the fleet's newest readings, with versions, location, fingerprint and watts."""
    df = reports.recent_devices(_raw(spark, root), scan_rows)
    df = fingerprint.fingerprint_readings(df)
    return df.select("device_id", "id", "user_id", "timestamp_utc", "agent_version", "os_version", "location",
                     "fingerprint", "cpu_power_watt", "gpu_power_watt", "system_power_watt")


def device_detail(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Per device, its ten newest readings in local time with counts and first / last seen."""
    return reports.device_detail(_raw(spark, root), n).select(
        "device_id", F.col("rank").cast("int").alias("rank"), "id", "local_time", "system_power_watt",
        "total_readings", "first_seen", "last_seen")


def approx_daily_devices(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: readings, and distinct devices and users within 5%."""
    return reports.approx_daily_devices(_with_ts(_raw(spark, root)))


def late_arrivals(spark: SparkSession, root: str, lateness_min: float = 10.0) -> DataFrame:
    """Readings stored more than ten minutes after their event time."""
    return reports.late_arrivals(_with_ts(_raw(spark, root)), lateness_min).select(
        "id", "device_id", "ts", "created_at", "delay_seconds")


def fingerprint_readings(spark: SparkSession, root: str) -> DataFrame:
    """The software-identity fingerprint of every stored reading."""
    return fingerprint.fingerprint_readings(_raw(spark, root)).select("id", "device_id", "fingerprint")


def fingerprint_drift(spark: SparkSession, root: str) -> DataFrame:
    """Identity risk of each reading against its device's recent saved fingerprints."""
    return drift_scores(spark, root).select("id", "device_id", "fingerprint", "status", "risk_level", "similarity")


def fingerprint_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One entry per device and fingerprint with hardware, first and last seen, and risk."""
    scored = drift_scores(spark, root, ("created_at", *fingerprint.HARDWARE_ATTRIBUTES))
    return fingerprint.fingerprint_catalog(scored)


def risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings per identity risk level."""
    return fingerprint.risk_summary(drift_scores(spark, root))


def high_risk_readings(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The newest high-risk readings for review."""
    scored = drift_scores(spark, root, ("user_id", "timestamp_utc", "created_at"))
    return fingerprint.high_risk_readings(scored, n).select(
        "id", "device_id", "user_id", "timestamp_utc", "created_at", "similarity")


def daily_quota(spark: SparkSession, root: str, limit_kwh: float = quota.DAILY_LIMIT_KWH) -> DataFrame:
    """Each user's running kWh per local day against the daily limit, with the alert level."""
    df = quota.daily_quota(_with_ts(_raw(spark, root)), limit_kwh)
    return df.select("id", "user_id", "local_date", "daily_usage_kwh", "daily_remaining_kwh", "daily_percentage",
                     "alert_level")


def quota_exceedances(spark: SparkSession, root: str, limit_kwh: float = quota.DAILY_LIMIT_KWH) -> DataFrame:
    """Each user's kWh per local day and the alert level it ended at."""
    return quota.quota_exceedances(_with_ts(_raw(spark, root)), limit_kwh).select(
        "user_id", "local_date", "total_kwh", "readings", "devices", "alert_level")


def schedule_energy_split(spark: SparkSession, root: str) -> DataFrame:
    """Each device's daily kWh inside and outside class periods."""
    return carbon.schedule_energy_split(_with_ts(_raw(spark, root)))


def daily_fleet_report(spark: SparkSession, root: str) -> DataFrame:
    """Per local day and location: energy, CO2, peak and mean power, devices and anomalies."""
    return carbon.daily_fleet_report(_with_ts(_cleaned(spark, root)))


def energy_and_carbon(spark: SparkSession, root: str) -> DataFrame:
    """kWh and CO2 of one minute of each cleaned reading's watts."""
    return carbon.energy_and_carbon(_cleaned(spark, root)).select("id", "power_w", "kwh", "co2_kg")


def ledger(spark: SparkSession, root: str) -> DataFrame:
    cleaned = _with_ts(_cleaned(spark, root)).select("id", "ts", "timestamp_utc", "device_id", "cpu_power_watt",
                                                     "gpu_power_watt", "system_power_watt")
    return carbon.carbon_ledger(cleaned)


LEDGER_COLUMNS = ["energy_cleaned_id", "device_id", "timestamp_utc", "cpu_power_watt", "gpu_power_watt",
                  "system_power_watt", "cpu_co2_kg", "gpu_co2_kg", "system_co2_kg", "total_co2_kg",
                  "emission_factor", "daily_cumulative_co2_kg", "monthly_cumulative_co2_kg",
                  "calculation_interval_seconds"]


def carbon_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per cleaned reading: CPU, GPU and system CO2 with daily and monthly running totals, stored as a table."""
    table = ledger(spark, root).withColumnRenamed("id", "energy_cleaned_id").select(*LEDGER_COLUMNS)
    return write_snapshot(table, out or scratch_path(spark, "carbon_ledger"), "ledger")


def carbon_analytics(spark: SparkSession, root: str, period: str = "month") -> DataFrame:
    """Per device and calendar month: energy, power, CO2 and CPU / GPU shares."""
    return carbon.carbon_analytics(carbon.reading_carbon(_with_ts(_cleaned(spark, root))), period)


def scan_power(spark: SparkSession, root: str, start="2026-02-16 00:00:00", end="2026-02-23 00:00:00",
               closed: str = "left") -> DataFrame:
    """Non-null (time, watts) readings of a time range."""
    return scan(_cleaned(spark, root), start, end, closed)


def daily_peak_load(spark: SparkSession, root: str) -> DataFrame:
    """The local hour of each day in which all devices together draw most, for moving batch work elsewhere."""
    local = F.from_utc_timestamp(F.col("ts"), DEFAULT_ZONE)
    readings = scan(load(spark, root, "energy_cleaned"), keys=["device_id"]).where("device_id is not null")
    # a device counts with its mean, so frequent readers and re-sent copies add no load
    devices = (readings.groupBy(F.to_date(local).alias("local_date"), F.hour(local).alias("hour"), "device_id")
               .agg(F.avg("power_w").alias("load")))
    hours = devices.groupBy("local_date", "hour").agg(F.sum("load").alias("load"), F.count(F.lit(1)).alias("devices"))
    peak = F.max_by(F.struct("hour", "load", "devices"), F.struct("load", -F.col("hour")))
    return (hours.groupBy("local_date").agg(peak.alias("p"), F.avg("load").alias("mean_load_w"))
            .select("local_date", F.col("p.hour").alias("peak_hour"), F.col("p.load").alias("peak_load_w"),
                    F.col("p.devices").alias("peak_devices"), "mean_load_w"))
