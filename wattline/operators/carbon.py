"""Energy and CO2 accounting per reading, device and period.

Every stored reading stands for one minute of its watts.  The ledger keeps
per-reading CO2 with running daily and monthly totals per device; the
analytics roll it up per device and calendar period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.carbon import EMISSION_FACTOR
from wattline.functions.schedule import CLASS_PERIODS, in_schedule
from wattline.functions.times import DEFAULT_ZONE, local_date
from wattline.operators.ordered import CHUNK_COL, _key_join, time_chunk
from wattline.operators.quota import minute_kwh

LEDGER_INTERVAL_S = 60


def energy_and_carbon(df: DataFrame, power_col: str = "system_power_watt", step_min: float = 1.0,
                      factor: float = EMISSION_FACTOR) -> DataFrame:
    """``kwh = W / 1000 * step / 60`` and ``co2_kg = kwh * factor``; nulls propagate."""
    kwh = F.col(power_col) / 1000.0 * float(step_min) / 60.0
    return df.withColumn("power_w", F.col(power_col)).withColumn("kwh", kwh) \
             .withColumn("co2_kg", F.col("kwh") * float(factor))


def _interval_co2(col: str, interval_s: int, factor: float):
    return F.col(col) / 1000.0 * float(interval_s) / 3600.0 * float(factor)


def reading_carbon(cleaned: DataFrame, interval_s: int = LEDGER_INTERVAL_S, factor: float = EMISSION_FACTOR) -> DataFrame:
    """CPU, GPU and system CO2 of every reading with a device and a time."""
    df = cleaned.where(F.col("ts").isNotNull() & F.col("device_id").isNotNull())
    for part in ("cpu", "gpu", "system"):
        df = df.withColumn(f"{part}_co2_kg", _interval_co2(f"{part}_power_watt", interval_s, factor))
    return df.withColumn("total_co2_kg", F.col("system_co2_kg"))


def carbon_ledger(cleaned: DataFrame, interval_s: int = LEDGER_INTERVAL_S, factor: float = EMISSION_FACTOR,
                  chunk_seconds: int = 3600) -> DataFrame:
    """Per reading: CPU, GPU and system CO2, with daily and monthly running totals per device.

    Input needs ``id``, ``ts`` and ``device_id``.  The running totals follow
    ``(ts, id)`` order.  Work is split by (device, hour): each hour sums
    its own rows, and a small per-hour table gives it the totals of earlier
    hours of the same UTC day and month.
    """
    df = (reading_carbon(cleaned, interval_s, factor).withColumn(CHUNK_COL, time_chunk("ts", chunk_seconds))
          .withColumn("_v", F.coalesce(F.col("total_co2_kg"), F.lit(0.0))))
    w = Window.partitionBy("device_id", CHUNK_COL).orderBy("ts", "id")
    body = (df.withColumn("_local", F.sum("_v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("_last", F.lead(F.lit(1)).over(w).isNull()))
    hours = (body.where("_last").select("device_id", CHUNK_COL, F.col("_local").alias("_tot"), F.col("ts").alias("_t"))
             .withColumn("_day", F.to_date("_t")).withColumn("_month", F.date_trunc("month", F.col("_t"))))
    before = Window.unboundedPreceding, -1
    hours = hours.select(
        "device_id", CHUNK_COL,
        F.coalesce(F.sum("_tot").over(Window.partitionBy("device_id", "_day").orderBy(CHUNK_COL)
                                      .rowsBetween(*before)), F.lit(0.0)).alias("_day_off"),
        F.coalesce(F.sum("_tot").over(Window.partitionBy("device_id", "_month").orderBy(CHUNK_COL)
                                      .rowsBetween(*before)), F.lit(0.0)).alias("_month_off"))
    out = _key_join(body, hours, ["device_id", CHUNK_COL])
    return (out.withColumn("daily_cumulative_co2_kg", F.col("_day_off") + F.col("_local"))
            .withColumn("monthly_cumulative_co2_kg", F.col("_month_off") + F.col("_local"))
            .withColumn("emission_factor", F.lit(float(factor)))
            .withColumn("calculation_interval_seconds", F.lit(int(interval_s)))
            .drop("_v", "_local", "_last", "_day_off", "_month_off", CHUNK_COL))


PERIODS = {"day": "day", "week": "week", "month": "month"}


def carbon_analytics(readings: DataFrame, period: str = "month") -> DataFrame:
    """Per device and UTC calendar period: energy, mean and peak watts, CO2 and CPU / GPU shares.

    ``readings`` come from ``reading_carbon`` or the ledger.
    """
    unit = PERIODS[period]
    df = readings.withColumn("period_start", F.date_trunc(unit, F.col("ts")))
    agg = df.groupBy("device_id", "period_start").agg(
        F.sum(F.col("system_power_watt") / 1000.0 / 60.0).alias("total_energy_kwh"),
        F.avg("system_power_watt").alias("average_power_watt"),
        F.max("system_power_watt").alias("peak_power_watt"),
        F.sum("total_co2_kg").alias("total_co2_kg"),
        F.count_distinct(F.to_date("ts")).alias("_days"),
        F.sum("cpu_power_watt").alias("_cpu"), F.sum("gpu_power_watt").alias("_gpu"),
        F.sum("system_power_watt").alias("_sys"))
    end = F.col("period_start") + F.expr(f"INTERVAL 1 {unit.upper()}") if unit != "week" else \
        F.col("period_start") + F.expr("INTERVAL 7 DAYS")
    return agg.select(
        "device_id", F.lit(period).alias("period_type"), "period_start", end.alias("period_end"),
        "total_energy_kwh", "average_power_watt", "peak_power_watt", "total_co2_kg",
        (F.col("total_co2_kg") / F.col("_days")).alias("daily_average_co2_kg"),
        F.when(F.col("total_energy_kwh") != 0, F.col("total_co2_kg") / F.col("total_energy_kwh")).alias("co2_per_kwh"),
        F.when(F.col("_sys") != 0, F.col("_cpu") / F.col("_sys") * 100.0).alias("cpu_contribution_percent"),
        F.when(F.col("_sys") != 0, F.col("_gpu") / F.col("_sys") * 100.0).alias("gpu_contribution_percent"),
        F.lit(None).cast("double").alias("efficiency_score"))


def daily_fleet_report(readings: DataFrame, zone: str = DEFAULT_ZONE, factor: float = EMISSION_FACTOR) -> DataFrame:
    """Per local day and location: energy, CO2, mean and peak watts, devices and anomalies."""
    df = readings.where(F.col("ts").isNotNull()).withColumn("local_date", local_date(F.col("ts"), zone))
    w = F.col("system_power_watt")
    kwh = w / 1000.0 / 60.0
    return df.groupBy("local_date", "location").agg(
        F.coalesce(F.sum(kwh), F.lit(0.0)).alias("total_kwh"),
        F.coalesce(F.sum(kwh * float(factor)), F.lit(0.0)).alias("total_co2_kg"),
        F.avg(w).alias("mean_power_w"), F.max(w).alias("peak_power_w"),
        F.count_distinct("device_id").alias("devices"),
        F.count_if(F.coalesce(F.col("is_anomaly"), F.lit(False))).alias("anomalies"))


def schedule_energy_split(readings: DataFrame, zone: str = DEFAULT_ZONE, periods=CLASS_PERIODS) -> DataFrame:
    """Per device and local day: kWh inside and outside class periods, and the reading count."""
    df = (readings.where(F.col("ts").isNotNull() & F.col("device_id").isNotNull())
          .withColumn("local_date", local_date(F.col("ts"), zone))
          .withColumn("_in", in_schedule(F.col("ts"), zone, periods))
          .withColumn("_kwh", minute_kwh(F.col("system_power_watt"))))
    return df.groupBy("device_id", "local_date").agg(
        F.sum(F.when(F.col("_in"), F.col("_kwh")).otherwise(0.0)).alias("in_schedule_kwh"),
        F.sum(F.when(F.col("_in"), 0.0).otherwise(F.col("_kwh"))).alias("off_schedule_kwh"),
        F.count(F.lit(1)).alias("readings"))
