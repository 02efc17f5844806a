"""Forecast error and emissions reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.jobs.common import REPORT_AS_OF, REPORT_END, REPORT_START, load, ts_literal
from wattline.operators import forecasts as fc
from wattline.operators.series import bucket_means, scan_power


def actual_minutes(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Fleet-wide mean power of every UTC minute with readings in ``[start, end)``."""
    readings = scan_power(load(spark, root, "energy_cleaned"), start, end, closed="left")
    return bucket_means(readings, step_min=1)


def join_actual_forecast(spark: SparkSession, root: str, model_version: str = "lstm_v1",
                         start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Each minute's actual fleet power beside the forecast for that minute."""
    return fc.join_actual_forecast(actual_minutes(spark, root, start, end), load(spark, root, "forecasts"),
                                   start, end, model_version)


def emissions_series(spark: SparkSession, root: str, gran: str = "hour", model_version: str = "lstm_v1",
                     start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Actual versus forecast power, energy, CO2 and error per hour."""
    return fc.emissions_series(join_actual_forecast(spark, root, model_version, start, end), gran)


def daily_emissions_report(spark: SparkSession, root: str) -> DataFrame:
    """For each day: the fleet's CO2 and how wrong the power forecast was."""
    return emissions_series(spark, root, gran="day")


def compare_segments(spark: SparkSession, root: str, model_version: str = "lstm_v1") -> DataFrame:
    """Forecast error and CO2 per low / mid / high band of actual power."""
    return fc.compare_segments(join_actual_forecast(spark, root, model_version))


def forecast_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Daily forecast error of every model version."""
    return fc.forecast_model_comparison(actual_minutes(spark, root), load(spark, root, "forecasts"),
                                        REPORT_START, REPORT_END)


def latest_kpi(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The newest forecast beside the actual power of its minute; only readings of that minute are read."""
    forecasts = load(spark, root, "forecasts")
    newest = F.max_by("timestamp_from", F.struct("timestamp_to", "created_at", "model_version"))
    minute = ts_literal(forecasts.agg(F.date_trunc("minute", newest).cast("string")).first()[0])
    readings = scan_power(load(spark, root, "energy_cleaned"), minute, minute + F.expr("INTERVAL 1 MINUTE"))
    return fc.latest_kpi(forecasts, readings, as_of)


def power_thresholds(spark: SparkSession, root: str, as_of=REPORT_AS_OF, days: int = 30) -> DataFrame:
    """p20 and p80 of fleet watts over the 30 days up to ``as_of``."""
    end = ts_literal(as_of)
    readings = scan_power(load(spark, root, "energy_cleaned"), end - F.make_dt_interval(days=F.lit(days)), end + F.expr("INTERVAL 1 SECOND"))
    return fc.power_thresholds(readings, as_of, days)


def approx_power_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Per-device p20 and p80 of watts, within 1% rank error."""
    readings = scan_power(load(spark, root, "energy_cleaned"), keys=["device_id"])
    return fc.approx_power_thresholds(readings.where("device_id IS NOT NULL"))
