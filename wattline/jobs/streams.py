"""Streaming jobs run over a stored table until it is consumed.

Each job reads its table as a stream (``availableNow``: every file present
when it starts, in micro-batches), writes through its checkpointed sink and
returns the sink read back.  Passing the same ``out`` folder again resumes
from the saved progress and state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.jobs.common import CERTIFICATE_KEY, load
from wattline.plans.ingest import OUTCOME_COLUMNS, OUTCOME_SCHEMA, IngestTables
from wattline.session import checkpoint_root, scratch_path
from wattline.sources.store import read_batches
from wattline.sources.streams import is_directory, stream_table
from wattline.streaming.common import run_to_end, start
from wattline.streaming.deadband import deadband_stream
from wattline.streaming.drift import drift_stream
from wattline.streaming.forecast import ForecastService, forecast_stream
from wattline.streaming.ingest import ingest_stream
from wattline.streaming.late import LateSamples
from wattline.streaming.quota import DailyQuota

# First and last minute that the forecast service forecasts from (UTC).
SERVICE_START = "2026-02-02 00:01:00"
SERVICE_END = "2026-03-02 00:00:00"


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    checkpoint_root(spark)
    return out or scratch_path(spark, name)


def stream_ingest(spark: SparkSession, root: str, out: str | None = None,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Ingest requests continuously; one outcome per distinct request once the stream has caught up."""
    from wattline.jobs.models import current_anomaly_model

    base = _out(spark, "stream-ingest", out)
    forest, sample_size = current_anomaly_model(spark, root)
    posts = stream_table(spark, root, "reading_posts", files_per_trigger)
    q = ingest_stream(spark, posts, load(spark, root, "authorized_devices"), CERTIFICATE_KEY, IngestTables(base),
                      f"{base}/_checkpoint", forest, sample_size or 256)
    run_to_end(q)
    return read_batches(spark, f"{base}/outcomes", OUTCOME_SCHEMA).select(*OUTCOME_COLUMNS)


def stream_quota(spark: SparkSession, root: str, out: str | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Daily kWh quota per user maintained as readings arrive."""
    base = _out(spark, "stream-quota", out)
    quota = DailyQuota(spark, base)
    run_to_end(start(stream_table(spark, root, "energy_raw", files_per_trigger), f"{base}/_checkpoint", batch_writer=quota.add))
    return quota.rows()


def stream_fingerprint_drift(spark: SparkSession, root: str, out: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Identity risk scored as readings arrive, with each device's last five slots as state."""
    base = _out(spark, "stream-drift", out)
    q = start(drift_stream(stream_table(spark, root, "energy_raw", files_per_trigger)), f"{base}/_checkpoint",
              sink=f"{base}/rows")
    run_to_end(q)
    return spark.read.parquet(f"{base}/rows")


def _sort_out_and_fold(spark: SparkSession, root: str, name: str, base: str, files_per_trigger: int | None,
                       arrival: tuple[str, str]) -> LateSamples:
    """Keep late samples of the stream ``name`` apart and pass the others through the gate and the deadband."""
    samples = LateSamples(spark, base, arrival)
    run_to_end(start(stream_table(spark, root, name, files_per_trigger), f"{base}/_checkpoint", batch_writer=samples.add))
    if is_directory(spark, f"{base}/in_order.parquet"):
        run_to_end(start(deadband_stream(stream_table(spark, base, "in_order")), f"{base}/_deadband", sink=f"{base}/kept"))
    return samples


def stream_deadband(spark: SparkSession, root: str, out: str | None = None,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Samples kept by the schedule gate and the deadband, from a stream of hardware samples in their own order."""
    base = _out(spark, "stream-deadband", out)
    _sort_out_and_fold(spark, root, "hw_samples", base, files_per_trigger, ("ts", "id"))
    return read_batches(spark, f"{base}/kept", "id long, device_id string, ts timestamp")


def stream_late_samples(spark: SparkSession, root: str, out: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Samples that arrived behind a newer one of their device, which the deadband therefore never sees."""
    base = _out(spark, "stream-late", out)
    return _sort_out_and_fold(spark, root, "sample_uploads", base, files_per_trigger, ("received_at", "upload_id")).late()


def _run_forecasts(spark: SparkSession, root: str, out: str | None, files_per_trigger: int | None, start_empty: bool) -> DataFrame:
    from wattline.jobs.models import _models

    base = _out(spark, "forecast-service", out)
    first, last = (int(spark.sql(f"SELECT unix_seconds(TIMESTAMP '{t}')").first()[0]) // 60 for t in (SERVICE_START, SERVICE_END))
    service = ForecastService(spark, _models(spark, root), base, first, last)
    stored = None if start_empty else load(spark, root, "forecasts")
    run_to_end(forecast_stream(service, stream_table(spark, root, "energy_cleaned", files_per_trigger), stored, f"{base}/_checkpoint"))
    service.finish()
    return service.table.read()


def forecast_service(spark: SparkSession, root: str, out: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """The lasting forecast table after a month in which every minute was forecast from what had arrived by then."""
    return _run_forecasts(spark, root, out, files_per_trigger, start_empty=False)


def stream_forecast(spark: SparkSession, root: str, out: str | None = None,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Only the forecasts that the service itself makes, minute by minute, from a stream of cleaned readings."""
    return _run_forecasts(spark, root, out, files_per_trigger, start_empty=True)
