"""Loading the stored tables.

Each table is Parquet under ``<root>/<name>.parquet`` (a file or a folder of
part files).  Scans stay lazy: callers select columns and filter, and Catalyst
pushes both into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "energy_raw",          # accepted readings as stored
    "energy_cleaned",      # cleaned, anomaly-labelled readings
    "reading_posts",       # ingest requests as received
    "hw_samples",          # hardware samples logged by agents
    "sample_uploads",      # hardware samples in order of arrival
    "authorized_devices",  # device registry
    "registry_changes",    # registry add / remove requests
    "forecasts",           # fleet-wide power forecasts
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))
