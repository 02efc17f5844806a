"""Reading stored tables as streams.

A table is either a folder of part files, streamed as new files arrive, or a
single file, streamed from its folder with a file-name filter.  The schema
is taken from the table once, since streaming reads need it up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.sources.tables import table_path


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` under ``root`` as a streaming DataFrame of Parquet files."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
