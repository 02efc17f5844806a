"""Stored tables: snapshots and append-only fact tables.

A job never overwrites a table it is reading.  Mutable tables (registry,
forecasts) are written as a new snapshot folder and read back from it;
fact tables (raw, cleaned, quarantine) are appended to, with each write
landing in its own ``batch`` partition so a retried write replaces itself
instead of duplicating rows.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_snapshot(df: DataFrame, base: str, name: str = "snapshot") -> DataFrame:
    """Write ``df`` as a new snapshot under ``base`` and return it read back."""
    path = f"{base.rstrip('/')}/{name}-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_batch(df: DataFrame, path: str, batch_id: str, partition_col: str = "batch", split_by: Sequence[str] = ()) -> None:
    """Append ``df`` to the table at ``path`` as partition ``batch=<batch_id>``, within those of ``split_by``.

    Dynamic partition overwrite makes a retry of the same batch replace its
    own partition and nothing else.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (df.withColumn(partition_col, F.lit(str(batch_id)))
         .write.mode("overwrite").partitionBy(*split_by, partition_col).parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table that ``append_batch`` writes at ``path``; no rows while nothing was appended."""
    folder, files = _folder(spark, path)
    return spark.read.schema(schema).parquet(path) if files.exists(folder) else spark.createDataFrame([], schema)


class PartTable:
    """A table kept in parts (days, say), of which a change rewrites only those it touches.

    ``part`` gives a row's part as text.  Every version is a list of the
    folders that hold the parts; a reader takes the newest complete list, so it
    never sees half a change.  Versions have numbers: a stream that passes the
    number of its micro-batch continues, after a restart, from what the batch
    before left, even if it had already changed the table.
    """

    def __init__(self, spark: SparkSession, base: str, schema: str, part: Column):
        self.spark, self.base, self.schema, self.part = spark, base.rstrip("/"), schema, part

    def _versions(self) -> list[tuple[int, str]]:
        folder, files = _folder(self.spark, f"{self.base}/versions")
        if not files.exists(folder):
            return []
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        done = [n for n in names if files.exists(_folder(self.spark, f"{self.base}/versions/{n}/_SUCCESS")[0])]
        return sorted((int(name.split("-")[0]), name) for name in done)

    def _folders(self, before: int | None) -> dict[str, str]:
        """Part and folder, as of the newest version below ``before``."""
        found = [name for number, name in self._versions() if before is None or number < before]
        if not found:
            return {}
        rows = self.spark.read.schema("part string, folder string").parquet(f"{self.base}/versions/{found[-1]}").collect()
        return {r.part: r.folder for r in rows}

    def exists(self) -> bool:
        return bool(self._versions())

    def read(self, parts: Collection[str] | None = None, before: int | None = None) -> DataFrame:
        """The rows of the given parts, or all, in the newest version (below ``before``)."""
        folders = [f for p, f in self._folders(before).items() if parts is None or p in parts]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The parts that ``rows`` belong to: a short list, such as the days of a batch."""
        return [r.part for r in rows.select(self.part.alias("part")).distinct().collect()]

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Make ``rows`` the whole content of their parts; other parts stay."""
        if version is None:
            version = max((number for number, _ in self._versions()), default=-1) + 1
        written = f"{self.base}/parts/{uuid.uuid4().hex}"
        rows.withColumn("__part", self.part).hint("rebalance", "__part").write.partitionBy("__part").parquet(written)
        folder, files = _folder(self.spark, written)
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        unescape = self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
        new = {unescape(n.split("=", 1)[1]): f"{written}/{n}" for n in names if n.startswith("__part=")}
        folders = self._folders(version) | new
        name = f"{version:012d}-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame(sorted(folders.items()), "part string, folder string").coalesce(1).write.parquet(
            f"{self.base}/versions/{name}")

    def merge(self, rows: DataFrame, key: Sequence[str], version: int | None = None) -> None:
        """Insert ``rows`` or put them in place of those with the same ``key``, which must lie in the same part."""
        rows = rows.select(*self.spark.createDataFrame([], self.schema).columns)
        kept = self.read(self.parts_of(rows), version).join(rows.select(*key), list(key), "left_anti")
        self.replace(kept.select(*rows.columns).unionByName(rows), version)
