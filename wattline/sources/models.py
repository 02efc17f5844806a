"""The model store: versioned model tables under one root.

Each model kind is a Parquet table partitioned by ``model_version``
(``<root>/<kind>/model_version=<v>``).  Training writes a version; scoring
and forecasting load exactly that version.  Models are small (tree nodes,
one weight vector per series key), so loading collects them to the driver
and jobs broadcast them to executors once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def model_path(root: str, kind: str, version: str) -> str:
    return f"{root.rstrip('/')}/{kind}/model_version={version}"


def save_model(df: DataFrame, root: str, kind: str, version: str) -> str:
    """Write (or rewrite) one version of a model kind; other versions are untouched."""
    path = model_path(root, kind, version)
    df.write.mode("overwrite").parquet(path)
    return path


def load_model(spark: SparkSession, root: str, kind: str, version: str) -> DataFrame:
    return spark.read.parquet(model_path(root, kind, version))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def has_model(spark: SparkSession, root: str, kind: str, version: str) -> bool:
    """Whether a version exists (its success marker was written)."""
    p, fs = _fs(spark, model_path(root, kind, version) + "/_SUCCESS")
    return bool(fs.exists(p))


def versions(spark: SparkSession, root: str, kind: str) -> list[str]:
    """Stored versions of a model kind, oldest first (versions sort as text)."""
    p, fs = _fs(spark, f"{root.rstrip('/')}/{kind}")
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("model_version="):
            version = name.split("=", 1)[1]
            if has_model(spark, root, kind, version):
                found.append(version)
    return sorted(found)
