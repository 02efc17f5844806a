"""Sending columns to Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_source(df: DataFrame, source: str, *dropped: str) -> tuple[DataFrame, int]:
    """``df`` without the ``dropped`` columns but with ``source``, and its place there.

    A dropped ``source`` is added at the end under another name; otherwise it
    stays where it is, so that no long text is sent twice.
    """
    kept = df.drop(*dropped)
    if kept.columns.count(source) == 1:
        return kept, kept.columns.index(source)
    return df.select("*", df[source].alias("__source")).drop(*dropped), len(kept.columns)
