"""Finding documents with identical texts by Grace hash deduplication.

Records are partitioned by a hash of their content through Spark's shuffle
files.  Each task folds its partition in an open-addressing table (a Python
``dict`` keyed by the whole text, so equality is decided on complete content).
When the table reaches its memory budget, texts not yet in it go to spill
files, partitioned by another hash, and every file is folded the same way,
recursively, until each fits.  Copies are folded once per input batch before
the shuffle, so a text that makes up a third of all rows costs its partition
one record per batch.
"""

from __future__ import annotations

import hashlib
import struct
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLE_BYTES = 64 << 20   # text held by one table before it spills
FAN_OUT = 16             # spill files per level

_HEAD = struct.Struct("<q?qi")  # largest id, whether there is one, rows, text length

Record = tuple[bytes, int | None, int]  # text, largest id, rows


def _larger(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


def fold_equal(records: Iterator[Record], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[Record]:
    """One record per distinct text, with its largest id and its number of rows."""
    table: dict[bytes, tuple[int | None, int]] = {}
    held, files = 0, []
    try:
        for text, row_id, n in records:
            if text in table:
                before = table[text]
                table[text] = (_larger(before[0], row_id), before[1] + n)
            elif not files and (not table or held + len(text) <= table_bytes):
                table[text] = (row_id, n)
                held += len(text) + 150
            else:
                files = files or [tempfile.TemporaryFile() for _ in range(FAN_OUT)]
                out = files[xxhash.xxh64_intdigest(text, seed=level) % FAN_OUT]
                out.write(_HEAD.pack(row_id or 0, row_id is not None, n, len(text)))
                out.write(text)
        for text, (row_id, n) in table.items():
            yield text, row_id, n
        table.clear()
        for file in files:
            file.seek(0)
            yield from fold_equal(_spilled(file), table_bytes, level + 1)
    finally:
        for file in files:
            file.close()


def _spilled(file) -> Iterator[Record]:
    while head := file.read(_HEAD.size):
        row_id, known, n, length = _HEAD.unpack(head)
        yield file.read(length), row_id if known else None, n


def _records(batch: pa.RecordBatch) -> Iterator[Record]:
    return zip(batch["text"].cast(pa.binary()).to_pylist(), batch["largest_id"].to_pylist(), batch["n"].to_pylist())


def _fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = list(fold_equal(_records(batch), batch.nbytes + (1 << 40)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.binary()).cast(pa.string()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array([r[2] for r in rows], pa.int64())], names=["text", "largest_id", "n"])


def _fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def emit(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))],
            names=["text_sha256", "keep_id", "group_size"])

    rows = []
    for text, row_id, n in fold_equal(r for batch in batches for r in _records(batch)):
        rows.append((hashlib.sha256(text).hexdigest(), row_id, n))
        if len(rows) == 10_000:
            yield emit(rows)
            rows = []
    yield emit(rows)


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: text_sha256, keep_id (the largest id), group_size (rows)."""
    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(id_col).cast("long").alias("largest_id"),
                       F.lit(1).cast("long").alias("n"))
    return (rows.mapInArrow(_fold_batches, "text string, largest_id long, n long")
            .repartition("text")
            .mapInArrow(_fold_partition, "text_sha256 string, keep_id long, group_size long"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every document whether it stays: of equal texts, the largest id does.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per
    document.  A null text equals an empty one.  Rows that repeat both id and
    text are one document and give one row, though group_size counts each.
    Null ids come after all others, so such a document stays only if no equal
    text has an id.  An empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256")).distinct()
    return (rows.join(distinct_texts(docs, id_col, text_col), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they are."""
    kept = find_copies(docs, id_col, text_col).where("kept").select(F.col("doc_id").alias("__id"),
                                                                    F.col("text_sha256").alias("__sha"))
    own = [F.col(id_col).cast("long"), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)]
    again = Window.partitionBy("__id", "__sha").orderBy("__id")
    return (docs.join(kept, own[0].eqNullSafe(F.col("__id")) & (own[1] == F.col("__sha")))
            .withColumn("__n", F.row_number().over(again)).where("__n = 1").drop("__id", "__sha", "__n"))
