"""Sharding a corpus along a Hilbert curve over its metadata.

Source, language and size are quantised to ``BITS`` bits each, and documents
are put in order of their cell's index on a Hilbert curve through that cube.
Cutting the order into runs of equal bytes gives shards that each cover a
compact region in every dimension, so a reader can skip most shards for a
filter on any of them.

No global sort is needed: bytes and rows are summed per small bucket of the
order, the bucket table is cut into runs, and rows are numbered inside their
bucket.  Equal texts share a bucket and so a shard, unless there are so many
of them that they have to be spread (``LARGE_GROUP``).
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 3
HASH_BUCKETS = 64       # parts of a cell; equal texts fall into the same part
SPREAD = 64             # parts of a text with a large group of copies
LARGE_GROUP = 0.02      # share of one shard's bytes from which a group of copies may be divided


def curve_position(cell: tuple[int, ...], bits: int = BITS) -> int:
    """Position on the Hilbert curve of a cell given by one ``bits``-bit number per dimension.

    Going down one bit at a time, each lower half-cube is entered turned and
    mirrored so that neighbouring positions stay neighbours in space.
    """
    x, n = list(cell), len(cell)
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(n):
            if x[i] >> b & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = 0
    for b in range(bits - 1, 0, -1):
        if x[-1] >> b & 1:
            flip ^= (1 << b) - 1
    position = 0
    for b in range(bits - 1, -1, -1):
        for value in x:
            position = position << 1 | (value ^ flip) >> b & 1
    return position


def curve_index(axes: list[Column], bits: int = BITS) -> Column:
    """``curve_position`` of a cell given by columns, through a table of all cells (512 for 3 bits and 3 axes)."""
    cells = product(range(1 << bits), repeat=len(axes))
    positions = F.lit([curve_position(cell, bits) for cell in cells])
    return F.get(positions, reduce(lambda high, low: high * (1 << bits) + low, axes).cast("int"))


def _quantised_name(name: Column) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(name, F.lit("\0"))), F.lit(1 << BITS))


def _earlier(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Assign every document to one of ``shards`` shards of nearly equal bytes.

    ``docs`` has doc_id, source, lang and text.  Returns doc_id, size (UTF-8
    bytes plus 1), text_crc32, law (``bytes``), shard, slot (position within
    the shard, from 0 without gaps), grown_shard (null: another shard count
    moves rows between all shards), curve_index, source and lang.  A null text
    has no bytes, null metadata is a value of its own, and repeated rows each
    get a slot.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    # copies of a text take the cell of the copy with the smallest id
    first = F.min(F.struct(F.col("doc_id"), F.col("source"), F.col("lang")))
    top = 1 << BITS
    texts = (rows.groupBy("text_hash").agg(first.alias("first"), F.first("size").alias("one"), F.sum("size").alias("all"))
             .withColumn("curve_index", curve_index([
                 _quantised_name(F.col("first.source")), _quantised_name(F.col("first.lang")),
                 F.least(F.greatest(F.floor(F.log2("one")) - 6, F.lit(0)), F.lit(top - 1))])))
    total = texts.agg(F.sum("all").alias("total"))
    texts = texts.crossJoin(F.broadcast(total)).select(
        "text_hash", "curve_index", F.pmod(F.col("text_hash"), F.lit(HASH_BUCKETS)).cast("int").alias("part"),
        (F.col("all") > F.col("total") / shards * LARGE_GROUP).alias("large"))
    place = ["curve_index", "part", "large", "spread"]
    rows = rows.join(texts, "text_hash").withColumn(
        "spread", F.when(F.col("large"), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))).otherwise(F.lit(0)).cast("int"))
    return cut_runs(rows, place, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve_index", "source", "lang")


def cut_runs(rows: DataFrame, place: list[str], shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows ordered by the bucket columns ``place``.

    ``place[0]`` takes few values, so its totals fit one window; the other
    buckets are accumulated within it.
    """
    buckets = rows.groupBy(*place).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    cells = buckets.groupBy(place[0]).agg(F.sum("bytes").alias("cell_bytes"))
    in_order = Window.orderBy(place[0])
    cells = cells.select(place[0], F.coalesce(F.sum("cell_bytes").over(_earlier(in_order)), F.lit(0)).alias("cell_start"),
                         F.sum("cell_bytes").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy(place[0]).orderBy(*place[1:])
    middle = F.col("cell_start") + F.coalesce(F.sum("bytes").over(_earlier(inside)), F.lit(0)) + F.col("bytes") / 2
    buckets = (buckets.join(cells, place[0])
               .withColumn("shard", F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int")))
    slots = Window.partitionBy("shard", place[0]).orderBy(*place[1:])
    runs = buckets.groupBy("shard", place[0]).agg(F.sum("n").alias("run_rows"))
    runs = runs.withColumn("run_start", F.coalesce(F.sum("run_rows").over(
        _earlier(Window.partitionBy("shard").orderBy(place[0]))), F.lit(0)))
    buckets = (buckets.withColumn("start", F.coalesce(F.sum("n").over(_earlier(slots)), F.lit(0)))
               .join(runs.drop("run_rows"), ["shard", place[0]])
               .select(*place, "shard", (F.col("start") + F.col("run_start")).alias("start")))
    numbered = rows.withColumn("place_in_bucket", F.row_number().over(Window.partitionBy(*place).orderBy("doc_id")))
    return (numbered.join(buckets, place)
            .withColumn("slot", (F.col("start") + F.col("place_in_bucket") - 1).cast("long")))
