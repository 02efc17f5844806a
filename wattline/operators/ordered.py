"""Ordered passes that stay parallel when one key holds much of the data.

A plain ``Window.partitionBy(device)`` sends every row of a device to one
task.  In this fleet one cloned VM image reports under a single device id and
one shared login covers many machines, so a key can hold a large share of all
rows.  The helpers here split each key's sequence into time chunks: the
ordered work runs per ``(key, chunk)``, and only one small row per chunk (its
last row, or its total) crosses chunk borders through a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import materialize

CHUNK_COL = "_chunk"
DEFAULT_CHUNK_SECONDS = 3600
CHUNK_ROWS = 20_000  # rows of one key that a task folds in sequence


def time_chunk(ts: str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    """Index of the ``chunk_seconds`` slice holding ``ts`` (monotone in ``ts``)."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(chunk_seconds * 1_000_000))


def _key_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating nulls as equal; the right key columns are dropped."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def with_previous(df: DataFrame, keys: Sequence[str], ts: str, tie: str, cols: Sequence[str],
                  prefix: str = "prev_", chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
                  drop_copies: bool = False) -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` on the previous row of the same key.

    Rows are ordered by ``(ts, tie)`` within ``keys``; rows with a null ``ts``
    form their own chunk.  With ``drop_copies`` rows equal in ``(keys, ts,
    tie)`` (logged twice) are kept once.  The per-chunk tail table is taken
    from the windowed rows themselves, so both uses share one shuffle.
    """
    keys = list(keys)
    chunked = df.withColumn(CHUNK_COL, time_chunk(ts, chunk_seconds))
    w = Window.partitionBy(*keys, CHUNK_COL).orderBy(F.col(ts), F.col(tie))
    body = chunked
    if drop_copies:
        body = (body.withColumn("_prev_tie", F.lag(tie).over(w))
                .withColumn("_prev_ts", F.lag(ts).over(w))
                .where(~(F.col("_prev_tie").eqNullSafe(F.col(tie)) & F.col("_prev_ts").eqNullSafe(F.col(ts))))
                .drop("_prev_tie", "_prev_ts"))
    body = (body.withColumn("_pos", F.row_number().over(w))
            .withColumn("_last", F.lead(F.lit(1)).over(w).isNull()))
    for c in cols:
        body = body.withColumn(prefix + c, F.lag(c).over(w))
    tails = body.where("_last").select(*keys, CHUNK_COL, F.struct(*cols).alias("_tail"))
    wc = Window.partitionBy(*keys).orderBy(CHUNK_COL)
    tails = tails.select(*keys, CHUNK_COL, F.lag("_tail").over(wc).alias("_prev_tail"))
    joined = _key_join(body, tails, [*keys, CHUNK_COL])
    for c in cols:
        joined = joined.withColumn(
            prefix + c, F.when(F.col("_pos") == 1, F.col(f"_prev_tail.{c}")).otherwise(F.col(prefix + c)))
    return joined.drop("_pos", "_last", "_prev_tail", CHUNK_COL)


def running_total(df: DataFrame, keys: Sequence[str], ts: str, tie: str, value: Column, out: str,
                  chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows of the key and this row.

    Null values add 0.  Per ``(key, chunk)`` a window sums within the chunk;
    the chunk's own total (its last running sum) feeds a small per-chunk
    table that gives each chunk the sum of all earlier chunks of its key.
    """
    keys = list(keys)
    v = F.coalesce(value.cast("double"), F.lit(0.0))
    chunked = df.withColumn(CHUNK_COL, time_chunk(ts, chunk_seconds)).withColumn("_v", v)
    w = Window.partitionBy(*keys, CHUNK_COL).orderBy(F.col(ts), F.col(tie))
    body = (chunked.withColumn("_local", F.sum("_v").over(w.rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)))
            .withColumn("_last", F.lead(F.lit(1)).over(w).isNull()))
    totals = body.where("_last").select(*keys, CHUNK_COL, F.col("_local").alias("_tot"))
    wc = Window.partitionBy(*keys).orderBy(CHUNK_COL).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, CHUNK_COL, F.coalesce(F.sum("_tot").over(wc), F.lit(0.0)).alias("_offset"))
    joined = _key_join(body, totals, [*keys, CHUNK_COL])
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop("_v", "_local", "_offset", "_last",
                                                                           CHUNK_COL)


def greatest_before(df: DataFrame, keys: Sequence[str], ts: str, tie: str, value: Column, out: str,
                    chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add ``out``: the greatest ``value`` on earlier rows of the key, in ``(ts, tie)`` order; null on the first."""
    keys = list(keys)
    chunked = df.withColumn(CHUNK_COL, time_chunk(ts, chunk_seconds)).withColumn("_v", value)
    earlier = Window.partitionBy(*keys, CHUNK_COL).orderBy(F.col(ts), F.col(tie)).rowsBetween(Window.unboundedPreceding, -1)
    body = chunked.withColumn("_local", F.max("_v").over(earlier))
    earlier_chunks = Window.partitionBy(*keys).orderBy(CHUNK_COL).rowsBetween(Window.unboundedPreceding, -1)
    tops = chunked.groupBy(*keys, CHUNK_COL).agg(F.max("_v").alias("_top"))
    tops = tops.select(*keys, CHUNK_COL, F.max("_top").over(earlier_chunks).alias("_before"))
    return (_key_join(body, tops, [*keys, CHUNK_COL]).withColumn(out, F.greatest("_before", "_local"))
            .drop("_v", "_local", "_before", CHUNK_COL))


def sorted_fold(df: DataFrame, keys: Sequence[str], order: Sequence[str], fold, schema: str) -> DataFrame:
    """Run a sequential fold over each key's rows in ``order``.

    Rows are hash-partitioned by ``keys`` and sorted within partitions (an
    external sort that spills), then ``fold(iterator of pandas batches)``
    streams through them carrying its state across Arrow batches and resetting
    it when the key changes.  No key is ever held in memory whole.
    """
    return (df.repartition(*[F.col(k) for k in keys])
            .sortWithinPartitions(*keys, *order)
            .mapInPandas(fold, schema))


def ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def row_chunks(df: DataFrame, keys: Sequence[str], piece: Column, chunk_rows: int) -> DataFrame:
    """Add ``_chunk``: a key's consecutive pieces, put together until they hold about ``chunk_rows`` rows.

    ``piece`` is a number that never falls in the key's order.
    """
    keys = list(keys)
    df = df.withColumn("_piece", piece)
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (df.groupBy(*keys, "_piece").agg(F.count(F.lit(1)).alias("_n"))
              .select(*keys, "_piece", F.floor(F.coalesce(F.sum("_n").over(earlier), F.lit(0)) / chunk_rows).alias(CHUNK_COL)))
    return _key_join(df, chunks, [*keys, "_piece"]).drop("_piece")


def fold_in_chunks(df: DataFrame, keys: Sequence[str], order: Sequence[str], piece: Column, begin: Callable, added: str,
                   expected_end: Callable[[str, str], str] = lambda start, end: end, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Fold each key's rows in ``order``, chunks of a key in parallel, with the result of one sequential pass.

    ``begin(start)`` returns a state that continues from the text ``start``
    (empty at a key's first row).  Its ``add(rows)`` returns the columns
    ``added`` for the next rows, and ``end()`` the text to continue from.

    At first every chunk starts empty.  Then each chunk is handed the end of the
    one before it, and those that started from anything else are folded again,
    until none did.  ``expected_end(start, end)`` says where a chunk that ended
    at ``end`` will probably end from another start; a wrong guess costs a
    round, not the result.  Only one small row per chunk is compared per key.
    """
    keys = list(keys)
    names = [*keys, CHUNK_COL]
    chunked = row_chunks(df, keys, piece, chunk_rows)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for rows in batches:
            if rows.empty:
                continue
            found = list(zip(*[rows[k].tolist() for k in names]))
            borders = [0, *[i for i in range(1, len(found)) if found[i] != found[i - 1]], len(found)]
            for first, last in zip(borders, borders[1:]):
                part = rows.iloc[first:last]
                if found[first] != current:
                    current, state, seen = found[first], begin(part["_start"].iloc[0]), 0
                seen += len(part)
                new = state.add(part)
                yield part.assign(**new, _seen=seen, _end=[None] * (len(part) - 1) + [state.end()])

    def run(frame: DataFrame) -> DataFrame:
        return materialize(sorted_fold(frame, names, order, fold, f"{ddl(frame)}, {added}, _seen long, _end string"))

    def chunk_ends(folded: DataFrame, turn: int) -> DataFrame:
        return (folded.where("_end is not null").groupBy(*names)
                .agg(F.first("_start").alias("_start"), F.max_by("_end", "_seen").alias("_end")).withColumn("_turn", F.lit(turn)))

    def misled(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(CHUNK_COL)
        before, starts = "", []
        for start, end in zip(rows["_start"], rows["_end"]):
            starts.append(before)
            before = end if start == before else expected_end(before, end)
        rows = rows.assign(_next=starts)
        return rows.loc[rows["_next"] != rows["_start"], [*names, "_next"]]

    turns = [run(chunked.withColumn("_start", F.lit("")))]
    several = F.max(CHUNK_COL).over(Window.partitionBy(*keys)) > 0
    ends = materialize(chunk_ends(turns[0], 0).withColumn("_several", several).where("_several").drop("_several"))
    while True:
        again = materialize(ends.groupBy(*keys).applyInPandas(misled, f"{ddl(ends.select(*names))}, _next string"))
        if again.isEmpty():
            break
        turns.append(run(_key_join(turns[0].select(*chunked.columns), again, names, "inner").withColumnRenamed("_next", "_start")))
        ends = materialize(_key_join(ends, again, names, "left_anti").unionByName(chunk_ends(turns[-1], len(turns) - 1)))
    result = turns[0]
    if len(turns) > 1:
        late = ends.where("_turn > 0").select(*names, "_turn")
        result = _key_join(result, late.select(*names), names, "left_anti")
        redone = reduce(DataFrame.unionByName, [t.withColumn("_turn", F.lit(k)) for k, t in enumerate(turns) if k])
        result = result.unionByName(_key_join(redone, late, [*names, "_turn"], "left_semi").drop("_turn"))
    return result.drop(CHUNK_COL, "_start", "_seen", "_end")
