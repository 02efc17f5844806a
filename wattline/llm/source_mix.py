"""Mixing the sources of a corpus to target weights by Pareto order sampling.

Every source gets a target number of words: the corpus total shared by source
weight, never above ``max_copies`` times the source's own size, with the
excess shared again among the others.  Target over size is the number of
copies each document should have.  Its whole part is certain; for the rest,
documents are ranked by random odds divided by their inclusion odds and taken
in that order until the target is met, which gives a sample of fixed size with
unequal probabilities.

The ranking runs inside many value ranges of the rank at once, and a small
table of words per range says how many words the ranges before it hold, so a
source with a third of all rows is never ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 4096  # value ranges of the rank per source


def word_count(text: Column) -> Column:
    """Runs of bytes other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """Add ``target`` words to a table of one row per source (source, source_size).

    Sources take the weights in turn, by code point order with null last.
    Capping is solved in closed form: with sources ordered by cap per weight,
    the sources before some point stop at their cap and all others share the
    remaining words in proportion to weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
    rows = rows.withColumn("cap", F.col("source_size") * float(max_copies)).withColumn("fill", F.col("cap") / F.col("weight"))
    by_fill = Window.orderBy("fill", F.col("source").isNull(), "source")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # the level rises while sources before the point are rightly capped, and falls beyond
    rows = rows.withColumn("level", F.max("level").over(everything))
    return rows.withColumn("target", F.least("cap", F.col("level") * F.col("weight"))).select("source", "source_size", "target")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_copies: int = 3, seed: int = 42,
                preference: Column | None = None) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    ``docs`` has doc_id, source and text.  ``preference`` multiplies a
    document's inclusion odds (default 1).  Returns doc_id, size (words),
    source_size, target, copies and taken (words, repeats counted).  The choice
    depends only on ids, sizes and ``seed``, so reruns agree.  Null texts have
    size 0; null sources are one source, placed last; rows that repeat an id
    tie in rank and are each decided; an empty table gives no rows.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       (F.lit(1.0) if preference is None else preference).cast("double").alias("preference"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_copies).select(F.col("source").alias("__source"), "source_size", "target")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    uniform = (F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(seed)), F.lit(2**52))
               + F.lit(0.5)) / F.lit(float(2**52))
    rows = (rows.join(targets, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
            .withColumn("certain", F.floor(copies + F.lit(1e-12)))
            .withColumn("part", F.greatest(copies - F.col("certain"), F.lit(0.0)))
            .withColumn("odds", F.col("part") / (1 - F.col("part")) * F.greatest("preference", F.lit(1e-6)))
            .withColumn("random_odds", uniform / (1 - uniform))
            # the same order for every source whatever its part, spread evenly over 0 to 1
            .withColumn("even", F.col("random_odds") / F.greatest("preference", F.lit(1e-6)))
            .withColumn("range", F.floor(F.col("even") / (1 + F.col("even")) * RANGES).cast("int"))
            .withColumn("rank", F.when(F.col("part") > 0, F.col("random_odds") / F.col("odds"))))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(F.col("source").alias("__source"), F.col("range").alias("__range"),
                           F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words_before"))
    inside = (Window.partitionBy("source", "range").orderBy("rank", "doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = F.col("words_before") + F.sum("size").over(inside) - F.col("size") / 2
    extra = F.col("target") - F.col("certain") * F.col("source_size")
    return (rows.join(ranges, F.col("source").eqNullSafe(F.col("__source")) & (F.col("range") == F.col("__range")))
            .withColumn("copies", (F.col("certain") + F.when((F.col("part") > 0) & (reached <= extra), 1).otherwise(0)).cast("int"))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, columns as they are."""
    plan = (mix_sources(docs, **options).where("copies > 0").groupBy(F.col("doc_id").alias("__id"))
            .agg(F.max("copies").alias("__copies")))
    return (docs.join(plan, F.col("doc_id").eqNullSafe(F.col("__id")))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).drop("__id", "__copies", "__copy"))
