"""Approximate nearest neighbours with a forest of sorted hash prefixes.

Every tree gives each vector a long string of bits, one random hyperplane per
bit, and keeps the vectors sorted by that string.  A query goes down each tree
to the entries that share its longest prefix, then up all trees together, one
bit at a time, until it has met enough candidates; these are compared exactly.
How many are enough grows with the number of vectors, or true neighbours would
be lost in a large table.

The forest is spread over the cluster by prefix: trees are cut at the depth at
which a subtree holds few enough vectors for one task.  A small sample of the
vectors tells how far up a query has to go, and the query travels to every
subtree below that point.  Vectors that are equal are one entry with its
smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import materialize

TREES = 24
BITS = 48                # length of a hash string
SUBTREE = 20_000         # vectors a task searches; the number of vectors sets the depth of the cut
CANDIDATES = 1_000       # met per query and tree, at least, before ascent stops
SHARE = 0.5              # of the number of vectors that a query meets in all trees together, repeats included
SAMPLE = 10_000          # vectors that candidates are counted on; smaller tables are counted whole


def _planes(dimensions: int, trees: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dimensions, trees * BITS)).astype(np.float32)


def hash_strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """One ``BITS``-bit string per vector and tree, as integers whose order is that of the strings."""
    bits = (vectors.astype(np.float32) @ planes > 0).reshape(len(vectors), -1, BITS)
    return bits @ (np.int64(1) << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def usable(vectors: DataFrame, vector_col: str, dimensions: int) -> DataFrame:
    """Vectors of the common length whose components are all finite and not all zero."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(v.isNotNull() & (F.size(v) == dimensions) & finite & F.exists(v, lambda x: x != 0))


def common_depth(strings: np.ndarray, sample: np.ndarray, enough: float) -> np.ndarray:
    """The longest prefix, the same in all trees, that each query shares with ``enough`` entries of the sample.

    ``strings`` has a row per query and ``sample`` a sorted row per tree; 0 stands for all entries.
    """
    depth = np.zeros(len(strings), dtype=np.int64)
    climbing = np.arange(len(strings))
    for free in range(BITS):  # ascend: leave one more bit free each time
        first = strings[climbing] >> free << free
        met = sum(np.searchsorted(own, first[:, t] + (1 << free)) - np.searchsorted(own, first[:, t])
                  for t, own in enumerate(sample))
        depth[climbing[met >= enough]] = BITS - free
        climbing = climbing[met < enough]
        if not len(climbing):
            break
    return depth


def search_subtree(keys: np.ndarray, points: np.ndarray, ids: np.ndarray, query_keys: np.ndarray, queries: np.ndarray,
                   depths: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ids and distances of its ``k`` nearest among entries that share ``depths`` bits with it."""
    order = np.argsort(keys, kind="stable")
    keys, points, ids = keys[order], points[order], ids[order]
    for q in range(len(queries)):
        free = BITS - int(depths[q])
        first = query_keys[q] >> free << free
        low, high = np.searchsorted(keys, [first, first + (1 << free)])
        squares = ((points[low:high] - queries[q]) ** 2).sum(axis=1)
        near = np.arange(high - low)
        if len(near) > k:
            edge = np.partition(squares, k - 1)[k - 1]
            near = np.flatnonzero(squares <= edge)
            near = near[np.lexsort((ids[low:high][near], squares[near]))][:k]
        yield q, ids[low:high][near], np.sqrt(squares[near])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
            trees: int = TREES, candidates: int = CANDIDATES, seed: int = 11) -> DataFrame:
    """The ``k`` nearest found for each query vector: query_id, rank (from 1), vec_id and score.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id, and a query never finds its own id.  Vectors that are null,
    all zero, of another length than most, or hold null or non-finite
    components take no part, nor do null ids.  Rows that repeat an id count
    once per distinct vector.  Fewer rows come back where there are fewer
    candidates; an empty table gives none.
    """
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = (vectors.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("n")).count()
              .orderBy(F.desc("count"), "n").first())
    if length is None:
        return empty
    dimensions = length["n"]
    planes = _planes(dimensions, trees, seed)
    columns = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")]
    kind = vectors.schema[vector_col].dataType.simpleString()
    # a query needs k others, so k + 1 smallest ids of equal vectors are enough
    entries = (usable(vectors, vector_col, dimensions).select(*columns).where("id is not null").distinct()
               .withColumn("copy", F.row_number().over(Window.partitionBy("vector", F.pmod("id", F.lit(64))).orderBy("id")))
               .where(F.col("copy") <= k + 1)
               .withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
               .where(F.col("copy") <= k + 1).select("id", "vector"))
    entries = materialize(entries)
    asked = usable(queries, vector_col, dimensions).select(*columns).where("id is not null").distinct()

    count = entries.count()
    cut = max(0, int(np.ceil(np.log2(max(count, 1) / SUBTREE))))  # depth of the subtrees
    every = max(1, -(-count // SAMPLE))
    sampled = entries.where(F.pmod(F.xxhash64("id", "vector"), F.lit(every)) == 0).select("vector").toPandas()["vector"]
    if not len(sampled):
        return empty
    sample = np.sort(hash_strings(np.stack(sampled.to_list()), planes).T, axis=1)
    enough = min(max(trees * candidates / count, SHARE), trees) * len(sampled)

    def place(batches: Iterator[pd.DataFrame], asks: bool) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 1_000):
                part = rows.iloc[at:at + 1_000]
                strings = hash_strings(np.stack(part["vector"].to_list()), planes)
                depth = common_depth(strings, sample, enough) if asks else np.full(len(part), BITS)
                yield pd.DataFrame({"id": part["id"].repeat(trees), "vector": part["vector"].repeat(trees), "asks": asks,
                                    "tree": np.tile(np.arange(trees), len(part)), "string": strings.ravel(),
                                    "depth": depth.repeat(trees)})

    schema = f"id long, vector {kind}, asks boolean, tree int, string long, depth int"
    own = F.shiftright("string", BITS - cut)
    above = F.greatest(F.lit(cut) - F.col("depth"), F.lit(0))  # levels that a query climbs past its subtree
    first = F.expr(f"shiftleft(shiftright(string, {BITS - cut} + above), above)")
    placed = entries.mapInPandas(lambda rows: place(rows, False), schema).withColumn("subtree", own).union(
        asked.mapInPandas(lambda rows: place(rows, True), schema).withColumn("above", above)
        .withColumn("subtree", F.explode(F.sequence(first, first + F.expr("shiftleft(1L, above)") - 1))).drop("above"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        ask = rows["asks"].to_numpy()
        found = {"query_id": [], "vec_id": [], "score": []}
        if ask.any() and not ask.all():
            points, own = np.stack(rows["vector"].to_list()).astype(float), rows["id"].to_numpy()
            keys, query_ids = rows["string"].to_numpy(), own[ask]
            for q, ids, scores in search_subtree(keys[~ask], points[~ask], own[~ask], keys[ask], points[ask],
                                                 rows["depth"].to_numpy()[ask], k + 1):
                found["query_id"].append(np.full(len(ids), query_ids[q]))
                found["vec_id"].append(ids)
                found["score"].append(scores)
        return pd.DataFrame({c: np.concatenate(v) if v else np.empty(0) for c, v in found.items()}).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})

    hits = (placed.groupBy("tree", "subtree")
            .applyInPandas(search, "query_id long, vec_id long, score double")
            .where("query_id <> vec_id").groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
