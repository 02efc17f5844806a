"""Joining documents whose word shingles overlap, through a token-group matrix.

Similar documents are put into groups.  The matrix says which groups contain a
token.  Of the rarest tokens of two similar documents a certain number must be
the same, so a document meets only groups whose union holds that many of its
own, and opens a group only if the union of all its tokens covers enough.
Documents are compared exactly inside opened groups.

Steps, all spread by hash: count tokens in a table of fixed size, which puts
rare tokens first; send each distinct token set's first tokens to the task
that owns them; build the matrix from tokens that several sets share; count what
each set and group have in common there; send the full sets of those documents
to the groups they may match.  Documents with the
same set are one entry throughout, so copies never meet each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.components import smallest_reachable
from wattline.llm.shingles import mix, shingle_sets
from wattline.session import materialize

WIDTH = 5             # words per shingle
PERCENT = 75          # least intersection, in percent of the union
COUNTER_BITS = 22     # the token count table has 2**22 counters
COUNTER_BLOCKS = 64   # the table is added up in so many parts
TOKEN_BYTES = 6       # of each hash that travel to a group, enough to tell its tokens apart
GROUP_SETS = 5_000    # sets in one group, and visitors that a task compares with them; more make further groups and tasks


def _needed(n: np.ndarray | int, percent: int):
    """Tokens that a set of ``n`` must share with any partner."""
    return -(-n * percent // 100)


def _least_common(n: int, percent: int) -> int:
    """How many of their first tokens two linked sets share, if the smaller has ``n`` tokens."""
    return min(n // 16 + 1, _needed(n, percent))


def token_levels(docs: DataFrame, width: int) -> np.ndarray:
    """How common the tokens of each counter are over the whole corpus, on a logarithmic scale of one byte."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        waiting, held = [], 0

        def add_waiting() -> None:
            nonlocal held
            if waiting:
                counters = (np.concatenate(waiting) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)
                totals[:] += np.bincount(counters, minlength=len(totals))
                waiting.clear()
                held = 0

        for batch in batches:
            for found in shingle_sets(batch["text"], width):
                waiting.append(found)
                held += len(found)
                if held > 1 << 21:
                    add_waiting()
        add_waiting()
        blocks = totals.reshape(COUNTER_BLOCKS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_BLOCKS), pa.int32()), pa.array([b.tobytes() for b in blocks])],
                                         names=["block", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, dtype=np.int64) for c in rows["counts"])
        return pd.DataFrame({"block": [rows["block"].iloc[0]], "counts": [total.tobytes()]})

    def level(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.frombuffer(add(rows)["counts"].iloc[0], dtype=np.int64)
        levels = np.minimum(np.log2(total + 1.0) * 8, 255).astype(np.uint8)
        return pd.DataFrame({"block": [rows["block"].iloc[0]], "counts": [levels.tobytes()]})

    schema = "block int, counts binary"
    rows = (docs.mapInArrow(count, schema).withColumn("wave", F.floor(F.spark_partition_id() / 1_000))
            .groupBy("block", "wave").applyInPandas(add, schema).groupBy("block").applyInPandas(level, schema)
            .collect())  # COUNTER_BLOCKS rows, 4 MB in all
    levels = np.zeros((COUNTER_BLOCKS, (1 << COUNTER_BITS) // COUNTER_BLOCKS), dtype=np.uint8)
    for r in rows:
        levels[r["block"]] = np.frombuffer(r["counts"], dtype=np.uint8)
    return levels.ravel()


def _set_key(tokens: np.ndarray) -> int:
    """A 64-bit name for a token set."""
    return int(mix(np.array([np.sum(mix(tokens)) + np.uint64(len(tokens))], dtype=np.uint64))[0].astype(np.int64))


def name_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles and set_key (null without words) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for tokens in shingle_sets(batch["text"], width):
                sizes.append(len(tokens))
                keys.append(_set_key(tokens) if len(tokens) else None)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
                                             names=["doc_id", "n_shingles", "set_key"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_key long")


def shared_tokens(docs: DataFrame, width: int, percent: int, parts: int) -> DataFrame:
    """token, set_key and number of sets wherever a token is among the first of several different sets; stored."""
    levels = docs.sparkSession.sparkContext.broadcast(token_levels(docs, width))  # fixed size: one byte per counter

    def first_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = levels.value.astype(np.uint64)
        for batch in batches:
            tokens, keys, seen = [], [], set()
            for found in shingle_sets(batch["text"], width):
                key = _set_key(found) if len(found) else None
                if key is None or key in seen:
                    continue
                seen.add(key)
                n = len(found) - _needed(len(found), percent) + _least_common(len(found), percent)
                order = level[found >> np.uint64(64 - COUNTER_BITS)] << np.uint64(56) | found >> np.uint64(8)
                tokens.append(found[np.argpartition(order, n - 1)[:n]] if n < len(found) else found)
                keys.append(np.full(len(tokens[-1]), key, dtype=np.int64))
            if not tokens:
                continue
            token, key = np.concatenate(tokens), np.concatenate(keys)
            part = (mix(token) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            token, key = token[order], key[order]
            filled = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled, pa.int32()), pa.array([token[edges[p]:edges[p + 1]].tobytes() for p in filled], pa.binary()),
                 pa.array([key[edges[p]:edges[p + 1]].tobytes() for p in filled], pa.binary())], names=["part", "tokens", "keys"])

    def keep_shared(rows: pd.DataFrame) -> pd.DataFrame:
        token = np.frombuffer(b"".join(rows["tokens"]), dtype=np.int64)
        key = np.frombuffer(b"".join(rows["keys"]), dtype=np.int64)
        order = np.lexsort((key, token))
        token, key = token[order], key[order]
        new = np.ones(len(token), dtype=bool)
        new[1:] = (token[1:] != token[:-1]) | (key[1:] != key[:-1])
        token, key = token[new], key[new]
        same = token[1:] == token[:-1]
        shared = np.zeros(len(token), dtype=bool)
        shared[1:] |= same
        shared[:-1] |= same
        _, run, sets = np.unique(token, return_inverse=True, return_counts=True)
        return pd.DataFrame({"token": token[shared], "set_key": key[shared], "sets": sets[run][shared]})

    found = materialize(docs.mapInArrow(first_tokens, "part int, tokens binary, keys binary").groupBy("part")
                        .applyInPandas(keep_shared, "token long, set_key long, sets long"))
    levels.destroy()
    return found


def find_visits(entries: DataFrame, home: DataFrame, percent: int) -> DataFrame:
    """set_key, group and at_home of the sets that each group has to compare.

    ``entries`` has token and set_key, ``home`` set_key, n (tokens), size_class
    and home.  Of two sets that link, one visits the home of the other unless
    they share it.  Either way they have so many of their first tokens in
    common.  A set at home goes along if a visitor comes or others at home have
    enough in common with it.
    """
    placed = entries.join(home, "set_key")
    matrix = placed.groupBy("token", F.col("home").alias("group"), F.col("size_class").alias("group_class")).agg(F.count(F.lit(1)).alias("holders"))
    met = placed.join(matrix, "token").where((F.abs(F.col("size_class") - F.col("group_class")) <= 1) & (F.col("group") >= F.col("home")))
    own = (F.col("group") == F.col("home")) & (F.col("size_class") == F.col("group_class"))
    smaller = F.least("n", F.floor(F.pow(F.lit(100 / percent), "group_class") * (1 - 1e-9)))  # no set of that class has fewer tokens
    near = (met.groupBy("set_key", "group", "group_class").agg(F.count_if(F.col("holders") > own.cast("int")).alias("common"), F.first("n").alias("n"),
                                                               F.first("home").alias("home"))
            .where(F.col("common") >= F.least(F.floor(smaller / 16) + 1, F.ceil(smaller * percent / 100))))
    near = materialize(near.select("set_key", "group", (F.col("group") == F.col("home")).alias("at_home")).distinct())
    visited = near.where("NOT at_home").select("group").distinct()
    hosts = home.select("set_key", F.col("home").alias("group"), F.lit(True).alias("at_home")).join(visited, "group", "left_semi")
    return near.unionByName(hosts).distinct()


def link_sets(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Edges that connect all sets reachable from each other by links, found without comparing linked sets again.

    Starting from one set, every set not yet reached is compared with it at
    once; those that link are reached and take their turn.
    """
    sizes = np.array([len(s) for s in sets])
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    own = [flat[bounds[k]:bounds[k + 1]] for k in range(len(sets))]
    marked = np.zeros(len(names), dtype=np.int64)
    left, edges = np.arange(len(sets)), []
    rest = starts = None
    while len(left):
        queue, left, rest = [left[0]], left[1:], None
        while queue and len(left):
            k = queue.pop()
            if rest is None:
                rest = np.concatenate([own[j] for j in left])
                starts = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
            marked[own[k]] = 1
            shared = np.add.reduceat(marked[rest], starts)
            marked[own[k]] = 0
            hit = 100 * shared >= percent * (sizes[left] + sizes[k] - shared)
            if hit.any():
                edges += [(int(nodes[k]), int(nodes[j])) for j in left[hit]]
                queue += left[hit].tolist()
                left, rest = left[~hit], None
    return edges


def deal_visits(visits: DataFrame) -> DataFrame:
    """Give the visits to each group a ``block``, so that a task gets one block of visitors and the sets at home.

    ``visits`` has set_key, group and at_home.  Sets at home go to every block
    of their group; groups that only one set visits are left out.
    """
    busy = (visits.groupBy("group").agg(F.count(F.lit(1)).alias("sets"), F.count_if(~F.col("at_home")).alias("visitors"))
            .where("sets > 1").select("group", F.greatest(F.ceil(F.col("visitors") / GROUP_SETS), F.lit(1)).alias("blocks")))
    # another hash than the one that deals sets to their home groups
    own = F.pmod(F.xxhash64("set_key", F.lit("visitor")), F.col("blocks"))
    blocks = F.when(F.col("at_home"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(own))
    return visits.join(busy, "group").select("set_key", "group", "at_home", F.explode(blocks).alias("block"))


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT, parts: int | None = None) -> DataFrame:
    """Group documents connected by links between texts of similar word shingles.

    Two documents link when their shingle sets' intersection is at least
    ``percent`` percent of the union.  Returns doc_id, n_shingles and
    component_id, the smallest doc_id reachable by links.  Texts that are null
    or without words have no shingles and link with nothing; documents with a
    null id keep a null component unless an equal or similar one has an id;
    repeated rows each give a row; an empty table gives none.
    """
    spark: SparkSession = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    named = materialize(name_sets(texts, width))
    entries = shared_tokens(texts, width, percent, parts)
    nodes = (named.where("set_key is not null").groupBy("set_key")
             .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n")))
    # similar sets mostly agree in the token that most others share; linked sets are at most one size class apart
    size_class = F.floor(F.log("n") / math.log(100 / percent))
    kinds = entries.groupBy("set_key").agg(F.max(F.struct("sets", "token")).getField("token").alias("kind"))
    sizes = kinds.groupBy("kind").agg(F.count(F.lit(1)).alias("sets"))
    home = kinds.join(sizes, "kind").join(nodes, "set_key").select("set_key", "n", size_class.alias("size_class"), F.xxhash64(
        "kind", F.pmod(F.xxhash64("set_key"), F.ceil(F.col("sets") / GROUP_SETS))).alias("home"))
    visits = deal_visits(find_visits(entries, materialize(home), percent))
    targets = visits.groupBy("set_key").agg(F.collect_list(F.struct("group", "block", "at_home")).alias("targets"))
    asked = nodes.where("node is not null").join(targets, "set_key").select("node", "targets")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            packed = [packer.compress(t) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], names=["doc_id", "packed"])

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor()
        for batch in batches:
            read = pa.array([reader.decompress(t) for t in batch["packed"].to_pylist()], pa.binary()).cast(pa.string())
            sets = [s.view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes() for s in shingle_sets(read, width)]
            yield pa.RecordBatch.from_arrays([batch["node"], batch["targets"], pa.array(sets, pa.binary())],
                                             names=["node", "targets", "tokens"])

    contents = (texts.mapInArrow(compress, "doc_id long, packed binary").join(asked, F.col("doc_id") == F.col("node"))
                .select("node", "targets", "packed")
                .mapInArrow(read_sets, "node long, targets array<struct<group:long,block:long,at_home:boolean>>, tokens binary"))

    def tokens_of(packed: bytes) -> np.ndarray:
        tokens = np.zeros((len(packed) // TOKEN_BYTES, 8), dtype=np.uint8)
        tokens[:, :TOKEN_BYTES] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, TOKEN_BYTES)
        return tokens.view(np.uint64).ravel()

    def open_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        sets = [tokens_of(t) for t in rows["tokens"]]
        at_home = rows["at_home"].to_numpy(dtype=bool)
        edges = []
        if len(sets) > 1 and at_home.any():
            union = np.unique(np.concatenate([s for s, h in zip(sets, at_home) if h]))
            inside = [h or np.isin(s, union).sum() >= _needed(len(s), percent) for s, h in zip(sets, at_home)]
            chosen = np.flatnonzero(inside)
            if len(chosen) > 1:
                edges = link_sets(rows["node"].to_numpy()[chosen], [sets[k] for k in chosen], percent)
        return pd.DataFrame(edges, columns=["a", "b"]).astype("int64")

    edges = (contents.select("node", "tokens", F.explode("targets").alias("target")).select("node", "tokens", "target.*")
             .groupBy("group", "block").applyInPandas(open_group, "a long, b long"))
    reached = smallest_reachable(edges)
    classes = nodes.join(reached, nodes["node"] == reached["node"], "left").select(
        "set_key", F.coalesce("component", nodes["node"]).alias("component_id"))
    return (named.join(classes, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without all but the smallest id of each group of near duplicates."""
    kept = (near_duplicates(docs, **options).where("doc_id <=> component_id").select(F.col("doc_id").alias("__id")).distinct())
    return docs.join(kept, docs["doc_id"].eqNullSafe(F.col("__id"))).drop("__id")
