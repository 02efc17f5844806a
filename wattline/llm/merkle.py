"""A Merkle manifest of a dataset: one digest that vouches for every row.

Rows are the leaves of one tree per group (a source, say), and the groups'
roots are the leaves of a last tree above them.  Every level of a tree is one
equijoin of the level with itself: a node computes the indices that its
siblings have in its run of ``width`` nodes and offers them its digest.  The
node in a run's first slot, which then knows the whole run, emits the parent.

Going down again, each node puts its own siblings in front of its parent's
path.  A leaf's path is what somebody needs who holds only that row and the
root to check that the row is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import materialize

WIDTH = 16  # nodes that become one parent


def digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(columns: list[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text, or ``-`` for null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(F.concat(*[part(c) for c in columns]))


def number_rows(rows: DataFrame, group: str, order: list[str], index: str) -> DataFrame:
    """Add ``index``, counting from 0 in ``order`` within each ``group``, and ``nodes``, the group's size.

    Rows are dealt out by ranges of (group, order), so a large group is spread
    over many tasks, and each range starts counting where the one before it ended.
    """
    ranges = materialize(rows.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id()))
    of_group = Window.partitionBy(group)
    sizes = ranges.groupBy(group, "range").agg(F.count(F.lit(1)).alias("rows")).select(
        group, "range", F.sum("rows").over(of_group).alias("nodes"),
        (F.sum("rows").over(of_group.orderBy("range")) - F.col("rows")).alias("start"))
    place = F.row_number().over(Window.partitionBy(group, "range").orderBy(*order)) - 1
    return (ranges.withColumn("place", place).join(sizes, [group, "range"])
            .withColumn(index, F.col("start") + F.col("place")).drop("range", "start", "place"))


def _with_siblings(nodes: DataFrame, width: int) -> DataFrame:
    """Add ``before`` and ``after``: the digests, joined, of the nodes on either side in each node's run."""
    first = F.col("at") - F.col("at") % width
    others = F.filter(F.sequence(first, F.least(first + width, F.col("nodes")) - 1), lambda i: i != F.col("at"))
    offers = nodes.where("nodes > 1").select(
        F.col("tree").alias("to_tree"), F.explode(others).alias("to"), F.col("at").alias("from"), F.unhex("digest").alias("sibling"))
    met = nodes.join(offers, (nodes["tree"] == offers["to_tree"]) & (nodes["at"] == offers["to"]), "left")
    siblings = F.array_sort(F.collect_list(F.when(F.col("from").isNotNull(), F.struct("from", "sibling"))))

    def joined(keep) -> Column:
        return F.array_join(F.transform(F.filter("siblings", keep), lambda s: F.lower(F.hex(s["sibling"]))), "")

    return (met.groupBy("tree", "at").agg(F.first("nodes").alias("nodes"), F.first("digest").alias("digest"), F.first("row").alias("row"),
                                          siblings.alias("siblings"))
            .withColumn("before", joined(lambda s: s["from"] < F.col("at"))).withColumn("after", joined(lambda s: s["from"] > F.col("at")))
            .drop("siblings"))


def _climb(nodes: DataFrame, width: int) -> tuple[list[DataFrame], DataFrame]:
    """Every level of the trees, leaves first, and their roots.  A tree of one node rises unchanged."""
    levels = []
    size = nodes.agg(F.max("nodes")).first()[0] or 0
    while size > 1:
        level = materialize(_with_siblings(nodes, width))
        levels.append(level)
        parent = F.when(F.col("nodes") > 1, digest(F.concat("digest", "after"))).otherwise(F.col("digest"))
        nodes = level.where(F.col("at") % width == 0).select(
            "tree", F.floor(F.col("at") / width).alias("at"), F.ceil(F.col("nodes") / width).alias("nodes"), parent.alias("digest"),
            F.lit(None).cast(level.schema["row"].dataType).alias("row"))
        size = -(-size // width)
    return levels, nodes


def _descend(levels: list[DataFrame], upper: DataFrame, width: int) -> DataFrame:
    """Leaves with ``path``, their siblings from the lowest level up; ``upper`` holds the roots' own paths."""
    step = F.when(F.col("nodes") > 1, F.struct("before", "after"))
    for level in reversed(levels):
        above = upper.select(F.col("tree").alias("up_tree"), F.col("at").alias("up_at"), F.col("path").alias("up_path"), "subroot")
        upper = (level.join(above, (F.col("tree") == F.col("up_tree")) & (F.floor(F.col("at") / width) == F.col("up_at")))
                 .select("tree", "at", "digest", "row", "subroot", F.array_compact(F.concat(F.array(step), "up_path")).alias("path")))
    return upper


def add_proofs(rows: DataFrame, leaf: str, group: str, order: str, width: int = WIDTH) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every row, whose digest is in column ``leaf``.

    Leaves stand in the order of ``order`` within their ``group`` (text; null
    is a group of its own and comes first).  ``path`` lists, from the leaf's
    run up to the root, the digests ``before`` and ``after`` the node on the
    way.  Rows with equal ``order`` stand in the order of their digests;
    repeated rows each are a leaf.  An empty table gives no rows.  Columns
    named like the three added ones are replaced.
    """
    kept = rows.drop("subroot", "root", "path")
    # a letter in front of every name lets null, as empty text, come first
    named = kept.select(F.coalesce(F.concat(F.lit("g"), F.col(group)), F.lit("")).alias("tree"), F.col(order).alias("key"),
                        F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    levels, subroots = _climb(number_rows(named, "tree", ["key", "digest"], "at").drop("key"), width)
    subroots = materialize(subroots)
    names = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("row"), "digest")
    top_levels, top = _climb(number_rows(names, "tree", ["row"], "at"), width)
    top = materialize(top)
    root = top.first()
    none = F.array().cast("array<struct<before:string,after:string>>")
    tops = _descend(top_levels, top.select("*", none.alias("path"), F.lit("").alias("subroot")), width)
    tops = tops.select(F.col("row").alias("name"), F.col("digest").alias("subroot"), "path")
    found = _descend(levels, subroots.join(tops, subroots["tree"] == tops["name"]), width)
    return found.select("row.*", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), "path")


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a leaf's way to the root, lowest level first."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))
