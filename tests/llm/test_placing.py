"""Source mixes, shards, neighbours and tool calls."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattline.llm import hilbert_shards, neighbours, source_mix, tool_chats
from wattline.llm.components import smallest_reachable


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: one large source, a null one, empty and null texts."""
    rows = [(k, "word " * (k % 50), "big" if k % 3 else None if k % 7 == 0 else f"s{k % 4}", "en" if k % 2 else None, 9) for k in range(2_000)]
    rows += [(5_000, None, "big", "en", 9), (5_001, "", "s1", None, 9)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size int")


def test_targets_share_and_cap(spark, docs):
    rows = source_mix.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    size = {}
    for r in rows:
        size[r.source] = size.get(r.source, 0) + r["size"]
    order = sorted(size, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    capped, total = set(), sum(size.values())
    while True:
        left = total - sum(3 * size[s] for s in capped)
        level = left / sum(weight[s] for s in order if s not in capped)
        over = {s for s in order if s not in capped and level * weight[s] > 3 * size[s]}
        if not over:
            break
        capped |= over
    for s in order:
        own = [r for r in rows if r.source == s]
        target = 3 * size[s] if s in capped else level * weight[s]
        assert own[0].target == pytest.approx(target) and own[0].source_size == size[s]
        assert abs(sum(r.taken for r in own) - target) <= 50
        assert all(r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in own)
    assert sorted(rows) == sorted(source_mix.mix_sources(docs.repartition(3)).join(docs.select("doc_id", "source"), "doc_id").collect())


def test_preferred_documents_are_taken_more_often(docs):
    odd = F.when(F.col("doc_id") % 2 == 1, 5.0).otherwise(1.0)
    rows = source_mix.mix_sources(docs, preference=odd).where("size > 0 and doc_id % 3 > 0").collect()  # one source
    share = [sum(r.copies for r in rows if r.doc_id % 2 == k) / sum(r.doc_id % 2 == k for r in rows) for k in (0, 1)]
    assert share[1] > share[0]


def test_shards_have_equal_bytes_and_gapless_slots(docs):
    rows = hilbert_shards.shard_documents(docs).collect()
    assert len(rows) == 2_002
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r)
    assert sorted(by_shard) == list(range(8))
    for own in by_shard.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    sizes = [sum(r["size"] for r in own) for own in by_shard.values()]
    assert max(sizes) - min(sizes) < 0.1 * sum(sizes) / 8


def test_curve_steps_to_neighbouring_cells():
    cells = sorted(np.ndindex(8, 8, 8), key=hilbert_shards.curve_position)
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(cells, cells[1:]))


def test_neighbours_have_high_recall(spark):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((3_000, 16)) + rng.integers(0, 3, 3_000)[:, None]
    points[100:160] = points[7]
    rows = [(k, [float(x) for x in p]) for k, p in enumerate(points)]
    odd = [(9_001, None), (9_002, [0.0] * 16), (9_003, [float("nan")] * 16), (9_004, [1.0, None] * 8), (None, [1.0] * 16), (9_005, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 3_000, 100):
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(3_000), distance))[:10]
        assert len(found[q]) == 10 and [s for _, s in found[q]] == sorted(s for _, s in found[q])
        assert all(s == pytest.approx(distance[i]) for i, s in found[q])
        hits += len(set(best) & {i for i, _ in found[q]})
    assert hits >= 270 and [i for i, _ in found[100]] == [7, *range(101, 110)]


@pytest.mark.parametrize("subtree", [neighbours.SUBTREE, 500])
def test_neighbours_are_found_in_a_large_table(spark, monkeypatch, subtree):
    """Directions without clusters are the hardest; small subtrees make queries climb past their border."""
    monkeypatch.setattr(neighbours, "SUBTREE", subtree)
    points = np.random.default_rng(8).standard_normal((30_000, 64)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1)[:, None]
    vectors = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(points)), "embedding": list(points)}))
    found = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 1000 = 0"), candidates=100).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q in range(0, len(points), 1_000):
        distance = ((points - points[q]) ** 2).sum(axis=1)
        distance[q] = np.inf
        hits += len(found[q] & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 300


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.rank, r.vec_id) for r in neighbours.nearest(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 1)]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_tool_calls_are_linked_checked_and_ordered(spark):
    """Made-up calls with every fault."""
    calls = [("c", 1, "a", "find", '{ "q": "x", "n": 2 }'), ("c", 1, "a", "find", '{ "q": "x", "n": 2 }'),
             ("c", 1, "b", "find", '{"q": "$a"}'), ("c", 1, "d", "find", '{"q": "$b", "z": 1, "n": "two"}'), ("c", 2, "e", "find", "[1]"),
             ("c", 2, "f", "find", '{"q": "$g"}'), ("c", 2, "g", "find", '{"q": "$f"}'), ("c", 3, "h", "other", "{}"),
             ("c", 3, "i", "find", None), (None, 1, "a", "find", "{}")]
    results = [("c", 1, "a", "r1"), ("c", 1, "a", "r1"), ("c", 2, "b", None), ("c", 2, "zz", "lost"), ("x", 1, "a", "elsewhere")]
    calls = spark.createDataFrame(calls, "conv_id string, turn int, call_id string, tool string, arguments string")
    results = spark.createDataFrame(results, "conv_id string, turn int, call_id string, content string")
    tools = spark.createDataFrame([("find", [("q", "string", True), ("n", "integer", False)])],
                                  "tool string, parameters array<struct<name:string,type:string,required:boolean>>")
    rows = {(r.conv_id, r.call_id): r for r in tool_chats.format_tool_calls(calls, results, tools).collect()}
    status = {k[1]: (r.status, r.step) for k, r in rows.items() if k[0] == "c"}
    assert status == {"a": ("ok", 0), "b": ("ok", 1), "d": ("invalid", 2), "e": ("invalid", 0), "f": ("circular", None),
                      "g": ("circular", None), "h": ("invalid", 0), "i": ("invalid", 0), "zz": ("no call", None)}
    assert rows["c", "d"].errors == ["unknown z", "wrong type n"] and rows["c", "h"].errors == ["unknown tool"]
    line = {"arguments": {"n": 2, "q": "x"}, "id": "a", "name": "find", "result": "r1"}
    assert rows["c", "a"].line == json.dumps(line, separators=(",", ":"), sort_keys=True)
    assert tool_chats.format_tool_calls(calls.limit(0), results.limit(0), tools).count() == 0


def test_calls_that_share_an_id_or_have_none(spark):
    """Made-up chat that starts again at the same id; each turn's results belong to its own calls."""
    calls = [(1, 1, "call_1", "say", '{"q":"one"}'), (1, 3, "call_1", "say", '{"q":"two"}'), (1, 3, "call_2", "say", '{"q":"$call_1"}'),
             (1, 5, "call_1", "say", '{"q":"x"}'), (1, 5, "call_1", "say", '{"q":"y"}'), (1, 5, None, "say", '{"q":"$call_2"}'),
             (1, 7, "call_1", "say", '{"q":"open"}'), (None, 1, "call_1", "say", "{}")]
    results = [(1, 2, "call_1", "1"), (1, 4, "call_1", "2"), (1, 4, "call_2", "3"), (1, 6, "call_1", "4"), (1, 6, "call_1", "5"),
               (1, 0, "call_1", "early"), (1, 6, None, "whose"), (None, None, "call_1", "6")]
    tools = spark.createDataFrame([("say", [("q", "string", False)])], "tool string, parameters array<struct<name:string,type:string,required:boolean>>")
    rows = tool_chats.format_tool_calls(spark.createDataFrame(calls, "conv_id long, turn int, call_id string, tool string, arguments string"),
                                        spark.createDataFrame(results, "conv_id long, turn int, call_id string, content string"), tools).collect()
    found = sorted(((r.conv_id, r.turn, r.call_id, r.step, r.status, json.loads(r.line).get("result")) for r in rows), key=str)
    assert found == sorted([
        (1, 1, "call_1", 0, "ok", "1"), (1, 3, "call_1", 0, "ok", "2"), (1, 3, "call_2", 1, "ok", "3"), (1, 5, "call_1", 0, "ok", "4"),
        (1, 5, "call_1", 0, "ok", "5"), (1, 5, None, 2, "no result", None), (1, 7, "call_1", 0, "no result", None), (None, 1, "call_1", 0, "ok", "6"),
        (1, 0, "call_1", None, "no call", "early"), (1, 6, None, None, "no call", "whose")], key=str)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 60)] + [(100, k) for k in range(101, 150)] + [(7, 7)]
    got = {r.node: r.component for r in smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 10 for k in range(11, 61)} | {k: 100 for k in range(101, 150)}
