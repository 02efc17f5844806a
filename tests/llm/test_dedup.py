"""Exact copies, near copies and repeated passages against plain Python on small tables."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from wattline.llm import exact_dedup, jaccard_join, repeated_text
from wattline.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string, source string, largest_id string, token int"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: copies, edited copies, shared passages, blank, null, very long and non-ASCII ones."""
    rng = random.Random(5)
    base = [words(rng, rng.randint(1, 300)) for _ in range(30)]
    passage = words(rng, 40)
    texts = base + base[:10] * 2 + [passage + " " + words(rng, 5) + " " + passage for _ in range(8)]
    for text in base[10:25]:
        parts = text.split()
        for _ in range(3):
            edited = list(parts)
            edited[rng.randrange(len(parts))] = "changed" + str(rng.random())
            texts.append("  ".join(edited).upper())
    texts += [None, "", " \t\n", "ab" * 200, "x" * 99, "x" * 100, "x" * 101, "é" * 80, words(rng, 20_000), "one two", "ONE\ttwo"]
    rows = [(k * 3 % 1009, t, "s", "x", 1) for k, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_exact_copies(corpus):
    rows, docs = corpus
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    got = {r.doc_id: r for r in exact_dedup.find_copies(docs).collect()}
    assert len(got) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_tables_that_spill_fold_the_same():
    rng = random.Random(1)
    records = [(str(rng.randrange(300)).encode() * 20, k, 1) for k in range(3_000)]
    whole = sorted(exact_dedup.fold_equal(iter(records)))
    assert sorted(exact_dedup.fold_equal(iter(records), table_bytes=900)) == whole and len(whole) == 300


def test_repeated_rows_and_null_ids_keep_one(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert sorted(exact_dedup.drop_copies(docs).collect(), key=str) == [(1, "a"), (None, "b")]


def shingles(text):
    found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(found[k:k + 5]) for k in range(max(len(found) - 4, 1))} if found else set()


def test_near_copies(corpus):
    rows, docs = corpus
    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows}
    component = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(component)
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
        if component == before:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(component.values()))


def test_very_long_words_are_one_word():
    long = "a" * 2_500_000
    texts = pa.array([long, f"{long} b c d e {long} f", f"b {long}", "b", long.upper(), long[:-1]])
    sets = list(shingle_sets(texts, 5))
    assert [len(s) for s in sets] == [1, 3, 1, 1, 1, 1]
    assert sets[0] == sets[4] and len({int(s[0]) for s in (sets[0], *sets[2:4], sets[5])}) == 4


def test_passages_alone_bring_no_set_to_a_group(spark):
    """Made-up sets of 320 tokens that share 10 of their first 100: too few for similar sets."""
    entries = spark.createDataFrame([(t if t < 10 else 1_000 * k + t, k) for k in range(50) for t in range(100)], "token long, set_key long")
    home = spark.createDataFrame([(k, 320, 20, k // 2) for k in range(50)], "set_key long, n long, size_class long, home long")
    assert jaccard_join.find_visits(entries, home, 75).count() == 0
    similar = entries.union(entries.where("set_key = 7 AND token >= 10").selectExpr("token", "12L"))
    found = {(r.set_key, r.group, r.at_home) for r in jaccard_join.find_visits(similar, home, 75).collect()}
    assert found == {(7, 6, False), (12, 6, True), (13, 6, True)}


def test_small_groups_lose_no_link(corpus, monkeypatch):
    _, docs = corpus
    want = sorted(jaccard_join.near_duplicates(docs).collect())
    monkeypatch.setattr(jaccard_join, "GROUP_SETS", 2)
    assert sorted(jaccard_join.near_duplicates(docs).collect()) == want


def test_a_task_gets_a_bounded_block_of_visitors(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP_SETS", 50)
    visits = spark.range(1_000).selectExpr("id as set_key", "7L as `group`", "id < 40 as at_home")
    tasks = {}
    for r in jaccard_join.deal_visits(visits).collect():
        tasks.setdefault((r.group, r.block), []).append(r)
    assert max(map(len, tasks.values())) < 40 + 2 * 50
    assert all(sum(r.at_home for r in own) == 40 for own in tasks.values())
    assert sorted(r.set_key for own in tasks.values() for r in own if not r.at_home) == list(range(40, 1_000))


def cut(texts):
    seen, out = set(), {}
    for doc_id, raw in sorted(texts):
        gone = np.zeros(len(raw), dtype=bool)
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(raw[k:k + 100])
        spans = len(re.findall("1+", "".join("01"[int(g)] for g in gone)))
        out[doc_id] = (len(raw), int(gone.sum()), spans, bytes(np.frombuffer(raw, dtype=np.uint8)[~gone]))
    return out


def test_repeated_passages(corpus):
    rows, docs = corpus
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_text.remove_repeats(docs).collect()}
    assert got == cut([(i, (t or "").encode()) for i, t, *_ in rows])


def test_different_texts_with_one_id_or_none(spark):
    """Made-up texts; the shorter ones end before the passage that the longer ones share."""
    rng = random.Random(9)
    passage = words(rng, 60)
    texts = [(1, passage)] + [(i, t) for i in (None, 2) for t in 
                                (f"{words(rng, 90)}{i}{passage}", "short", words(rng, 30), f"{passage}{i}{words(rng, 9)}")]
    rows = repeated_text.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    want = sorted((str(i), t.replace(passage, "") if i != 1 else t) for i, t in texts)
    assert sorted((str(r.doc_id), bytes(r.kept).decode()) for r in rows) == want


def test_passages_across_pieces_of_a_long_text(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "PIECE", 1_000)
    text = words(random.Random(3), 400)
    raw, bounds = np.frombuffer((text * 2).encode(), dtype=np.uint8), np.array([0, len(text), 2 * len(text)])
    found = repeated_text.find_anchors(raw, bounds)
    covered = sorted(s for a, n in zip(found["first"], found["n"]) for s in range(a, a + n))
    assert covered == [s for k in (0, 1) for s in range(k * len(text), (k + 1) * len(text) - 99)]


def test_anchors_take_little_memory_beside_the_text():
    raw = np.random.default_rng(4).integers(97, 123, 24 << 20, dtype=np.uint8)
    tracemalloc.start()
    found = repeated_text.find_anchors(raw, np.arange(0, len(raw) + 1, 4096))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["n"].sum() == len(raw) // 4096 * (4096 - 99)
    assert peak < 4 * len(raw)


@pytest.mark.parametrize("run", [exact_dedup.find_copies, jaccard_join.near_duplicates, repeated_text.remove_repeats])
def test_empty_table(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0
