"""Merkle manifests against a plain tree built in Python."""

import zlib
from hashlib import sha256

import pytest

from wattline.llm import jobs, merkle


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str], width: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and, for every leaf, what stands before and after its ancestors on each level."""
    paths, owners, nodes = [[] for _ in leaves], [[k] for k in range(len(leaves))], leaves
    while len(nodes) > 1:
        for k in range(len(nodes)):
            run = nodes[k - k % width:k - k % width + width]
            for leaf in owners[k]:
                paths[leaf].append(("".join(run[:k % width]), "".join(run[k % width + 1:])))
        owners = [sum(owners[k:k + width], []) for k in range(0, len(nodes), width)]
        nodes = [h(*nodes[k:k + width]) for k in range(0, len(nodes), width)]
    return nodes[0], paths


def expected(rows: list[dict], width: int) -> dict:
    by_source = {}
    for r in rows:
        text = "".join("-" if r[c] is None else f"{len(str(r[c]).encode())}:{r[c]}" for c in ("doc_id", "source", "lang", "n_chars", "text"))
        by_source.setdefault(r["source"], []).append((r["doc_id"], h(text)))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, leaf in sorted(by_source[s])], width) for s in names}
    root, upper = tree([trees[s][0] for s in names], width)
    found = {}
    for k, s in enumerate(names):
        for (doc, leaf), path in zip(sorted(by_source[s]), trees[s][1]):
            found[doc] = (leaf, trees[s][0], root, path + upper[k])
    return found


@pytest.fixture
def rows():
    """Made-up rows: a large source, one with a single row, a null and an empty one, and non-ASCII names."""
    sources = ["big"] * 300 + ["lone"] + [None] * 17 + [""] * 16 + ["é"] * 5 + ["￿", "\U0001f600"] + [f"s{k}" for k in range(20)]
    return [{"doc_id": 7 * k % 1009, "source": s, "lang": None if k % 5 == 0 else "en", "n_chars": k % 40,
             "text": None if k % 11 == 0 else "" if k % 13 == 0 else f"Text É {k % 40}"} for k, s in enumerate(sources)]


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


@pytest.mark.parametrize("width", [2, 16])
def test_proofs_equal_a_plain_tree(spark, rows, width):
    docs = spark.createDataFrame(rows, SCHEMA)
    leaves = docs.withColumn("leaf", merkle.row_digest([docs[c] for c in docs.columns])).withColumnsRenamed({"text": "at", "lang": "root"})
    got = merkle.add_proofs(leaves, "leaf", "source", "doc_id", width)
    assert got.columns == ["doc_id", "source", "n_chars", "at", "leaf", "subroot", "root", "path"]
    assert {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got.collect()} == expected(rows, width)


def test_changed_documents_do_not_lead_to_the_root(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    want, texts = expected(rows, 16), {r["doc_id"]: r["text"] for r in rows}
    got = jobs.prove_documents(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        leaf, subroot, root, path = want[r.doc_id]
        assert (r.leaf, r.subroot, r.root) == (leaf, subroot, root)
        assert r.proof_sha256 == h(*[before + after for before, after in path])
        changed = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and bool(texts[r.doc_id])
        assert r.verified == (r.folded_root == root) == (not changed)


def test_one_row_repeated_rows_and_no_rows(spark):
    leaf = h("made up")
    one = spark.createDataFrame([(1, None, leaf)], "id int, source string, leaf string")
    r = merkle.add_proofs(one, "leaf", "source", "id").first()
    assert (r.subroot, r.root, r.path) == (leaf, leaf, [])
    twice = merkle.add_proofs(one.union(one), "leaf", "source", "id").collect()
    assert [r.root for r in twice] == [h(leaf, leaf)] * 2
    assert sorted(tuple(r.path[0]) for r in twice) == [("", leaf), (leaf, "")]
    assert merkle.add_proofs(one.limit(0), "leaf", "source", "id").collect() == []
