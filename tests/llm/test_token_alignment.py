"""Token alignment against a plain walk over both libraries' tokens."""

from collections import Counter
from hashlib import sha256

import sentencepiece
from tokenizers import Tokenizer

from tests.conftest import sf_dir
from wattline.llm import bpe, jobs, token_alignment, token_counts

FILES = bpe.read_vocabulary(), token_counts.read_model()

# Made up for the test: white space, characters of several tokens, special tokens' names, texts that change on the way.
TEXTS = [None, "", " ", "one", "  two  words ", "tabs\tand\n\nlines\n", "日本語のテキスト、です。", "🟡🟡👩‍👩‍👧 naïve", "<|endoftext|> </s> <s>",
         "a▁b", "aaaaaaaaaaaaaaaaaaaaaaaaa", "=====-----=====", "\x00\x01", "0123456789 3.14", "don't we'll", "한국어 텍스트 ไทย हिन्दी", "the cat", "the cat"]


def plain_groups(texts):
    """Per text its groups of ids, cut where tokens of both sides end."""
    first = Tokenizer.from_str(FILES[0])
    first.encode_special_tokens = True
    letters = bpe.byte_letters()
    second = sentencepiece.SentencePieceProcessor(model_proto=FILES[1])

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    for text in texts:
        if not text:
            yield []
            continue
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in second.encode(text)]
        if {b"".join(t for _, t in side) for side in (a, b)} != {(" " + text).encode()}:
            yield []
            continue
        groups, end_a, end_b = [([], [])], 0, 0
        while a or b:
            if end_a <= end_b:
                i, token = a.pop(0)
                end_a += len(token)
                groups[-1][0].append(i)
            else:
                i, token = b.pop(0)
                end_b += len(token)
                groups[-1][1].append(i)
            if end_a == end_b and groups[-1][1]:
                groups.append(([], []))
        yield groups[:-1]


def plain_statistics(texts):
    documents, rows = Counter(), []
    all_groups = list(plain_groups(texts))
    for groups in all_groups:
        documents.update({(i, j) for a, b in groups for i in a for j in b})
    best = {}
    for (i, _), n in documents.items():
        best[i] = max(best.get(i, 0), n)
    for groups in all_groups:
        links = [(i, j) for a, b in groups for i in a for j in b]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                     sha256(text.encode()).hexdigest() if groups else "", sum(documents[p] == best[p[0]] for p in links), sum(documents[p] for p in links)))
    return rows


def test_statistics_equal_a_plain_walk(spark):
    rows = [(None if k == 3 else k // 2, "x", text) for k, text in enumerate([*TEXTS, " ".join(t or "" for t in TEXTS if t != "a▁b") * 3])]
    docs = spark.createDataFrame(rows, "doc_id int, id string, text string").repartition(3)
    got = token_alignment.link_statistics(docs, *FILES).collect()
    want = [(r[0], *s) for r, s in zip(rows, plain_statistics([r[2] for r in rows]))]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_cutting_long_texts_changes_nothing(monkeypatch):
    texts = [" ".join(t for t in TEXTS if t and t != "a▁b") * 2, *TEXTS]
    aligner = token_alignment.TokenAligner(*FILES)
    found = []
    for size in (500_000, 40, 7):
        monkeypatch.setattr(token_alignment, "BATCH_CHARACTERS", size)
        columns, *pairs = token_alignment.Block(aligner, texts).columns()
        found.append([c.to_pylist() for c in columns] + [p.tolist() for p in pairs])
    assert len(list(token_alignment.slices(texts[0], 7))) > 20 and found[0] == found[1] == found[2]


def test_tokens_with_their_groups(spark):
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)], "groups_a int, text string, k int")
    got = token_alignment.align_tokens(docs, *FILES)
    assert got.columns == ["text", "k", "tokens_a", "tokens_b", "groups_a", "groups_b"]
    found = sorted((r.text or "", r.tokens_a, r.tokens_b, r.groups_a, r.groups_b) for r in got.collect())
    want = [(t or "", *([i for g in groups for i in g[side]] for side in (0, 1)), *([k for k, g in enumerate(groups) for _ in g[side]] for side in (0, 1)))
            for t, groups in zip(TEXTS, plain_groups(TEXTS))]
    assert found == sorted(want)
    assert token_alignment.link_statistics(docs.limit(0), *FILES, id_col="k").collect() == []


def test_stored_documents(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").collect()
    want = {r.doc_id: s for r, s in zip(docs, plain_statistics([r.text for r in docs]))}
    got = jobs.align_tokenizers(spark, sf_dir("sf0.001"))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
