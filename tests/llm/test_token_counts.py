"""Token counts against the library that defines them."""

import random

import pytest
import sentencepiece

from tests.conftest import sf_dir
from wattline.llm import jobs, token_counts


@pytest.fixture(scope="module")
def model():
    return token_counts.read_model()


@pytest.fixture(scope="module")
def library(model):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return lambda text: len(processor.encode(text or ""))


def made_up_texts():
    """Texts made up for the test: runs of spaces, repeated syllables, rare characters, very long words."""
    pick = random.Random(5).choice
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "theraing ▁", " ▁a", "ABCxyz019+/=", "абв 一二"]
    texts = [None, "", " ", "▁", "a▁ b", "\x00", "\n\n", "a\nb\n c", "<s> </s>", "日本語のテキスト、です。", "🟡🟡👩‍👩‍👧", "the" * 3_000, "ha" * 999]
    texts += ["x" * (n % 2) + " " * n + end for n in range(1, 40) for end in ("", "b", "\n", "é", "▁x")]
    texts += ["".join(pick(alphabets[k % 5]) for _ in range(k % 50)) for k in range(3_000)]
    return texts + ["".join(pick(alphabets[0]) for _ in range(10_000)), "some words " * 150_000]


def test_counts_equal_the_library(model, library):
    texts = made_up_texts()
    assert token_counts.TokenCounter(model).count(texts) == [library(t) for t in texts]


def test_added_column_keeps_the_others(spark, model, library):
    rows = [(1, "two words", "x"), (1, "two words", "x"), (None, None, None), (3, "", "y")]
    docs = spark.createDataFrame(rows, "n_tokens int, text string, __text string")
    got = token_counts.count_tokens(docs, model)
    assert got.columns == ["text", "__text", "n_tokens"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((t, x, library(t)) for _, t, x in rows), key=str)
    assert token_counts.count_tokens(docs.limit(0), model).collect() == []


def test_counts_of_stored_documents(spark, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").collect()}
    got = {r.doc_id: r for r in jobs.count_tokens(spark, sf_dir("sf0.001")).collect()}
    assert set(got) == set(texts)
    for doc, text in texts.items():
        assert (got[doc].n_tokens, got[doc].n_bytes) == (library(text), len(text.encode()))
        assert got[doc].over_limit == (library(text) > 4_096)
