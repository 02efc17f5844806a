"""Functions ``(spark, root) -> DataFrame`` that apply the corpus operators to the stored tables.

``root`` holds ``documents``, ``labels``, ``pages``, ``embeddings`` and
``conversations``.  Each job works on the whole table with the parameters it
would have in production.  Long results are reported as counts and digests;
the operators themselves return the full texts, ids and files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import (bpe, exact_dedup, hilbert_shards, html_text, jaccard_join, merkle, neighbours, repeated_text, source_mix,
                          token_alignment, token_counts, toxicity)

CONTEXT_TOKENS = 4_096  # longest text that a model reads at once


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def find_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    return exact_dedup.find_copies(_table(spark, root, "documents"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How often a training mix takes each document so that sources get their weight."""
    docs = _table(spark, root, "documents")
    return source_mix.mix_sources(docs, preference=longer_first(docs)).drop("copies")


def longer_first(docs: DataFrame):
    """Odds that favour documents with some context over fragments of a few words."""
    return F.when(F.coalesce(F.length(docs["text"]), F.lit(0)) < 200, 0.5).otherwise(1.0)


def tokenize_documents(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return bpe.digest_tokens(docs, bpe.read_vocabulary(vocabulary_path)).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, near others of its source, language and size."""
    return hilbert_shards.shard_documents(_table(spark, root, "documents"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is, judged by words that labelled documents mark as toxic."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, root, "labels"))
    return toxicity.score_documents(docs, model, "score").select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every stored web page."""
    pages = _table(spark, root, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages, text_col="text").select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def find_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose texts share at least three quarters of their five-word shingles."""
    return jaccard_join.near_duplicates(_table(spark, root, "documents"))


def remove_repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that occurred earlier."""
    return repeated_text.remove_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def prove_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a Merkle tree over the corpus, and whether it still leads to the root.

    To show that a proof finds changes, a fifth of the documents is checked
    with a text whose capital letters were made small.
    """
    docs = _table(spark, root, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def leaf(text):
        return merkle.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])

    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0,
                     leaf(F.translate("text", capitals, capitals.lower())))
    leaves = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), changed.alias("changed"))
    proven = merkle.add_proofs(leaves, "leaf", "source", "doc_id")
    folded = merkle.fold(F.coalesce("changed", "leaf"), F.col("path"))
    return proven.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("path")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def count_tokens(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """How many tokens every document has, and which ones a model can't read at once."""
    docs = _table(spark, root, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, token_counts.read_model(model_path))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def align_tokenizers(spark: SparkSession, root: str, vocabulary_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers go together in every document, and how common their pairs are in the corpus."""
    return token_alignment.link_statistics(_table(spark, root, "documents"), bpe.read_vocabulary(vocabulary_path),
                                           token_counts.read_model(model_path))
