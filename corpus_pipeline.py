"""Preparing a training corpus from the stored documents, stage by stage.

Toxic documents go, then exact and near copies; the rest is mixed to the
sources' target weights and tokenized.  Every stage reads what its predecessor
kept, in full, from Parquet in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import bpe, exact_dedup, jaccard_join, source_mix, toxicity
from wattline.llm.jobs import longer_first
from wattline.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))
    return toxicity.score_documents(docs, model, "__toxicity").where("__toxicity < 0.5").drop("__toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return jaccard_join.keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.take_mix(docs, preference=longer_first(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    encoded = bpe.encode_texts(docs.select("doc_id", "source", "text"), bpe.read_vocabulary())
    return encoded.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [("drop_toxic", drop_toxic), ("drop_copies", drop_copies), ("drop_near_copies", drop_near_copies), ("mix", mix),
          ("tokenize", tokenize)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
