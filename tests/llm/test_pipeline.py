"""The corpus pipeline as a whole, on stored documents with odd ones among them."""

import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import sf_dir
from wattline.llm import bpe, jobs


def test_every_stage_takes_effect(spark, tmp_path):
    source = sf_dir("sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    # made-up rows: no text, no words, a text that two documents share
    last = docs.agg(F.max("doc_id")).first()[0]
    same = "an ordinary sentence about rivers and bridges that two documents have in common"
    odd = spark.createDataFrame([(last + 1, None, None, None, None), (last + 2, " ", "en", "src0", 1), (last + 3, same, "en", "src0", len(same)),
                                 (last + 4, same, "en", None, len(same))], "doc_id long, text string, lang string, source string, n_chars int")
    docs.unionByName(odd.select(*[odd[f.name].cast(f.dataType) for f in docs.schema.fields])).write.parquet(f"{tmp_path}/documents.parquet")
    os.symlink(f"{source}/labels.parquet", f"{tmp_path}/labels.parquet")

    kept, root = spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)
    texts = {r.doc_id: r.text for r in kept.collect()}
    ids = [set(texts)]
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, kept, root).write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        assert kept.columns == docs.columns
        ids.append({r.doc_id for r in kept.select("doc_id").collect()})
        assert ids[-1] <= ids[-2] and len(ids[-1]) == kept.count()
    assert ids[1] == {r.doc_id for r in jobs.score_toxicity(spark, root).where("predicted = 0").collect()} != ids[0]
    assert len(ids[2]) == len({texts[i] or "" for i in ids[1]}) and last + 4 in ids[2] and last + 3 not in ids[2]

    rows = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in rows} <= ids[3] and len(rows) >= len(ids[3]) / 2
    library = Tokenizer.from_str(bpe.read_vocabulary())
    for r in rows[:50]:
        assert r.ids == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids and r.n_tokens == len(r.ids)


def test_toxic_documents_are_found_with_enough_labels(spark):
    """Nine in ten of the held-out ones; tables with only a few dozen toxic labels teach too few words for that."""
    root = sf_dir("sf0.1")
    judged = jobs.score_toxicity(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    toxic, clean = ([r.predicted for r in judged if r.toxic == k] for k in (1, 0))
    assert len(toxic) > 50 and sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.02 * len(clean)


def test_no_documents_give_no_rows(spark, tmp_path):
    source = sf_dir("sf0.001")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{source}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
