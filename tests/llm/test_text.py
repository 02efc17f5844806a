"""Tokenizing, toxicity scores and page texts."""

import gc
import os
import random
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattline.llm import bpe, html_text, toxicity


def test_ids_equal_the_tokenizers_library(spark):
    vocabulary = bpe.read_vocabulary()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    library.no_truncation()
    library.no_padding()
    rng = random.Random(2)
    letters = "aaabbc      ttheerinn\n\t'’éü中😀09<|endoftext|>\u0085  \x1c.,!_"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 80))) for _ in range(500)]
    texts += [None, "", "<|endoftext|>", " <|endoftext|> it's", "a" * 5_000, " " * 3_000, "the cat " * 3_000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, __from string")
    rows = bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    digests = {r.doc_id: tuple(r)[3:] for r in bpe.digest_tokens(docs.withColumn("n_tokens", F.lit("old")), vocabulary).collect()}
    assert len(rows) == len(digests) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)
        assert digests[row.doc_id] == (len(ids), *(sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), row.decoded)))
    assert bpe.digest_tokens(docs.limit(0), vocabulary).collect() == []


def test_ids_are_looked_up_and_joined_without_a_python_number_each():
    encoder = bpe.Encoder(bpe.read_vocabulary())
    text = "the cat, the café <|endoftext|> the cat"
    first = encoder.encode(text)
    encoder.encode_word = None  # every piece is known by now
    assert isinstance(first, bytes) and encoder.encode(text[text.index(" "):]) == first[4:]
    counts, ids = encoder.encode_all(pa.array([text, None, "", " cat"]))
    assert counts.tolist() == [len(first) // 4, 0, 0, 1] and ids.tobytes() == first + first[-4:]


def test_ids_that_are_no_text_decode_with_replacement(spark):
    docs = spark.createDataFrame([([127, 200],), (None,)], "ids array<int>")
    assert [r.decoded for r in bpe.decode_ids(docs, bpe.read_vocabulary()).collect()][1] == ""


def test_workers_free_the_encoder_when_they_turn_to_other_jobs(spark):
    def count_encoders(batches):
        rows = sum(batch.num_rows for batch in batches)
        gc.collect()
        found = sum(type(x).__name__ == "Encoder" and hasattr(x, "automaton") for x in gc.get_objects())
        yield pa.RecordBatch.from_arrays([pa.array([rows]), pa.array([found])], names=["n", "encoders"])

    docs = spark.range(0, 800, 1, 8).selectExpr("id", "concat('text ', id) text")
    assert bpe.encode_texts(docs, bpe.read_vocabulary()).where("size(ids) > 0").count() == 800
    assert docs.mapInArrow(count_encoders, "n long, encoders long").agg(F.sum("n"), F.sum("encoders")).first()[:] == (800, 0)


def test_texts_are_sent_to_workers_once(spark):
    """Unless the new column replaces them."""
    docs = spark.createDataFrame([(1, "a b", 0.5)], "doc_id long, text string, toxicity double")
    model = toxicity.Model(toxicity.log_probabilities(toxicity.count_letters(docs)), {})
    vocabulary = bpe.read_vocabulary()
    for name, added in (("toxicity", toxicity.score_documents(docs, model)), ("ids", bpe.encode_texts(docs, vocabulary)),
                        ("n_tokens", bpe.digest_tokens(docs, vocabulary))):
        plan = added._jdf.queryExecution().analyzed().children().head()
        assert name in added.columns and [c.name() for c in _items(plan.output())].count("text") == 1
    replaced = toxicity.score_documents(docs, model, "text")
    assert replaced.columns == ["doc_id", "toxicity", "text"] and replaced.first().text == 0.0


def _items(seq) -> list:
    return [seq.apply(k) for k in range(seq.size())]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents; the insults in one half are the toxic ones."""
    rng = random.Random(4)
    plain = ["river", "window", "garden", "letter", "summer", "morning", "bridge", "answer", "people", "market"]
    rows = []
    for k in range(400):
        text = [rng.choice(plain) for _ in range(30)]
        if k % 2:
            text[rng.randrange(30)] = "blockhead"
            text[rng.randrange(30)] = "nitwit"
        rows.append((k, " ".join(text), k % 2))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_disguised_words_are_restored_and_scored(spark, labelled):
    model = toxicity.fit(labelled.drop("toxic"), labelled.select("doc_id", "toxic"))
    for disguise in ("n1tw1t", "nitwiiiiit", "n!tw!t", "bl0ckhe@d", "blockhead###"):
        assert toxicity.restore(disguise, model.language) in ("nitwit", "blockhead"), disguise
    texts = ["n i t w i t and bl0ckh3ad", "a garden by the river", "", None, "river " * 50_000]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    scores = [r.toxicity for r in toxicity.score_documents(docs, model).orderBy("doc_id").collect()]
    assert scores[0] >= 0.5 and max(scores[1:]) < 0.5


def test_held_out_documents_are_classified(spark, labelled):
    model = toxicity.fit(labelled.drop("toxic"), labelled.select("doc_id", "toxic"))
    rows = toxicity.score_documents(labelled, model).where(toxicity.held_out(F.col("doc_id"))).collect()
    assert len(rows) > 40 and sum((r.toxicity >= 0.5) == bool(r.toxic) for r in rows) >= 0.95 * len(rows)


def test_no_toxic_label_gives_zero(spark, labelled):
    none = labelled.select("doc_id", "toxic").where("toxic = 0")
    model = toxicity.fit(labelled.drop("toxic"), none)
    assert {r.toxicity for r in toxicity.score_documents(labelled, model).collect()} == {0.0}


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home page</a></li></ul></nav>
<div class="cookie-notice">We use cookies here</div>
<%s><h1>Head &amp; line</h1><p>First   paragraph with
several <b>plain</b> words in it<br>and a second line.<p>Second paragraph has words too.</p>
<div class="ad">Buy this thing now</div><script>var x = "</p>";</script><p>Third paragraph ends the story here.</p></%s>
<div id="comments"><p>I liked this one a lot, dear writer, please go on like that</p></div>
<form><label>Name</label></form><footer>&copy; us</footer>"""
TEXT = ("Head & line\nFirst paragraph with several plain words in it and a second line.\nSecond paragraph has words too.\n"
        "Third paragraph ends the story here.")


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', 'div class="page has-sidebar"',
                                     'div class="main-content no-comments"', 'form action="/"'])
@pytest.mark.parametrize("name", ["article", "div"])
def test_wrappers_of_the_article_are_no_asides(wrapper, name):
    """Made-up pages; their menus, adverts and comments stay out."""
    story = PAGE % (name, name)
    if name == "div":
        story = story.replace("ends the story here.", "ends the story here." + " More words follow." * 20)
    page = story.replace("<body>", f"<body><{wrapper}>").replace("<footer>", f"</{wrapper.split()[0]}><footer>")
    weights = html_text.fit_weights({})
    assert html_text.main_text(page, weights) == html_text.main_text(story, weights) != ""


def test_comments_and_teasers_stay_asides():
    """A made-up page whose comments and teasers are articles of their own."""
    story = "<main><p>" + "The story has many words. " * 9 + "</p></main>"
    other = ('<div class="related"><article>Read this too</article></div><div id="comments"><article class="comment-body">'
             + "I say a lot about it. " * 50 + "</article></div>")
    assert html_text.main_text(story + other, html_text.fit_weights({})) == ("The story has many words. " * 9).strip()


def test_main_text(spark):
    """Made-up pages with and without markup for the article."""
    pages = [PAGE % ("article", "article"), PAGE % ("div", "div"), None, "", "<p", "plain words only"]
    df = spark.createDataFrame([(k, h, "old") for k, h in enumerate(pages * 3)], "page_id long, html string, main_text string")
    rows = html_text.extract_text(df).orderBy("page_id").collect()
    assert [r.main_text for r in rows[:6]] == [TEXT, TEXT, "", "", "", "plain words only"]
    assert html_text.extract_text(df.limit(0), html_text.fit_weights({})).count() == 0
