"""Scoring documents for toxicity after undoing disguised spelling.

Writers hide words by swapping letters for digits and signs, spacing them out
or repeating letters.  A disguised token is read as a lattice: each character
may stand for itself, for a letter it looks like, or for nothing.  The Viterbi
algorithm finds the reading that a character language model, counted over the
whole corpus, finds most likely.  The restored words are then scored by the
evidence that labelled documents give for words and word beginnings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.columns import with_source
from wattline.llm.recent import Recent
from wattline.session import materialize

MAX_LABELLED = 20_000     # labelled documents that the word evidence is fitted on
MAX_EVIDENCE = 20_000     # words and beginnings kept as evidence
BEGINNING = 5             # letters of a word beginning
STRONGEST = 3             # pieces of evidence that add up to a document's score
REMEMBERED = 1_000_000    # tokens whose evidence a worker remembers
SYMBOLS = 64              # letter classes of the language model; class 0 is any border

# Letters that digits and signs stand for in disguised words.
LOOKS_LIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i",
              "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
# Log probabilities of the ways in which a character is disguised.
SWAPPED, INSERTED, REPEATED = -0.7, -0.9, -0.7

_SPACED = re.compile(r"(?<!\S)(?:[^\W_][ ._*-]){3,}[^\W_](?!\S)")
_MAYBE_SPACED = re.compile(r" \w[ ._*-]\w[ ._*-]\w[ ._*-]\w")  # cheap to search for
_PLAIN = re.compile(r"[^\w$@!|+(€£]*([^\W\d_]+)[^\w]*")
_LONG_RUN = re.compile(r"(.)\1\1")


def letter_class(codes: np.ndarray) -> np.ndarray:
    """Class of each lower-case code point: 0 for anything up to @ and for signs, 1-26 for a-z, the rest for others."""
    latin = (codes >= 97) & (codes <= 122)
    other = codes >= 170
    return np.where(latin, codes - 96, np.where(other, 27 + codes % (SYMBOLS - 27), 0)).astype(np.int64)


def one_class(letter: str) -> int:
    """``letter_class`` of a single character."""
    code = ord(letter)
    return code - 96 if 97 <= code <= 122 else 27 + code % (SYMBOLS - 27) if code >= 170 else 0


def count_letters(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Counts of all letter-class triples in the whole corpus, a table of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, waiting = np.zeros(SYMBOLS**3, dtype=np.int64), []

        def add() -> None:
            codes = np.frombuffer("".join(waiting).encode("utf-32-le", "replace"), dtype=np.uint32)
            c = letter_class(codes)
            totals[:] += np.bincount(c[:-2] * SYMBOLS**2 + c[1:-1] * SYMBOLS + c[2:], minlength=SYMBOLS**3)
            waiting.clear()

        for batch in batches:
            for text in batch["text"].to_pylist():
                for at in range(0, len(text), 1 << 20):
                    waiting.append(f"  {text[at:at + (1 << 20)].lower()}  ")
                    if len(waiting) >= 200 or len(waiting[-1]) > 100_000 or sum(map(len, waiting)) > 1_000_000:
                        add()
        if waiting:
            add()
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(totals[seen])], names=["triple", "n"])

    rows = (docs.select(F.col(text_col).alias("text")).where("text is not null").mapInArrow(count, "triple int, n long")
            .groupBy("triple").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(SYMBOLS**3, dtype=np.int64)
    counts[rows["triple"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return counts


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Log probability of the third letter class of a triple after the first two."""
    table = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS) + 0.1
    return np.log(table / table.sum(axis=2, keepdims=True)).astype(np.float32)


def restore(token: str, language: np.ndarray) -> str:
    """The likeliest letters behind one lower-case token."""
    plain = token if token.isalpha() else (_PLAIN.fullmatch(token) or ("", ""))[1]
    if plain and not _LONG_RUN.search(plain):
        return plain
    # best reading for each pair of last letter classes: score, letters
    states: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    before = ""
    for c in token:
        options = [(0.0, c)] if c.isalpha() else [(SWAPPED, letter) for letter in LOOKS_LIKE.get(c, "")]
        if not c.isalpha():
            options.append((INSERTED, ""))
        elif c == before:
            options.append((REPEATED, ""))
        before = c
        reached: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, letters) in states.items():
            for cost, letter in options:
                if letter:
                    k = one_class(letter)
                    key, total = (b, k), score + cost + language.item(a, b, k)
                else:
                    key, total = (a, b), score + cost
                if key not in reached or total > reached[key][0]:
                    reached[key] = (total, letters + letter)
        states = reached
    return max((score + language.item(a, b, 0), letters) for (a, b), (score, letters) in states.items())[1]


def evidence_names(word: str) -> list[str]:
    return [word, word[:BEGINNING] + "*"] if len(word) >= BEGINNING else [word] if word else []


def tokens(text: str) -> set[str]:
    """Distinct lower-case tokens, spaced-out words joined."""
    text = " " + text.lower()
    if _MAYBE_SPACED.search(text):
        text = _SPACED.sub(lambda m: re.sub(r"[ ._*-]", "", m[0]), text)
    return set(text.split())


@dataclass
class Model:
    """What scoring needs: the letter model, log odds per piece of evidence, and the sum at which a text counts as toxic."""

    language: np.ndarray
    evidence: dict[str, float]
    border: float = math.inf

    def __post_init__(self):
        self.known: dict[str, tuple[str, ...]] = {}  # tokens with evidence
        self.harmless: set[str] = set()              # tokens without

    def strength(self, text: str) -> float:
        """Sum of the strongest evidence in a text."""
        found: dict[str, float] = {}
        for token in tokens(text) - self.harmless:
            names = self.known.get(token)
            if names is None:
                names = tuple(n for n in evidence_names(restore(token, self.language)) if n in self.evidence)
                if len(self.known) + len(self.harmless) >= REMEMBERED:
                    self.known.clear()
                    self.harmless.clear()
                if names:
                    self.known[token] = names
                else:
                    self.harmless.add(token)
            for name in names:
                found[name] = self.evidence[name]
        return sum(sorted(found.values())[-STRONGEST:])

    def score(self, text: str) -> float:
        """0 to 1; 0.5 or more means toxic."""
        if not self.evidence:
            return 0.0
        return 1 / (1 + math.exp(min(self.border - self.strength(text), 700.0)))


def best_border(strengths: list[tuple[float, int]]) -> float:
    """The sum that separates labels with the fewest errors."""
    total = sum(y for _, y in strengths)
    if not total:
        return math.inf
    by_strength: dict[float, list[int]] = {}
    for s, y in strengths:
        by_strength.setdefault(round(s, 3), [0, 0])[y] += 1
    levels = sorted(by_strength, reverse=True)
    best, border, caught, wrong = total, math.inf, 0, 0
    for k, level in enumerate(levels):
        wrong, caught = wrong + by_strength[level][0], caught + by_strength[level][1]
        if level > 0 and wrong + total - caught < best:
            below = levels[k + 1] if k + 1 < len(levels) else 0.0
            best, border = wrong + total - caught, (level + below) / 2
    return border


def held_out(id_column: Column, folds: int = 5) -> Column:
    """Whether a document's label is kept from training: one id in ``folds`` by checksum."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """Count the letter model over all of ``docs`` and fit the word evidence on labelled ones.

    ``labels`` has doc_id and toxic (0 or 1).  At most ``max_labelled`` rows
    that are not held out are used, chosen by a hash of the id.
    """
    language = log_probabilities(count_letters(docs))
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select(F.col("doc_id").alias("__id"), F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["__id"])
              .orderBy(F.xxhash64("__id"), "__id").limit(max_labelled))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("__id")).where("text is not null")

    def name_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = Recent()
        for batch in batches:
            counts: Counter = Counter()
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                names = {""}  # counts documents
                for token in tokens(text):
                    if read[token] is None:
                        read.put(token, tuple(evidence_names(restore(token, language))))
                    names.update(read[token])
                counts.update((name, toxic) for name in names)
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.int32()),
                                              pa.array(list(counts.values()), pa.int64())], names=["name", "toxic", "n"])

    counted = (rows.select("text", "toxic").mapInArrow(name_evidence, "name string, toxic int, n long").groupBy("name")
               .agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good")))
    counted = materialize(counted)
    totals = counted.where("name = ''").first()
    if totals is None or not totals["bad"]:
        return Model(language, {})
    prior = math.log((totals["good"] + 1) / (totals["bad"] + 1))
    odds = F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5)) + prior
    strong = (counted.where("name <> '' and bad >= 3").withColumn("odds", odds).where("odds > 2")
              .orderBy(F.desc("bad"), "name").limit(MAX_EVIDENCE).select("name", "odds").collect())
    model = Model(language, {r["name"]: r["odds"] for r in strong})
    judged = _add_scores(rows.select("doc_id", "text", "toxic"), model, "strength").select("strength", "toxic")
    model.border = best_border([(r["strength"], r["toxic"]) for r in judged.collect()])
    return model


def _add_scores(docs: DataFrame, model: Model, name: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed-size letter table and at most MAX_EVIDENCE words
    kept = docs.drop(name)
    schema = kept.select("*", F.lit(0.0).alias(name)).schema
    sent, place = with_source(docs, "text", name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = shared.value.strength if name == "strength" else shared.value.score
        for batch in batches:
            texts = batch.column(place)
            found = [rate(t or "") for at in range(0, len(texts), 500) for t in texts.slice(at, 500).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(schema) - 1], pa.array(found, pa.float64())], names=schema.names)

    return sent.mapInArrow(run, schema)


def score_documents(docs: DataFrame, model: Model, score_col: str = "toxicity") -> DataFrame:
    """Add ``score_col``, 0 to 1, to every document; 0.5 or more means toxic.

    Only the text counts.  Null and empty texts hold no evidence and score
    lowest; repeated rows score alike; a column already named ``score_col`` is
    replaced and all others stay.  Without toxic labels everything scores 0.
    """
    return _add_scores(docs, model, score_col)
