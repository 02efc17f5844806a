"""Counting the tokens of texts under a SentencePiece BPE model.

Encoding joins, again and again, the two neighbouring symbols whose union has
the best rank.  Here all words that a worker meets for the first time are laid
end to end in one array of symbols, and every round joins the best pairs of
all of them at once.  A count needs no ids: it is the number of symbols left.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.long_texts import slices

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"                 # how a model's pieces write a space
BATCH_CHARACTERS = 2_000_000     # text whose words are held at once
REMEMBERED_WORDS = 300_000
REMEMBERED_CHARACTERS = 10_000_000
NEVER = np.iinfo(np.int32).max   # rank of pairs that no piece joins


class TokenCounter:
    """Counts tokens as the SentencePiece BPE model with the content ``model`` gives them."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        if processor.normalize("Ａ  b\n") != f"{SPACE}Ａ{SPACE}{SPACE}b\n":
            raise ValueError("only models that take text as it is, behind one space, are supported")
        ids = range(processor.vocab_size())
        plain = [i for i in ids if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
        score = {processor.id_to_piece(i): processor.get_score(i) for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in score):
            raise ValueError("only models whose pieces don't cross words are supported")
        letters = {c for piece in score for c in piece}
        symbols = {s: k for k, s in enumerate(sorted(letters | set(score)))}
        self.symbols = len(symbols)
        ranks = {s: k for k, s in enumerate(sorted(set(score.values()), reverse=True))}
        joins = sorted((symbols[piece[:k]] * self.symbols + symbols[piece[k:]], ranks[score[piece]], symbols[piece])
                       for piece in score for k in range(1, len(piece)) if piece[:k] in symbols and piece[k:] in symbols)
        self.pairs, self.ranks, self.joined = (np.array(column, dtype=np.int64) for column in zip(*joins))
        # characters of pieces, and the characters that stand side by side in one
        self.letters = np.array(sorted(map(ord, letters)), dtype=np.int64)
        self.letter_symbols = np.array([symbols[chr(c)] for c in self.letters], dtype=np.int64)
        self.letter_is_piece = np.array([chr(c) in score for c in self.letters])
        self.neighbours = np.array(sorted({ord(p[k]) << 21 | ord(p[k + 1]) for p in score for k in range(len(p) - 1)}), dtype=np.int64)
        # Long runs of spaces join from the left into the longest piece there is, so they can be cut there.
        run = max((len(p) for p in score if not p.strip(SPACE)), default=1)
        self.find_words = re.compile(rf" {{{run}}}(?= )| {{1,{run}}}[^ ]*").findall
        self.known: dict[str, int] = {}
        self.known_characters = 0

    def _words(self, part: str) -> list[str]:
        """The words of a text that starts with a space, each without the space in front of it."""
        if "  " not in part:
            return part[1:].split(" ")
        return [word[1:] for word in self.find_words(part)]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the piece that two symbols join into, and its symbol."""
        pair = left * self.symbols + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        fits = (self.pairs[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(fits, self.ranks[at], NEVER), self.joined[at]

    def merge(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each word with a space in front of it."""
        text = "".join([SPACE + word for word in words]).replace(" ", SPACE)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
        starts = np.cumsum([0, *[len(word) + 1 for word in words[:-1]]])
        at = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
        found = self.letters[at] == codes
        symbols = np.where(found, self.letter_symbols[at], -1)
        # a character without a piece of its own becomes one token for each byte
        n_bytes = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
        tokens = np.where(found & self.letter_is_piece[at], 1, n_bytes)
        extra = np.add.reduceat(tokens - 1, starts)
        # no piece spans a cut, so what lies between cuts is joined on its own
        side_by_side = codes[:-1] << 21 | codes[1:]
        near = np.minimum(np.searchsorted(self.neighbours, side_by_side), len(self.neighbours) - 1)
        cut = np.ones(len(codes), dtype=bool)
        cut[1:] = self.neighbours[near] != side_by_side
        cut[starts] = True
        return extra + self._surviving(symbols, np.cumsum(cut) - 1, np.repeat(np.arange(len(words)), np.diff([*starts, len(codes)])), len(words))

    def _surviving(self, symbols: np.ndarray, run: np.ndarray, word: np.ndarray, words: int) -> np.ndarray:
        """Symbols left of every word when no pair of neighbours within a run joins any more."""
        left = np.bincount(word, minlength=words)

        def ranked(symbols: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            rank, joined = np.full(len(symbols), NEVER), np.zeros(len(symbols), dtype=np.int64)
            if len(symbols) > 1:
                rank[:-1], joined[:-1] = self._rank(symbols[:-1], symbols[1:])
                rank[:-1][run[:-1] != run[1:]] = NEVER
            return rank, joined

        rank, joined = ranked(symbols, run)
        while True:
            # runs in which something joins stay
            first = np.flatnonzero(np.diff(run, prepend=-1))
            if not len(first):
                return left
            best = np.minimum.reduceat(rank, first)
            sizes = np.diff([*first, len(run)])
            best_here = np.repeat(best, sizes)
            live = best_here < NEVER
            if not live.all():
                symbols, run, word, rank, joined, best_here = (a[live] for a in (symbols, run, word, rank, joined, best_here))
                if not len(symbols):
                    return left
            chosen = self._choose(symbols, run, rank, joined, best_here)
            left -= np.bincount(word[chosen], minlength=words)
            symbols[chosen] = joined[chosen]
            stays = np.ones(len(symbols), dtype=bool)
            stays[chosen + 1] = False
            touched = np.zeros(len(symbols), dtype=bool)
            touched[chosen] = True
            symbols, run, word, rank, joined, touched = (a[stays] for a in (symbols, run, word, rank, joined, touched))
            touched[:-1] |= touched[1:]
            changed = np.flatnonzero(touched)
            inner = changed[changed + 1 < len(symbols)]
            rank[changed] = NEVER
            rank[inner], joined[inner] = self._rank(symbols[inner], symbols[inner + 1])
            rank[inner[run[inner] != run[inner + 1]]] = NEVER

    def _choose(self, symbols, run, rank, joined, best_here) -> np.ndarray:
        """Positions whose symbol joins the next one in this round.

        All best pairs of a run join from left to right, up to the first whose
        union could join a neighbour at an equal or better rank: that comes next.
        """
        at = np.flatnonzero(rank == best_here)
        # of pairs that overlap in a row, every second one joins
        begins = np.diff(at, prepend=-2) > 1
        since = np.arange(len(at)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]
        at = at[since % 2 == 0]
        here = run[at]
        first = np.diff(here, prepend=-1) != 0
        several = ~first
        several[:-1] |= several[1:]
        if not several.any():
            return at
        alone, at, here, first = at[~several], at[several], here[several], first[several]
        union = joined[at]
        before = np.where(np.diff(at, prepend=-2) == 2, np.roll(union, 1), symbols[np.maximum(at - 1, 0)])
        with_left = np.where((at > 0) & (run[at - 1] == here), self._rank(before, union)[0], NEVER)
        follower = np.minimum(at + 2, len(symbols) - 1)
        with_right = np.where((at + 2 < len(symbols)) & (run[follower] == here), self._rank(union, symbols[follower])[0], NEVER)
        stops = np.cumsum(np.minimum(with_left, with_right) <= best_here[at])
        stops = np.concatenate([[0], stops[:-1]])  # stops before each position
        return np.concatenate([alone, at[stops == stops[first][np.cumsum(first) - 1]]])

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of every text; null and empty texts have none."""
        counts, waiting, size = [0] * len(texts), [], 0
        for k, text in enumerate(texts):
            if text:
                for part in slices(" " + text.replace(SPACE, " ")):
                    waiting.append((k, part))
                    size += len(part)
                    if size >= BATCH_CHARACTERS:
                        self._add(waiting, counts)
                        waiting, size = [], 0
        self._add(waiting, counts)
        return counts

    def _add(self, parts: list[tuple[int, str]], counts: list[int]) -> None:
        words = [(k, self._words(part)) for k, part in parts]
        new = list(set(chain.from_iterable(w for _, w in words)).difference(self.known))
        if new:
            self.known.update(zip(new, self.merge(new).tolist()))
            self.known_characters += sum(map(len, new))
        for k, own in words:
            counts[k] += sum(map(self.known.__getitem__, own))
        if len(self.known) > REMEMBERED_WORDS or self.known_characters > REMEMBERED_CHARACTERS:
            self.known.clear()
            self.known_characters = 0


_counters: dict[int, TokenCounter] = {}


def _counter(model: bytes) -> TokenCounter:
    """One counter per worker process and model."""
    key = hash(model)
    if key not in _counters:
        _counters.clear()
        _counters[key] = TokenCounter(model)
    return _counters[key]


def read_model(path: str | None = None) -> bytes:
    """Content of a model file; by default ``MODEL_FILE`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, model: bytes, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add ``count_col``: how many tokens every whole text has, without begin or end tokens.

    Null and empty texts have none; the names of special tokens written in a
    text are ordinary text.  A column already named ``count_col`` is replaced;
    the others, and repeated rows, stay.  An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one model file, about 0.5 MB
    kept = docs.drop(count_col)
    schema = kept.select("*", F.lit(0).cast("long").alias(count_col)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            counts = counter.count(batch.column(batch.num_columns - 1).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())], names=schema.names)

    return kept.select("*", docs[text_col]).mapInArrow(run, schema)
