"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a pre-token exactly one token can come last in its
encoding.  It is found among the vocabulary tokens that end there (matches of
an automaton over all tokens): the one whose preceding prefix ends in a token
it is compatible with, meaning that BPE would leave the two side by side.
Following these last tokens back from the end gives the ids, in time linear in
the text however long a word is, without replaying merges.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.columns import with_source
from wattline.llm.joined_bytes import joined_runs
from wattline.llm.recent import Recent

TOKENIZER_FILE = "byte_bpe_50k.json"
CACHED_PAIRS = 500_000   # answers kept about pairs of tokens
CACHED_LENGTH = 40       # longer pieces hardly repeat

# The split pattern of byte-level BPE; white space as Unicode defines it.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"

_SPACE_RUN = regex.compile(r" (?:\p{White_Space}|$)")
_WORD_SPACE = regex.compile(r" (?=\P{White_Space})")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, mapped to the byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Encodes and decodes texts with the vocabulary and merges of a ``tokenizers`` JSON file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        letters = byte_letters()
        vocab: dict[str, int] = spec["model"]["vocab"]
        raw = {name: bytes(letters[c] for c in name) for name in vocab if all(c in letters for c in name)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for name, token in vocab.items():
            self.tokens[token] = raw.get(name, name.encode())
        for name, token in self.special.items():
            self.tokens[token] = name.encode()
        # merge rank of a pair; how a merged token splits; rank at which a token appears
        self.rank: dict[tuple[int, int], int] = {}
        self.split: dict[int, tuple[int, int]] = {}
        self.made_at: dict[int, int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.rank[pair] = rank
            if whole not in self.split:
                self.split[whole], self.made_at[whole] = pair, rank
        self.automaton = ahocorasick.Automaton()
        for name, token in vocab.items():
            if name in raw and (len(raw[name]) == 1 or token in self.split) and name not in self.special:
                self.automaton.add_word(raw[name].decode("latin-1"), (len(raw[name]), token))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces, self.words = Recent(), Recent()  # ids, packed, of pieces that follow a space, and of pre-tokens
        self.find_words = regex.compile(PATTERN).findall
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.token_bytes = pa.array(self.tokens, pa.binary())
        self.written = pa.array([f"{token},".encode() for token in range(len(self.tokens))], pa.binary())

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` side by side when it encodes their joined bytes.

        Undo merges from the latest to the earliest.  If at some point the
        tokens that touch at the border could have merged before the merge
        just undone took place, BPE would have joined them across it.  Of
        equal ranks the leftmost merges first, so a merge on the left comes
        before one across the border, and that before one on the right.
        """
        pair = (left, right)
        made, split, never = self.made_at, self.split, float("inf")
        until = (never, 0)  # time of the merge undone last; second part: its place from left to right
        while True:
            joined = self.rank.get((left, right))
            if joined is not None and (joined, 1) < until:
                result = False
                break
            a = (made[left], 0) if left in made else (-1, 0)
            b = (made[right], 2) if right in made else (-1, 0)
            if a[0] < 0 and b[0] < 0:
                result = True
                break
            if a > b:
                until, left = a, split[left][1]
            else:
                until, right = b, split[right][0]
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        self.pairs[pair] = result
        return result

    def encode_word(self, word: str) -> bytes:
        """Token ids of one pre-token, packed."""
        text = word.encode("utf-8", "surrogatepass").decode("latin-1")
        last: list = [None] * (len(text) + 1)
        before = [0] * (len(text) + 1)
        pairs = self.pairs
        for end, (size, token) in self.automaton.iter(text):
            end += 1
            if last[end] is None:
                start = end - size
                if start:
                    left = last[start]
                    if left is None:
                        continue
                    fits = pairs.get((left, token))
                    if not (self.compatible(left, token) if fits is None else fits):
                        continue
                last[end], before[end] = token, start
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at = before[at]
        ids.reverse()
        return array("i", ids).tobytes()

    def encode_piece(self, piece: str) -> bytes:
        """Token ids, packed, of a piece of text that starts and ends at borders between pre-tokens."""
        ids = []
        for word in self.find_words(piece):
            found = self.words[word]
            if found is None:
                found = self.encode_word(word)
                if len(word) <= CACHED_LENGTH:
                    self.words.put(word, found)
            ids.append(found)
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, packed as 32-bit integers; special tokens written in it keep their own id.

        A pre-token always starts at a space before a character that is not
        white space, so the text is cut there and repeated pieces are looked up.
        """
        ids: list[bytes] = []
        pieces = self.pieces
        parts = self.find_special.split(text) if self.special and any(s in text for s in self.special) else [text]
        for part in parts:
            if part in self.special:
                ids.append(array("i", [self.special[part]]).tobytes())
                continue
            first, *cut = part.split(" ") if _SPACE_RUN.search(part) is None else _WORD_SPACE.split(part)
            ids.append(self.encode_piece(first))
            known = [*map(pieces.get, cut)]
            for at, found in enumerate(known):
                if found is None:
                    piece = cut[at]
                    found = pieces[piece]
                    if found is None:
                        # letters alone are one pre-token
                        found = (self.encode_word if piece.isascii() and piece.isalpha() else self.encode_piece)(" " + piece)
                        if len(piece) <= CACHED_LENGTH:
                            pieces.put(piece, found)
                    known[at] = found
            ids += known
        return b"".join(ids)

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens each text has, null ones none, and the ids of all texts in a row."""
        ids = [self.encode(text) if text else b"" for text in texts.to_pylist()]
        return np.fromiter(map(len, ids), np.int64, len(ids)) // 4, np.frombuffer(b"".join(ids), np.int32)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of a list column of ids; null lists give empty texts."""
        counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        joined = self.token_bytes.take(ids.flatten())
        _, offsets, data = joined.buffers()
        ends = np.frombuffer(offsets, dtype=np.int32)[joined.offset:joined.offset + len(joined) + 1]
        ends = ends[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), data])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # ids that no text encodes to
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


class Vocabulary:
    """A tokenizer file's content to broadcast.

    A worker builds its encoder once and keeps it with the broadcast value, so
    that both are gone when the worker turns to other jobs.
    """

    def __init__(self, content: str):
        self.content = content

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.content)


def read_vocabulary(path: str | None = None) -> str:
    """Content of a tokenizer file; by default ``TOKENIZER_FILE`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _add_column(df: DataFrame, source: str, name: str, kind: str, convert) -> DataFrame:
    """``df`` with column ``name`` computed from ``source`` batch by batch; a column of that name is replaced."""
    kept = df.drop(name)
    schema = kept.select("*", F.lit(None).cast(kind).alias(name)).schema
    sent, place = with_source(df, source, name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = 500
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                found = convert(part.column(place))
                yield pa.RecordBatch.from_arrays([*part.columns[:len(schema) - 1], found], names=schema.names)

    return sent.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add ``ids_col`` (array of int): the token ids of every whole text.

    Null and empty texts give an empty array; a column already named
    ``ids_col`` is replaced; all other columns and repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary))  # one vocabulary file, about 2 MB

    def convert(texts: pa.Array) -> pa.Array:
        counts, ids = shared.value.encoder.encode_all(texts)
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(ids))

    return _add_column(docs, text_col, ids_col, "array<int>", convert)


def decode_ids(df: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``: the text that the token ids stand for, special tokens included.

    Bytes that are not UTF-8 become U+FFFD; null ids give an empty text.
    """
    shared = df.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary))

    def convert(ids: pa.Array) -> pa.Array:
        return shared.value.encoder.decode(ids)

    return _add_column(df, ids_col, text_col, "string", convert)


def digest_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Add n_tokens, ids_sha256 and decoded_sha256: digests of the ids, joined by commas, and of the text they decode to.

    One pass encodes and decodes, so that the ids need not leave the worker.
    Null and empty texts have no tokens; columns of these names are replaced;
    the others, and repeated rows, stay.
    """
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary))
    kept = docs.drop(*names)
    schema = kept.select("*", F.lit(0).cast("long").alias(names[0]), *[F.lit("").alias(name) for name in names[1:]]).schema
    sent, place = with_source(docs, text_col, *names)

    def valid(text: bytes) -> bytes:
        try:
            text.decode()
            return text
        except UnicodeDecodeError:  # ids that no text encodes to
            return text.decode("utf-8", "replace").encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                counts, codes = encoder.encode_all(part.column(place))
                written = [sha256(text[:-1]).hexdigest() for text in joined_runs(encoder.written, codes, counts)]
                decoded = [sha256(valid(text)).hexdigest() for text in joined_runs(encoder.token_bytes, codes, counts)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(schema) - 3], pa.array(counts), pa.array(written, pa.string()),
                                                  pa.array(decoded, pa.string())], names=schema.names)

    return sent.mapInArrow(run, schema)
