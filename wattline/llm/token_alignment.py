"""Aligning the tokens of two tokenizers over the same texts.

The first tokenizer is a byte-level BPE, the second a SentencePiece model.
Both see a text with one space in front.  For every token's first byte an
as-of join, keyed by document, finds the other side's token that covers it;
the joins of both directions together give all pairs of tokens that overlap.
Where tokens of both sides end at the same byte, a group of tokens closes that
stand for the same piece of text.

How often a pair of ids is linked in a corpus tells which ids mean the same,
for example to carry over embeddings.  Documents are aligned in blocks.  Each
block lists its own pairs once, the lists are summed up and sent back to their
blocks, and so neither a table of all pairs nor one row for each link is sent
to every task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.bpe import byte_letters
from wattline.llm.long_texts import slices
from wattline.session import scratch_path

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # where byte-level BPE splits texts
BLOCK_CHARACTERS = 4_000_000  # text of the documents that share a list of pairs
BATCH_CHARACTERS = 500_000    # text that is aligned at once


@dataclass
class Alignment:
    """Tokens of both sides, each with its part of the input and its group, and the pairs that overlap."""
    ids: tuple[np.ndarray, np.ndarray]
    part: tuple[np.ndarray, np.ndarray]
    group: tuple[np.ndarray, np.ndarray]
    closes: tuple[np.ndarray, np.ndarray]      # whether a token is its side's last in the group
    overlaps: tuple[np.ndarray, np.ndarray]    # positions of tokens that share a byte


class TokenAligner:
    """Aligns a byte-level BPE (content of its JSON file) with a SentencePiece model (content of its file)."""

    def __init__(self, vocabulary: str, model: bytes):
        spec, letters = json.loads(vocabulary), byte_letters()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in name): token for name, token in spec["model"]["vocab"].items() if name not in special}
        merged = [spec["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("only vocabularies whose ids follow the order of their merges are supported")
        self.bpe = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        first = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            first[number] = token
        second = [bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i)
                  else self.pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(self.pieces.vocab_size())]
        self.sizes = len(first), len(second)
        self.token_bytes = pa.array(first, pa.binary()), pa.array(second, pa.binary())
        self.lengths = tuple(np.array([len(t) for t in side]) for side in (first, second))
        # ids as they are written in a list of groups: the last one of a side has another sign behind it
        self.written = pa.array([f"{k}{sign}".encode() for signs, size in zip((",|", ",;"), self.sizes) for k in range(size) for sign in signs],
                                pa.binary())

    def encode(self, parts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per side the ids of all parts, end to end, and their number in each part.  Parts start with a space."""
        both = [self.bpe.encode_ordinary(p) for p in parts], self.pieces.encode([p[1:] for p in parts], num_threads=1)
        counts = [np.fromiter(map(len, ids), np.int64, len(parts)) for ids in both]
        return [(np.fromiter(chain.from_iterable(ids), np.int64, n.sum()), n) for ids, n in zip(both, counts)]

    def restores(self, side: int, ids: np.ndarray, counts: np.ndarray, texts: list[bytes]) -> np.ndarray:
        """For each part, whether the bytes of its tokens are its text."""
        ends = np.concatenate([[0], np.cumsum(self.lengths[side][ids])])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        data = _joined(self.token_bytes[side].take(pa.array(ids)))
        return np.array([data[start:end] == text for start, end, text in zip(ends, ends[1:], texts)], dtype=bool)

    def align(self, parts: list[str], document: np.ndarray) -> tuple[Alignment, np.ndarray]:
        """The alignment of ``parts`` and whether each part's bytes are those of its tokens; others are left out.

        ``document`` numbers, in ascending order, the documents that the parts belong to.
        """
        encoded, texts = self.encode(parts), [p.encode("utf-8", "surrogatepass") for p in parts]
        good = self.restores(0, *encoded[0], texts) & self.restores(1, *encoded[1], texts)
        sides = []
        for side, (ids, counts) in enumerate(encoded):
            part = np.repeat(np.arange(len(parts)), counts)
            ids, part = ids[good[part]], part[good[part]]
            end = np.cumsum(self.lengths[side][ids])
            sides.append((ids, part, end, pd.DataFrame({
                "document": document[part], "byte": end - self.lengths[side][ids], f"token{side}": np.arange(len(ids)), f"start{side}": end - self.lengths[side][ids]})))
        (ids_a, part_a, end_a, a), (ids_b, part_b, end_b, b) = sides
        covering = pd.merge_asof(a, b, on="byte", by="document")
        covered = pd.merge_asof(b, a, on="byte", by="document")
        covered = covered[covered["start0"] != covered["start1"]]  # the first join has those that start together
        overlaps = tuple(np.concatenate([covering[c].to_numpy(), covered[c].to_numpy()]).astype(np.int64) for c in ("token0", "token1"))
        closes = _contained(end_a, end_b), _contained(end_b, end_a)
        return Alignment((ids_a, ids_b), (part_a, part_b), tuple(np.cumsum(c) - c for c in closes), closes, overlaps), good

    def write_groups(self, found: Alignment, parts: int) -> list[bytes]:
        """For each part its groups as ``a,a|b;a|b,b;``: ids of both sides in order."""
        groups = int(found.closes[0].sum())
        sizes = [np.bincount(g, minlength=groups) for g in found.group]
        before_b, through_a = np.cumsum(sizes[1]) - sizes[1], np.cumsum(sizes[0])
        order = np.empty(len(found.ids[0]) + len(found.ids[1]), dtype=np.int64)
        order[np.arange(len(found.ids[0])) + before_b[found.group[0]]] = found.ids[0] * 2 + found.closes[0]
        order[np.arange(len(found.ids[1])) + through_a[found.group[1]]] = (found.ids[1] + self.sizes[0]) * 2 + found.closes[1]
        texts = self.written.take(pa.array(order))
        counts = np.bincount(found.part[0], minlength=parts) + np.bincount(found.part[1], minlength=parts)
        ends = _offsets(texts)[np.concatenate([[0], np.cumsum(counts)])].tolist()
        data = _joined(texts)
        return [data[start:end] for start, end in zip(ends, ends[1:])]

    def links(self, found: Alignment) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Part, pair of ids (as one number) and how often it occurs, for all tokens that share a group.

        Where a group has one token on a side, its tokens all overlap that one.
        The other groups are few; in them each id meets each id of the other side.
        """
        groups = int(found.closes[0].sum())
        sizes = [np.bincount(g, minlength=groups) for g in found.group]
        mixed = (sizes[0] > 1) & (sizes[1] > 1)
        at_a, at_b = found.overlaps
        plain = ~mixed[found.group[0][at_a]]
        at_a, at_b = at_a[plain], at_b[plain]
        part, pair = found.part[0][at_a], found.ids[0][at_a] * self.sizes[1] + found.ids[1][at_b]
        times = np.ones(len(pair), dtype=np.int64)
        if mixed.any():
            (group_a, id_a, times_a, part_a), (group_b, id_b, times_b, _) = (
                _distinct(*(x[mixed[found.group[side]]] for x in (found.group[side], found.ids[side], found.part[side]))) for side in (0, 1))
            per_group = np.bincount(group_b, minlength=groups)
            first = np.cumsum(per_group) - per_group
            repeats = per_group[group_a]
            left = np.repeat(np.arange(len(group_a)), repeats)
            right = np.arange(len(left)) - np.repeat(np.cumsum(repeats) - repeats, repeats) + first[group_a][left]
            part = np.concatenate([part, part_a[left]])
            pair = np.concatenate([pair, id_a[left] * self.sizes[1] + id_b[right]])
            times = np.concatenate([times, times_a[left] * times_b[right]])
        return part, pair, times


def _offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(values.buffers()[1], dtype=np.int32)[values.offset:values.offset + len(values) + 1]


def _joined(values: pa.Array) -> bytes:
    """The values of a binary array made by ``take``, end to end."""
    data = values.buffers()[2]
    return data.to_pybytes()[:int(_offsets(values)[-1])] if data is not None else b""


def _contained(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the ascending ``values`` are among the ascending ``others``; both end alike."""
    return others[np.searchsorted(others, values)] == values if len(others) else np.zeros(0, dtype=bool)


def _distinct(group: np.ndarray, ids: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct ids of each group in order of groups, how often each occurs, and its part."""
    order = np.lexsort((ids, group))
    group, ids, part = group[order], ids[order], part[order]
    new = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(ids, prepend=-1) != 0))
    return group[new], ids[new], np.diff([*new, len(group)]), part[new]


def _summed(document: np.ndarray, pair: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct pairs, in order, with the sum of ``times``."""
    order = np.lexsort((pair, document))
    document, pair, times = document[order], pair[order], times[order]
    new = np.flatnonzero((np.diff(document, prepend=-1) != 0) | (np.diff(pair, prepend=-1) != 0))
    return document[new], pair[new], np.add.reduceat(times, new) if len(new) else times


class Block:
    """Documents that are aligned together and share one list of pairs."""

    def __init__(self, aligner: TokenAligner, texts: list[str | None]):
        n = len(texts)
        self.aligner = aligner
        self.figures = np.zeros((4, n), dtype=np.int64)  # tokens of either side, groups, links
        self.hashes: list = [None] * n
        self.good = np.ones(n, dtype=bool)
        self.links: list[tuple[np.ndarray, ...]] = []
        waiting, size = [], 0
        for k, text in enumerate(texts):
            for part in slices(" " + text, BATCH_CHARACTERS) if text else ():
                waiting.append((k, part))
                size += len(part)
                if size >= BATCH_CHARACTERS:
                    self._add(waiting)
                    waiting, size = [], 0
        if waiting:
            self._add(waiting)

    def _add(self, waiting: list[tuple[int, str]]) -> None:
        document = np.array([k for k, _ in waiting])
        found, good = self.aligner.align([part for _, part in waiting], document)
        self.good[document[~good]] = False
        part, pair, times = self.aligner.links(found)
        for row, side in ((0, 0), (1, 1)):
            np.add.at(self.figures[row], document, np.bincount(found.part[side], minlength=len(waiting)))
        np.add.at(self.figures[2], document[found.part[0][found.closes[0]]], 1)
        np.add.at(self.figures[3], document[part], times)
        self.links.append(_summed(document[part], pair, times))
        for k, groups in zip(document.tolist(), self.aligner.write_groups(found, len(waiting))):
            if self.hashes[k] is None:
                self.hashes[k] = sha256(groups[:-1])
            else:
                self.hashes[k].update(b";" + groups[:-1])

    def columns(self) -> tuple[list[pa.Array], np.ndarray, np.ndarray]:
        """Columns of the documents, with places in the list of pairs; the list; how many documents have each pair."""
        n = len(self.good)
        figures = np.where(self.good, self.figures, 0)
        digests = [h.hexdigest() if h and ok and tokens else "" for h, ok, tokens in zip(self.hashes, self.good, figures[0])]
        nothing = np.zeros(0, dtype=np.int64)
        document, pair, times = _summed(*(np.concatenate([nothing, *column]) for column in zip(*self.links))) if self.links else (nothing,) * 3
        keep = self.good[document]
        document, pair, times = document[keep], pair[keep], times[keep]
        pairs, place = np.unique(pair, return_inverse=True)
        ends = np.concatenate([[0], np.cumsum(np.bincount(document, minlength=n))]).astype(np.int32)

        def lists(values: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))

        return [*map(pa.array, figures), pa.array(digests, pa.string()), lists(place), lists(times)], pairs, np.bincount(place, minlength=len(pairs))


FIGURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_aligners: dict[int, TokenAligner] = {}


def _aligner(vocabulary: str, model: bytes) -> TokenAligner:
    """One aligner per worker process and pair of tokenizers."""
    key = hash((vocabulary, model))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = TokenAligner(vocabulary, model)
    return _aligners[key]


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Start and end of runs of texts of about ``BLOCK_CHARACTERS``."""
    start, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= BLOCK_CHARACTERS:
            yield start, k + 1
            start, size = k + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _align_blocks(docs: DataFrame, vocabulary: str, model: bytes, id_col: str, text_col: str) -> DataFrame:
    """One row per document, with places in its block's list of pairs, and one row per block with that list; stored."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((vocabulary, model))  # two vocabulary files, about 2 MB
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lists = "places array<int>, times array<int>, pairs array<long>, documents array<int>"
    schema = f"block long, id {known.schema['id'].dataType.simpleString()}, {FIGURES}, {lists}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(*shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in _blocks(texts):
                columns, pairs, documents = Block(aligner, texts[start:end]).columns()
                n = end - start
                empty = [pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int32()))]
                rows = pa.RecordBatch.from_arrays([pa.array([block] * n, pa.int64()), batch.column(0).slice(start, n), *columns, *empty],
                                                  names=NAMES)
                yield rows
                listed = [pa.nulls(1, c.type) for c in rows.columns]
                listed[0], listed[-2], listed[-1] = (pa.array([v], c.type) for v, c in zip((block, pairs, documents), (rows[0], rows[-2], rows[-1])))
                yield pa.RecordBatch.from_arrays(listed, names=NAMES)
                block += 1

    path = scratch_path(spark, "aligned-tokens")
    known.mapInArrow(run, schema).write.parquet(path)
    return spark.read.parquet(path)


NAMES = ["block", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "places", "times", "pairs", "documents"]


def _score(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add to a block's documents how their links do in the whole corpus."""
    count, best = np.zeros((2, pairs.num_rows), dtype=np.int64)
    place = pairs["place"].to_numpy()
    count[place], best[place] = pairs["total"].to_numpy(), pairs["best"].to_numpy()
    columns = documents.select(["places", "times"]).combine_chunks()
    places, times = (pa.concat_arrays(columns[c].chunks) if columns[c].num_chunks else pa.array([], pa.list_(pa.int32())) for c in ("places", "times"))
    at, times = places.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(places.value_lengths().to_numpy())])
    sums = [np.concatenate([[0], np.cumsum(times * column[at])])[ends] for column in (best, count)]
    found = documents.select(["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    for name, total in zip(("n_best", "count_sum"), sums):
        found = found.append_column(name, pa.array(np.diff(total)))
    return found


def link_statistics(docs: DataFrame, vocabulary: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the two tokenizers' tokens of every whole text go together, judged by the whole corpus.

    Returns ``id_col``, the numbers of tokens (n_a, n_b), groups and links
    (pairs of tokens that share a group), ``groups_sha256`` (digest of the
    groups as ``a,a|b;a|b,b``), n_best (links whose pair of ids is found in
    most documents of all pairs with that first id, ties included) and
    count_sum (documents that have the pair, summed over links).  Null and
    empty texts, and texts that either side's tokens don't restore, have no
    tokens: zeros and an empty digest.  Repeated rows are documents of their
    own; other columns are left out; an empty table gives no rows.
    """
    aligned = _align_blocks(docs, vocabulary, model, id_col, text_col)
    listed = aligned.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "found")).select(
        "block", "place", F.col("found.pairs").alias("pair"), F.col("found.documents").alias("documents"))
    second_ids = sentencepiece.SentencePieceProcessor(model_proto=model).vocab_size()
    totals = (listed.groupBy("pair").agg(F.sum("documents").alias("total"))
              .withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy(F.floor(F.col("pair") / second_ids)))))
    pairs = listed.join(totals, "pair").select(F.col("block").alias("of_block"), "place", "total", F.col("best").cast("int").alias("best"))
    documents = aligned.where("pairs IS NULL").drop("pairs", "documents")
    schema = f"id {aligned.schema['id'].dataType.simpleString()}, {FIGURES}, n_best long, count_sum long"
    return documents.groupBy("block").cogroup(pairs.groupBy("of_block")).applyInArrow(_score, schema).withColumnRenamed("id", id_col)


def align_tokens(docs: DataFrame, vocabulary: str, model: bytes, text_col: str = "text") -> DataFrame:
    """Add ``tokens_a``, ``tokens_b`` and, for each of their tokens, its group: ``groups_a``, ``groups_b``.

    Groups count from 0 in every text; tokens of one group stand for the same
    piece of text.  Texts without tokens (see ``link_statistics``) have empty
    lists.  Columns of these names are replaced; others and repeated rows stay.
    """
    names = ["tokens_a", "tokens_b", "groups_a", "groups_b"]
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    kept = docs.drop(*names)
    schema = kept.select("*", *[F.array().cast("array<int>").alias(name) for name in names]).schema

    def one(aligner: TokenAligner, text: str | None) -> list[list[int]]:
        if not text:
            return [[]] * 4
        parts = list(slices(" " + text, BATCH_CHARACTERS))
        found, good = aligner.align(parts, np.zeros(len(parts), dtype=np.int64))
        return [a.tolist() for a in (*found.ids, *found.group)] if good.all() else [[]] * 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            found = [one(aligner, text) for text in batch.column(batch.num_columns - 1).to_pylist()]
            added = [pa.array([lists[k] for lists in found], pa.list_(pa.int32())) for k in range(4)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], names=schema.names)

    return kept.select("*", docs[text_col]).mapInArrow(run, schema)
