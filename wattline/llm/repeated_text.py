"""Removing long byte strings that already occurred earlier in a corpus.

The suffixes of all texts are grouped by bucket-pointer refinement down to the
length that counts.  Suffixes start in buckets of equal q-grams; a bucket is
refined by the bucket identifiers found at later offsets, and identifiers made
in one round are reused in the next, so that a few rounds tell strings of 100
bytes apart.  Only buckets that still hold several suffixes go on.

Every string of ``length`` bytes is looked up through one of its q-grams, the
one with the smallest hash (its anchor), so one suffix in about forty takes
part in the first round:

1. Anchors meet in the bucket of their q-gram with the identifier of the bytes
   that all strings they stand for cover.  Equal identifiers settle those
   strings at once, and an anchor alone in its bucket is unique.
2. Where a bucket holds several identifiers, copies begin or end nearby.  Only
   there every string gets its own identifier, refined from q to 2q to 4q
   bytes, and the earliest of each bucket stays.
3. The bytes of all other strings are cut from their texts.

Every task settles what it can before sending anything, so a passage that a
third of all documents share reaches the others once per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.shingles import mix, powers, text_bytes
from wattline.session import materialize

LENGTH = 100           # bytes of the shortest repeated string that is removed
GRAM = 25              # bytes of an initial bucket; LENGTH is four times as long
PART_BYTES = 16 << 20  # text whose entries one task compares; small corpora are split further, into up to 32 parts
BATCH_BYTES = 8 << 20  # text whose entries one task holds before it sends them on
PIECE = 200_000        # bytes worked on at once; positions within fit 20 bits
STRINGS = 500_000      # single strings that one task holds before it sends them on
NO_ID = np.iinfo(np.int64).max  # stands for a null id, which counts as the last

_rng = np.random.default_rng(7)
_VALUES = _rng.integers(1, 2**64 - 1, 256, dtype=np.uint64, endpoint=True)
_BASE = 0xD1342543DE82EF95
_LOW = np.uint64((1 << 20) - 1)


class Grams:
    """Identifiers of any substring of one piece, from running sums."""

    _up = powers(_BASE, PIECE + LENGTH + 1)
    _down = powers(pow(_BASE, -1, 2**64), PIECE + LENGTH + 1)

    def __init__(self, raw: np.ndarray):
        self.total = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[raw] * self._up[:len(raw)], out=self.total[1:])

    def of(self, start, end):
        """Identifiers of the bytes from ``start`` to ``end``."""
        return mix((self.total[end] - self.total[start]) * self._down[start])


def refined(grams: Grams, starts: np.ndarray) -> np.ndarray:
    """Identifiers of the LENGTH-byte strings at ``starts``: each round joins two identifiers of the round before."""
    span = np.arange(int(starts.min()), int(starts.max()) + LENGTH - GRAM + 1)
    ids, width = grams.of(span, span + GRAM), GRAM
    while width < LENGTH:
        ids = mix(ids[:-width] * np.uint64(_BASE) + ids[width:])
        width *= 2
    return ids[starts - span[0]]


def pieces(raw: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Ranges of bytes to work on, with the offsets in them where a string of LENGTH bytes lies in one text."""
    ends = np.maximum(bounds[1:] - LENGTH + 1, bounds[:-1])
    for at in range(0, len(raw), PIECE):
        stop = min(at + PIECE, len(raw))
        texts = slice(np.searchsorted(bounds, at, side="right") - 1, np.searchsorted(bounds, stop))
        change = np.zeros(stop - at + 1, dtype=np.int32)
        np.add.at(change, np.maximum(bounds[:-1][texts], at) - at, 1)
        np.add.at(change, np.clip(ends[texts], at, stop) - at, -1)
        starts = np.flatnonzero(np.cumsum(change[:-1]) > 0)
        if len(starts):
            yield at, min(stop + LENGTH, len(raw)), starts


def find_anchors(raw: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Anchors of all LENGTH-byte strings: q-gram bucket, identifier of the bytes covered, first string and their number."""
    found: dict[str, list] = {"gram": [], "whole": [], "first": [], "n": []}
    window = LENGTH - GRAM + 1
    for at, stop, starts in pieces(raw, bounds):
        grams = Grams(raw[at:stop])
        every = np.arange(stop - at - GRAM + 1)
        bucket = grams.of(every, every + GRAM)
        least, width = bucket & ~_LOW | every.astype(np.uint64), 1
        while width * 2 <= window:  # smallest of 1, 2, 4 ... neighbours
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        anchor = (np.minimum(least[starts], least[starts + window - width]) & _LOW).astype(np.int64)
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
        first = np.flatnonzero(new)
        n = np.diff(np.append(first, len(starts)))
        low = starts[first]
        found["gram"].append(bucket[anchor[first]])
        found["whole"].append(mix(grams.of(low, low + n - 1 + LENGTH) + n.astype(np.uint64)))
        found["first"].append(low + at)
        found["n"].append(n)
    return {k: np.concatenate(v) if v else np.empty(0, dtype=np.int64) for k, v in found.items()}


def first_of_each(name: np.ndarray, doc: np.ndarray, text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by name and position, and whether each entry in it repeats an earlier one elsewhere."""
    order = np.lexsort((start, text, doc, name))
    name, doc, text, start = name[order], doc[order], text[order], start[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = name[1:] != name[:-1]
    head = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order, (doc != doc[head]) | (text != text[head]) | (start != start[head])


_MARK = {"doc": np.int64, "text": np.int64, "start": np.int32, "n": np.int32}
_ENTRY = {"name": np.uint64, "whole": np.uint64, **_MARK}
_ENTRY_SCHEMA = "part int, kind int, " + ", ".join(f"{c} binary" for c in _ENTRY)
_MARK_SCHEMA = "part int, kind int, " + ", ".join(f"{c} binary" for c in _MARK)
TO_COMPARE, REPEATED, UNCLEAR = 0, 1, 2  # kinds of entries and marks


def _pack(part: np.ndarray, parts: int, kind: int, names: dict[str, type], **columns: np.ndarray) -> pa.RecordBatch:
    """One row per part with its share of each column as bytes; columns that are not given are empty."""
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    filled = np.flatnonzero(np.diff(edges))
    arrays = [pa.array(filled, pa.int32()), pa.array(np.full(len(filled), kind), pa.int32())]
    for name, dtype in names.items():
        values = columns[name][order].astype(dtype) if name in columns else order[:0]
        arrays.append(pa.array([values[edges[p]:edges[p + 1]].tobytes() for p in filled], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, names=["part", "kind", *names])


def _unpack(rows: pd.DataFrame, kinds: dict[str, type]) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(rows[c]), dtype=t) for c, t in kinds.items()]


def _by_text(doc: np.ndarray, text: np.ndarray, parts: int) -> np.ndarray:
    return (mix(doc.astype(np.uint64) ^ text.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


class Strings:
    """The single strings of marked places, identified many places at a time."""

    def __init__(self):
        self.held, self.size = 0, 0
        self.bytes, self.places, self.ids = [], [], []

    def add(self, raw: np.ndarray, doc_id: int, text_hash: int, start: np.ndarray, n: np.ndarray) -> None:
        for first, count in zip(start.tolist(), n.tolist()):
            if self.size + count + LENGTH > PIECE:
                self._identify()
            self.bytes.append(raw[first:first + count - 1 + LENGTH])
            self.places.append((doc_id, text_hash, first, count))
            self.held += count
            self.size += count - 1 + LENGTH

    def _identify(self) -> None:
        if not self.bytes:
            return
        doc, text, first, n = np.array(self.places, dtype=np.int64).T
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        begins = np.cumsum(n - 1 + LENGTH) - (n - 1 + LENGTH)
        ids = refined(Grams(np.concatenate(self.bytes)), np.repeat(begins, n) + within)
        self.ids.append((ids, np.repeat(doc, n), np.repeat(text, n), (np.repeat(first, n) + within).astype(np.int32)))
        self.bytes, self.places, self.size = [], [], 0

    def take(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Identifiers and marks of all strings added since the last call."""
        self._identify()
        ids, *marks = (np.concatenate(c) for c in zip(*self.ids))
        self.held, self.ids = 0, []
        return ids, [*marks, np.ones(len(ids), dtype=np.int32)]


class Marks:
    """Marked strings, to be looked up by the id and the hash of their text."""

    def __init__(self, rows: pd.DataFrame):
        columns = _unpack(rows, _MARK)
        order = np.lexsort((columns[1], columns[0]))
        self.doc, self.text, self.start, self.n = (c[order] for c in columns)

    def of(self, doc_id: int, text_hash: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and numbers of the strings marked in one text."""
        low, high = np.searchsorted(self.doc, doc_id, side="left"), np.searchsorted(self.doc, doc_id, side="right")
        own = self.text[low:high]
        a, b = low + np.searchsorted(own, text_hash, side="left"), low + np.searchsorted(own, text_hash, side="right")
        return self.start[a:b], self.n[a:b]


def merged(doc: np.ndarray, text: np.ndarray, start: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
    """Marks that continue the one before them become one with it."""
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (text[1:] != text[:-1]) | (start[1:] != start[:-1] + n[:-1])
    first = np.flatnonzero(new)
    return [doc[first], text[first], start[first], np.add.reduceat(n, first) if len(first) else n]


def _entries(whole: np.ndarray, marks: list[np.ndarray], parts: int, name: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Entries to compare elsewhere, by ``name`` if there is one, and marks for those that repeat another one of this task.

    Both keep the order of the texts, in which neighbours are alike and take little room when compressed.
    """
    order, again = first_of_each(whole, *marks[:3])
    chosen = np.sort(order[~again])
    columns = dict(zip(_MARK, (c[chosen] for c in marks)), whole=whole[chosen]) | ({} if name is None else {"name": name[chosen]})
    part = (mix(columns.get("name", columns["whole"])) % np.uint64(parts)).astype(np.int64)
    yield _pack(part, parts, TO_COMPARE, _ENTRY, **columns)
    repeated = merged(*(c[np.sort(order[again])] for c in marks))
    yield _pack(_by_text(*repeated[:2], parts), parts, REPEATED, _ENTRY, **dict(zip(_MARK, repeated)))


def _settle(rows: pd.DataFrame, parts: int) -> pd.DataFrame:
    """Marks for the entries of one part: repeated ones, and those that need a closer look."""
    known = _unpack(rows[rows["kind"] == REPEATED], _MARK)
    name, whole, *marks = _unpack(rows[rows["kind"] == TO_COMPARE], _ENTRY)
    order, again = first_of_each(whole, *marks[:3])
    unclear = order[:0]
    if len(name):  # buckets with several identifiers
        first = order[~again]
        first = first[np.argsort(name[first], kind="stable")]
        a, b = name[first], whole[first]
        low = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
        size = np.diff(np.append(low, len(first)))
        unclear = np.sort(first[np.repeat(b[low] != b[low + size - 1], size)])
    out = []
    for kind, columns in ((REPEATED, known), (REPEATED, [c[np.sort(order[again])] for c in marks]), (UNCLEAR, [c[unclear] for c in marks])):
        out.append(_pack(_by_text(*columns[:2], parts), parts, kind, _MARK, **dict(zip(_MARK, columns))).to_pandas())
    return pd.concat(out)


def _parts(texts: DataFrame) -> int:
    """Number of parts for a corpus of this size."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, min(32, size // (4 << 20)), size // PART_BYTES)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in runs with about BATCH_BYTES of text each."""
    bounds = text_bytes(batch["text"])[1]
    cuts = np.unique(np.concatenate([[0], np.searchsorted(bounds, np.arange(BATCH_BYTES, bounds[-1], BATCH_BYTES)), [len(batch)]]))
    return (batch.slice(a, b - a) for a, b in zip(cuts.tolist(), cuts[1:].tolist()))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut from every text the bytes covered by a LENGTH-byte string that also starts earlier.

    ``docs`` has doc_id and text.  Earlier means in a text with a smaller
    doc_id, or before in the same text; strings are judged on the texts as
    given and never span two texts.  Returns doc_id, n_bytes, n_removed,
    n_spans (maximal runs of removed bytes) and kept (the remaining bytes).  A
    null text is empty; null ids count as the last; different texts that share
    an id, or have none, follow each other in the order of their hashes; rows that
    repeat id and text are one text and are cut alike; an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    parts = _parts(texts)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(_slices, batches)):
            raw, bounds = text_bytes(batch["text"])
            found = find_anchors(raw, bounds)
            if not len(found["first"]):
                continue
            at = np.searchsorted(bounds, found["first"], side="right") - 1
            yield from _entries(found["whole"], [batch["doc_id"].to_numpy()[at], batch["text_hash"].to_numpy()[at],
                                                 found["first"] - bounds[at], found["n"]], parts, found["gram"])

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in chain.from_iterable(map(_slices, batches)):
            packed = [packer.compress(t) for t in batch["text"].cast(pa.binary()).to_pylist()]
            part = _by_text(batch["doc_id"].to_numpy(), batch["text_hash"].to_numpy(), parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), batch["doc_id"], batch["text_hash"], pa.array(packed, pa.binary())],
                names=["part", "doc_id", "text_hash", "packed"])

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        return _settle(rows, parts)

    def look_closer(texts: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        """Entries for each single string of unclear anchors, by their own identifiers."""
        reader, rows, marked = zstandard.ZstdDecompressor(), [], Marks(marks)
        found = Strings()
        texts = texts.drop_duplicates(["doc_id", "text_hash"])
        for doc_id, text_hash, packed in zip(texts["doc_id"], texts["text_hash"], texts["packed"]):
            start, n = marked.of(doc_id, text_hash)
            if len(start):
                found.add(np.frombuffer(reader.decompress(packed), dtype=np.uint8), doc_id, text_hash, start, n)
            if found.held > STRINGS:
                rows += [e.to_pandas() for e in _entries(*found.take(), parts)]
        if found.held:
            rows += [e.to_pandas() for e in _entries(*found.take(), parts)]
        return pd.concat(rows) if rows else pd.DataFrame(columns=["part", "kind", *_ENTRY])

    def cut(texts: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        reader, out, marked = zstandard.ZstdDecompressor(), [], Marks(marks)
        for doc_id, text_hash, packed in zip(texts["doc_id"], texts["text_hash"], texts["packed"]):
            raw = np.frombuffer(reader.decompress(packed), dtype=np.uint8)
            start, n = marked.of(doc_id, text_hash)
            change = np.zeros(len(raw) + 1, dtype=np.int32)
            np.add.at(change, start, 1)
            np.add.at(change, start + n - 1 + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((None if doc_id == NO_ID else doc_id, len(raw), int(gone.sum()), spans, raw[~gone].tobytes()))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})

    packed = texts.mapInArrow(compress, "part int, doc_id long, text_hash long, packed binary")
    marks = materialize(texts.mapInArrow(anchors, _ENTRY_SCHEMA).groupBy("part").applyInPandas(settle, _MARK_SCHEMA))
    singles = (packed.groupBy("part").cogroup(marks.where(F.col("kind") == UNCLEAR).groupBy("part"))
               .applyInPandas(look_closer, _ENTRY_SCHEMA).groupBy("part").applyInPandas(settle, _MARK_SCHEMA))
    repeated = marks.union(singles).where(F.col("kind") == REPEATED)
    return (packed.groupBy("part").cogroup(repeated.groupBy("part"))
            .applyInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
