"""Words and word shingles of whole texts as 64-bit hashes, an Arrow column at a time.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased.  A text's shingles are its
distinct runs of ``width`` words; a text with fewer words has its whole word
sequence as its only shingle, and a text without words has none.

Hashing is vectorised over the column's own buffer: every byte contributes a
random 64-bit value times a power of an odd base, so a running sum gives the
hash of every word without a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20  # bytes hashed at once, which bounds the working arrays

_random = np.random.default_rng(20_260_202)
_BYTE_VALUES = _random.integers(1, 2**64 - 1, 256, dtype=np.uint64, endpoint=True)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15 | 1


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.ones(n, dtype=np.uint64)
    done = 1
    with np.errstate(over="ignore"):
        while done < n:
            step = np.uint64(pow(base, done, 2**64))
            more = min(done, n - done)
            out[done:done + more] = out[:more] * step
            done += more
    return out


_POWERS = powers(_BASE, PIECE_BYTES + 1)
_INVERSES = powers(pow(_BASE, -1, 2**64), PIECE_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its n + 1 offsets into them; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return raw[bounds[0]:bounds[-1]] if len(column) else raw[:0], bounds - bounds[0]


def _hash_piece(raw: np.ndarray, first_of_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words of ``raw``; a word also starts at each given offset."""
    word = ~_IS_SPACE[raw]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    begins[first_of_text] = word[first_of_text]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.empty(0, dtype=np.uint64)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * word * _POWERS[:len(raw)], out=total[1:])
    ends = np.append(starts[1:], len(raw))
    return starts, mix((total[ends] - total[starts]) * _INVERSES[starts])


def _hash_long_word(raw: np.ndarray) -> np.ndarray:
    """The hash of one word of any length."""
    total = np.zeros(1, dtype=np.uint64)
    for at in range(0, len(raw), PIECE_BYTES):
        part = raw[at:at + PIECE_BYTES]
        total += np.sum(_BYTE_VALUES[part] * _POWERS[:len(part)], keepdims=True) * np.uint64(pow(_BASE, at, 2**64))
    return mix(total)


def word_hashes(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the n + 1 bounds of each text's words among them."""
    hashes, counts = [], np.zeros(len(bounds), dtype=np.int64)
    at, end = 0, len(raw)
    while at < end:
        stop = min(at + PIECE_BYTES, end)
        if stop < end:  # cut before a word, so that no word is split
            spaces = np.flatnonzero(_IS_SPACE[raw[at:stop]])
            inner = bounds[(bounds > at) & (bounds <= stop)]
            cut = max(at + spaces[-1] + 1 if len(spaces) else 0, inner[-1] if len(inner) else 0)
            if not cut:  # one word longer than a piece
                text_end = int(bounds[np.searchsorted(bounds, at, side="right")])
                spaces = np.flatnonzero(_IS_SPACE[raw[at:text_end]])
                stop = at + int(spaces[0]) if len(spaces) else text_end
                hashes.append(_hash_long_word(raw[at:stop]))
                counts[np.searchsorted(bounds, at, side="right")] += 1
                at = stop
                continue
            stop = int(cut)
        firsts = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, stop)] - at
        starts, found = _hash_piece(raw[at:stop], firsts)
        hashes.append(found)
        owner = np.searchsorted(bounds, starts + at, side="right") - 1
        counts[1:] += np.bincount(owner, minlength=len(bounds) - 1)[:len(bounds) - 1]
        at = stop
    return (np.concatenate(hashes) if hashes else np.empty(0, dtype=np.uint64)), np.cumsum(counts)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text of the column, its distinct shingle hashes in ascending order."""
    raw, bounds = text_bytes(column)
    first = 0
    while first < len(column):  # a few texts at a time, to bound the working arrays
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + 4 * PIECE_BYTES, side="right")) - 1)
        last = min(last, len(column))
        part = bounds[first:last + 1]
        words, of = word_hashes(raw[part[0]:part[-1]], part - part[0])
        n = len(words) - width + 1
        runs = np.zeros(max(n, 0), dtype=np.uint64)
        for k in range(width):
            if n > 0:
                runs += words[k:k + n] * np.uint64(pow(_BASE, k + 1, 2**64))
        runs = mix(runs)
        for i in range(last - first):
            a, b = of[i], of[i + 1]
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            elif b > a:
                order = np.array([pow(_BASE, k + 1, 2**64) for k in range(b - a)], dtype=np.uint64)
                yield mix(np.array([np.sum(words[a:b] * order) + np.uint64(b - a)], dtype=np.uint64))
            else:
                yield np.empty(0, dtype=np.uint64)
        first = last
