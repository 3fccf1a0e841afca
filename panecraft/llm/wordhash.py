"""Words of many texts at once, as numpy arrays of positions and 64-bit hashes.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D. ASCII letters can be folded to lower case; other letters stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; bounds the memory of the arrays below.
SLICE_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
_M1, _M2, _M3 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass
class Words:
    """Words of ``n_docs`` texts in order; ``doc`` is the row each belongs to."""

    data: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    per_doc: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Index of each document's first word, and the total at the end."""
        return np.concatenate(([0], np.cumsum(self.per_doc)))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * _M2
    h = (h ^ (h >> np.uint64(27))) * _M3
    return h ^ (h >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES, rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut a record batch so that each part holds about ``limit`` bytes of text and at most ``rows`` rows, one at least."""
    sizes = np.array(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        upto = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, "right"))
        upto = max(min(upto, at + (rows or len(sizes))), at + 1)
        yield batch.slice(at, upto - at)
        at = upto


def text_bytes(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """A column's texts in UTF-8."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def hash_words(texts: list[bytes | None], lower: bool = True, is_space: np.ndarray = _IS_SPACE,
               with_gaps: bool = False) -> Words:
    """Find and hash the words of each text; a missing text has none.

    ``is_space`` says for each byte value whether it separates words. With
    ``with_gaps``, each word starts with the white space before it, and white
    space at a text's end is a word of its own, so that the words are the text.
    """
    texts = [t or b"" for t in texts]
    data = np.frombuffer(b" ".join(texts) + b" " * 9, np.uint8)
    inside = ~is_space[data]
    ends_of = np.cumsum([len(t) + 1 for t in texts]) if texts else np.zeros(0, np.int64)
    if not is_space[0x20]:
        inside[ends_of - 1] = False
        inside[-9:] = False
    if lower:
        data = _LOWER[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate(([0], edges))
    start, end = edges[0::2], edges[1::2]
    if with_gaps:
        begins, closes = ends_of - np.array([len(t) + 1 for t in texts], np.int64), ends_of - 1
        trailing = closes[(closes > begins) & is_space[data[closes - 1]]]
        end = np.sort(np.concatenate((end, trailing)))
        start = np.concatenate(([0], end))[:-1]
        start[np.searchsorted(end, begins[closes > begins], "right")] = begins[closes > begins]
    doc = np.repeat(np.arange(len(texts), dtype=np.int32),
                    np.diff(np.searchsorted(start, np.concatenate(([0], ends_of)))))
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    length = end - start
    h = (length.astype(np.uint64) + np.uint64(1)) * _M1
    h = mix(h ^ (eight[start] & _KEEP[np.minimum(length, 8)]))
    rest = np.flatnonzero(length > 8)
    at = 8
    while len(rest):
        h[rest] = mix((h[rest] + _M1) ^ (eight[start[rest] + at] & _KEEP[np.minimum(length[rest] - at, 8)]))
        at += 8
        rest = rest[length[rest] > at]
    return Words(data, doc, start, end, h, np.bincount(doc, minlength=len(texts)))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside one document, and each run's first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(words.doc[:n] == words.doc[size - 1:])
    h = words.hash[:n].copy()
    for k in range(1, size):
        h = h * _M1 + words.hash[k:n + k]
    return mix(h[at]), at
