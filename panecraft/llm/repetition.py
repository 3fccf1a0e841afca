"""Text quality rules: size, repeated windows, and long repeats found with a suffix array.

The suffix array is built over a document's words by prefix doubling, many
documents at a time; suffixes of different documents never share a prefix.
Neighbours in it give, for each word, the longest stretch from there that
occurs elsewhere in the same document, overlapping or not.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panecraft.sources.tables import read_table

from .wordhash import Words, hash_words, mix, text_bytes, text_slices
from .workers import ship_package

#: Fewest words of a text, and the most of them in 3-word windows that occur again, in percent.
MIN_WORDS, MAX_WINDOW_PERCENT, WINDOW = 50, 50, 3
#: A repeat counts from this many words on.
REPEAT_WORDS = 12
#: Most words inside repeats, and in the longest one, in percent of the text.
MAX_COVERED_PERCENT, MAX_LONGEST_PERCENT = 30, 20

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SPACES = b" \t\r\x0b\x0c"

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "covered_words long, longest_repeat long, base_failed boolean, kept boolean")


def longest_repeats(words: Words) -> np.ndarray:
    """For each word, how many words from it on also occur from another word of its document."""
    n = len(words.hash)
    left = np.repeat(words.first[1:], words.per_doc) - np.arange(n)  # words to the document's end
    _, rank = np.unique(mix(words.hash ^ mix(words.doc.astype(np.uint64) + np.uint64(1))), return_inverse=True)
    rank = rank.astype(np.int64)
    levels, width = [], 1
    order = np.argsort(rank, kind="stable")
    firsts = np.flatnonzero(np.concatenate(([True], rank[order][1:] != rank[order][:-1]))) if n else order
    rank[order] = np.repeat(firsts, np.diff(np.append(firsts, n)))  # a group is named by its place in the array
    active = np.arange(n)
    while True:
        levels.append(rank.copy())
        held = rank[order[active]]
        shared = np.concatenate((held[1:] == held[:-1], [False])) if len(held) else held.astype(bool)
        active = active[shared | np.concatenate(([False], shared[:-1]))] if len(held) else active
        if not len(active):
            break
        at = order[active]
        ahead = np.where(left[at] > width, rank[np.minimum(at + width, n - 1)], -1)
        new = np.argsort(rank[at] * (n + 1) + ahead + 1, kind="stable")
        at, ahead = at[new], ahead[new]
        order[active] = at
        group = rank[at]
        starts = np.flatnonzero(np.concatenate(([True], (group[1:] != group[:-1]) | (ahead[1:] != ahead[:-1]))))
        rank[at] = np.repeat(active[starts], np.diff(np.append(starts, len(at))))
        width *= 2
    common = np.zeros(max(n - 1, 0), np.int64)  # longest common prefix of neighbours in the array
    a, b = order[:-1], order[1:]
    pairs = np.flatnonzero(levels[0][a] == levels[0][b])
    a, b = a[pairs], b[pairs]
    length = np.zeros(len(pairs), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + length, b + length
        fits = (length < left[a]) & (length < left[b])
        same = fits & (levels[k][np.minimum(x, n - 1)] == levels[k][np.minimum(y, n - 1)])
        length[same] += 1 << k
    common[pairs] = length
    repeat = np.zeros(n, np.int64)
    repeat[order[:-1]] = common
    repeat[order[1:]] = np.maximum(repeat[order[1:]], common)
    return repeat


def covered(words: Words, length: np.ndarray) -> np.ndarray:
    """Words of each document inside the union of stretches of ``length`` from each word."""
    n = len(length)
    at = np.flatnonzero(length)
    steps = np.bincount(at, minlength=n + 1) - np.bincount(at + length[at], minlength=n + 1)
    inside = np.cumsum(steps)[:n] > 0
    return np.bincount(words.doc[inside], minlength=len(words.per_doc))


def measure(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """All counts of ``text_rules`` for some texts."""
    texts = [t or b"" for t in texts]
    words = hash_words(texts, lower=False)
    repeat = longest_repeats(words)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, words.doc, repeat)
    chars, symbols, lines = [], [], []
    for text in texts:
        plain = np.frombuffer(text, np.uint8)
        symbols.append(np.count_nonzero(_SYMBOL[plain]))
        chars.append(np.count_nonzero((plain & 0xC0) != 0x80) - np.count_nonzero((plain == 0x20) | ((plain > 8) & (plain < 14))))
        full = [line for line in text.split(b"\n") if line.strip(_SPACES)]
        lines.append(len(full) - len(set(full)))
    return {"n_words": words.per_doc, "word_chars": np.array(chars, np.int64), "n_symbols": np.array(symbols, np.int64),
            "n_dup_lines": np.array(lines, np.int64),
            "n_repeat_words": covered(words, np.where(repeat >= WINDOW, WINDOW, 0)),
            "covered_words": covered(words, np.where(repeat >= REPEAT_WORDS, repeat, 0)), "longest_repeat": longest}


def _rules(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in text_slices(batch, "text"):
            m = measure(text_bytes(some, "text"))
            n, longest = m["n_words"], np.where(m["longest_repeat"] >= REPEAT_WORDS, m["longest_repeat"], 0)
            failed = (n < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_WINDOW_PERCENT * n)
            kept = ~failed & (100 * m["covered_words"] <= MAX_COVERED_PERCENT * n) & (100 * longest <= MAX_LONGEST_PERCENT * n)
            yield pa.record_batch({"doc_id": some.column("doc_id"), **m, "base_failed": failed, "kept": kept})


def text_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every text and say whether to keep it; a row for each input row.

    ``base_failed``: under 50 words, or over half of them in 3-word windows
    that occur again. ``kept``: not failed, at most 30 % of the words inside
    repeats of 12 words or more, and none of these longer than 20 % of the text.
    Missing and empty texts fail. Other columns are ignored. A task needs about
    200 bytes for each word of its longest text.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(_rules, SCHEMA)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return text_rules(read_table(spark, data_dir, "documents"))


def passing_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text passes the rules, all columns as they are."""
    ship_package(docs.sparkSession)
    place = docs.columns.index(text_col)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch, place):
                rows = pa.record_batch({"doc_id": pa.nulls(len(some), pa.int64()), "text": some.column(place)})
                yield some.filter(pa.chunked_array([r.column("kept") for r in _rules([rows])]).combine_chunks())

    return docs.mapInArrow(keep, docs.schema)
