"""Find licence notices in texts by the Dice coefficient over word bigrams.

Notices and complete licence texts are compared, without case and punctuation,
with every line, every paragraph (lines without an empty one between them) and
every run of words about as long as the template, wherever it begins. Of
licences that claim the same stretch of a text, the best match is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panecraft.sources.tables import read_table

from .wordhash import Words, hash_words, text_bytes, text_slices, windows
from .workers import ship_package

THRESHOLD = 0.8
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


#: Typographic quotes, dashes and spaces in UTF-8; they separate words like their ASCII forms.
_TYPOGRAPHIC = re.compile(rb"\xe2\x80[\x80-\xbf]|\xc2[\xa0\xab\xbb]")
#: Places of a text under which accepted stretches are looked up.
CELL = 64
#: Lengths of the compared runs of words, as shares of the template's.
LENGTHS = (0.8, 1.0, 1.25)


@lru_cache(maxsize=1)
def templates() -> tuple[list[str], list[np.ndarray], list[int]]:
    """Licence ids, each template's distinct bigrams, and how many it has with repeats."""
    lines = (files("panecraft.llm") / "licence_texts.txt").read_text("utf-8").splitlines()
    names, texts = zip(*(line.split(": ", 1) for line in lines if line))
    words = hash_words([t.encode() for t in texts], is_space=_BETWEEN)
    pairs, at = windows(words, 2)
    own = [pairs[words.doc[at] == k] for k in range(len(texts))]
    return list(names), [np.unique(p) for p in own], [len(p) for p in own]


@lru_cache(maxsize=1)
def _members() -> tuple[np.ndarray, np.ndarray]:
    """Every template bigram in order, and for each which templates have it."""
    wanted = templates()[1]
    every = np.unique(np.concatenate(wanted))
    return every, np.stack([np.isin(every, t) for t in wanted], axis=1)


def _stretches(words: Words) -> Iterator[np.ndarray]:
    """Number of the line, then of the paragraph, of every word."""
    breaks = words.data == 10
    line = np.cumsum(breaks)
    at = np.flatnonzero(breaks)
    # A paragraph ends where only white space lies between two line ends.
    full = np.concatenate(([0], np.cumsum((words.data > 32) & ~breaks)))
    empty = np.zeros(len(breaks), np.int64)
    if len(at) > 1:
        empty[at[1:]] = full[at[1:]] == full[at[:-1] + 1]
    for numbers in (line, np.cumsum(empty)):
        yield numbers[words.start] + words.doc.astype(np.int64) * (len(breaks) + 1)


def _earlier(pairs: np.ndarray) -> np.ndarray:
    """Where each bigram last stood before, or -1."""
    order = np.argsort(pairs, kind="stable")
    same = pairs[order[1:]] == pairs[order[:-1]]
    earlier = np.full(len(pairs), -1)
    earlier[order[1:][same]] = order[:-1][same]
    return earlier


def _in_runs(which: np.ndarray, earlier: np.ndarray, width: int) -> np.ndarray:
    """Distinct bigrams among ``which`` in the run of ``width`` bigrams from each place."""
    n, at = len(which), np.flatnonzero(which)
    begin = np.maximum(np.maximum(earlier[at], at - width) + 1, 0)
    return np.cumsum(np.bincount(begin, minlength=n + 1) - np.bincount(at + 1, minlength=n + 1))[:n - width + 1]


def _matches(pairs: np.ndarray, owners: list[tuple[np.ndarray, np.ndarray]], options: list[int], threshold: float) -> list[tuple[int, float]]:
    """Template and coefficient of the best match of each stretch of one text."""
    _, wanted, lengths = templates()
    n, earlier = len(pairs), _earlier(pairs)
    everything = np.ones(n, bool)
    parts = []
    for own, inside in owners:
        starts = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        ends = np.append(starts[1:], n)
        parts.append((starts, ends, inside & (earlier < np.repeat(starts, ends - starts))))
    rows = []
    for k in options:
        member, size = np.isin(pairs, wanted[k]), len(wanted[k])
        tried = [(starts, ends, np.add.reduceat((new & member).astype(np.int64), starts), np.add.reduceat(new.astype(np.int64), starts))
                 for starts, ends, new in parts]
        for width in sorted({min(n, round(lengths[k] * share)) for share in LENGTHS}):
            starts = np.arange(n - width + 1)
            tried.append((starts, starts + width, _in_runs(member, earlier, width), _in_runs(everything, earlier, width)))
        for starts, ends, common, total in tried:
            dice = 2 * common / (total + size)
            good = dice >= threshold
            rows.append(np.stack([common[good] * dice[good], dice[good], starts[good], ends[good], np.full(good.sum(), k)]))
    found, best = np.concatenate(rows, axis=1), []
    taken: dict[int, list[tuple[float, float]]] = {}
    for _, dice, start, end, k in found[:, np.argsort(-found[0], kind="stable")].T.tolist():
        cells = range(int(start) // CELL, int(end - 1) // CELL + 1)
        # A match counts unless it shares more than half of either stretch with a better one.
        if all(2 * (min(e, end) - max(s, start)) <= min(e - s, end - start) for c in cells for s, e in taken.get(c, ())):
            best.append((int(k), dice))
            for c in cells:
                taken.setdefault(c, []).append((start, end))
    return best


def find_notices(texts: list[bytes | None], threshold: float = THRESHOLD) -> dict[tuple[int, str], float]:
    """Best coefficient of each licence in each text, where it reaches the threshold."""
    names, wanted, _ = templates()
    every, members = _members()
    words = hash_words([_TYPOGRAPHIC.sub(b" ", t or b"") for t in texts], is_space=_BETWEEN)
    pairs, at = windows(words, 2)
    best: dict[tuple[int, str], float] = {}
    if not len(pairs):
        return best
    doc = words.doc[at].astype(np.int64)
    place = np.minimum(np.searchsorted(every, pairs), len(every) - 1)
    known = every[place] == pairs
    held = np.unique(doc[known] * len(every) + place[known])
    if not len(held):
        return best
    # A text without enough of a template's bigrams cannot reach the threshold anywhere.
    holder = held // len(every)
    first = np.flatnonzero(np.concatenate(([True], holder[1:] != holder[:-1])))
    hits = np.add.reduceat(members[held % len(every)], first, axis=0, dtype=np.int64)
    possible = hits * (2 - threshold) >= threshold * np.array([len(t) for t in wanted]) - 1e-9
    stretches = [(s[at], s[at] == s[at + 1]) for s in _stretches(words)]
    for row in np.flatnonzero(possible.any(axis=1)).tolist():
        d = int(holder[first[row]])
        own = slice(*np.searchsorted(doc, [d, d + 1]))
        for k, dice in _matches(pairs[own], [(s[own], i[own]) for s, i in stretches], np.flatnonzero(possible[row]).tolist(), threshold):
            best[d, names[k]] = max(dice, best.get((d, names[k]), 0))
    return best


def scan_licences(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each licence found in each row's text: ``doc_id``, ``licence`` and ``dice``.

    Missing and empty texts have none; repeated rows are reported each; a row
    without an id keeps a null id. Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch, "text"):
                found = sorted(find_notices(text_bytes(some, "text"), threshold).items())
                ids = some.column("doc_id").to_pylist()
                yield pa.record_batch([pa.array([ids[d] for (d, _), _ in found], pa.int64()),
                                       pa.array([n for (_, n), _ in found], pa.string()),
                                       pa.array([x for _, x in found], pa.float64())], ["doc_id", "licence", "dice"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        scan, "doc_id long, licence string, dice double")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in each document."""
    return scan_licences(read_table(spark, data_dir, "documents"))
