"""Token ids of whole texts, encoding each distinct stretch of text once per worker.

Both supported vocabularies split a text into words before merging, so a text
may be cut wherever no word can span: its ids are those of its parts in a row.
Parts repeat, so each worker keeps the ids of those it has seen.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import batched

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from .wordhash import hash_words

#: Parts kept per worker; beyond this it starts afresh.
KEPT_PARTS = 500_000
#: Text bytes looked up at once; the arrays for that take some twenty times as much.
GROUP_BYTES = 1 << 18
#: Words merged in one call; the library needs several hundred bytes for each until it returns.
MERGED_WORDS = 1024

# The words that a byte-level vocabulary merges within, for ASCII text.
_ASCII_WORDS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
# The same for a lower-casing vocabulary that drops white space.
_ASCII_LOWER_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)
# Letters of western European words; every Unicode version agrees on these.
_PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Other white space beside the ASCII kind: a run that must not be cut between them.
_MIXED_SPACES = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000][ \t-\r]")


def _byte_letters() -> list[str]:
    """How byte-level vocabularies write each byte: printable ones as themselves, the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


_BYTE_LETTERS = dict(enumerate(_byte_letters()))


class TextEncoder:
    """Encodes texts with the vocabulary in a ``tokenizers`` JSON file, without adding special tokens."""

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        # The merging step alone, for parts that are a single word already.
        self.merge = Tokenizer(self.full.model)
        added = [re.escape(t.content) for t in self.full.get_added_tokens_decoder().values()]
        # Such a token is one id wherever it stands, across words too.
        self.added = re.compile("|".join(added) or "(?!)", re.IGNORECASE)
        split = self.full.pre_tokenizer
        self.spaced = isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space
        self.lower = (getattr(self.full.model, "end_of_word_suffix", None) == "</w>"
                      and "Lowercase" in repr(self.full.normalizer))
        self.words = _ASCII_LOWER_WORDS if self.lower else _ASCII_WORDS
        self._forget()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each whole text as unsigned 32-bit integers; a missing or empty text has none."""
        out: list[np.ndarray] = []
        group: list[bytes] = []
        size = 0
        for text in texts:
            text = text or ""
            if not (self.spaced or self.lower) or _MIXED_SPACES.search(text) or self.added.search(text):
                out += self._group(group)
                group, size = [], 0
                out.append(np.array(self.full.encode(text, add_special_tokens=False).ids, np.uint32))
                continue
            group.append(text.encode())
            size += len(group[-1])
            if size >= GROUP_BYTES:
                out += self._group(group)
                group, size = [], 0
        return out + self._group(group)

    def _group(self, texts: list[bytes]) -> list[np.ndarray]:
        if not texts:
            return []
        parts = hash_words(texts, lower=self.lower, with_gaps=not self.lower)
        distinct, which = np.unique(parts.hash, return_inverse=True)
        if len(self.keys) > KEPT_PARTS:
            self._forget()
        at = np.searchsorted(self.keys, distinct)
        new = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] != distinct)
        if len(new):
            one = np.empty(len(distinct), np.int64)
            one[which] = np.arange(len(which))
            one = one[new]
            data = parts.data.tobytes()
            ids = self._learn([data[a:b].decode() for a, b in zip(parts.start[one].tolist(), parts.end[one].tolist())])
            self._keep(at[new], distinct[new], ids)
            at = np.searchsorted(self.keys, distinct)
        start, length = self.start[at][which], self.size[at][which]
        end = np.cumsum(length)
        total = int(end[-1]) if len(end) else 0
        text_ids = self.ids[np.repeat(start - end + length, length) + np.arange(total)]
        return np.split(text_ids, np.concatenate(([0], end))[parts.first[1:-1]])

    def _forget(self) -> None:
        """Start with no part but one that no hash stands for in practice."""
        self.keys, self.ids, self.used = np.zeros(1, np.uint64), np.zeros(1 << 16, np.uint32), 0
        self.start, self.size = np.zeros(1, np.int64), np.zeros(1, np.int64)

    def _keep(self, at: np.ndarray, keys: np.ndarray, ids: list[bytes]) -> None:
        """Add parts at their places among the sorted keys, and their ids behind those kept so far."""
        size = np.array([len(x) for x in ids], np.int64) // 4
        more, first = np.frombuffer(b"".join(ids), np.uint32), self.used
        self.used += len(more)
        if self.used > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros(max(len(self.ids) // 2, len(more)), np.uint32)))
        self.ids[first:self.used] = more
        self.keys = np.insert(self.keys, at, keys)
        self.start = np.insert(self.start, at, first + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)

    def _learn(self, parts: list[str]) -> list[bytes]:
        """Encode parts not seen before, all their single words in one call."""
        ids: dict[str, bytes] = {}
        single, split, other = [], {}, []
        plain = _PLAIN_WORD.fullmatch
        for part in parts:
            if plain(part) and (not self.lower or part == part.lower()):
                single.append(part)
            elif part.isascii() and "\0" not in part:
                split[part] = self.words.findall(part)
            else:
                other.append(part)
        for words in batched({w for found in split.values() for w in found}.union(single), MERGED_WORDS):
            written = "\0".join(words).encode().decode("latin-1").translate(_BYTE_LETTERS).split(_BYTE_LETTERS[0])
            found = self.merge.encode(written, is_pretokenized=True, add_special_tokens=False)
            packed = array("I", found.ids).tobytes()
            ends = (np.bincount(np.array(found.word_ids, np.int64), minlength=len(words)).cumsum() * 4).tolist()
            ids |= {word: packed[a:b] for word, a, b in zip(words, [0, *ends], ends)}
        for part, found in split.items():
            ids[part] = b"".join([ids[w] for w in found])
        for some in batched(other, MERGED_WORDS):
            for part, found in zip(some, self.full.encode_batch_fast(list(some), add_special_tokens=False)):
                ids[part] = array("I", found.ids).tobytes()
        return [ids[part] for part in parts]


@lru_cache(maxsize=4)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for one vocabulary file."""
    # Spark runs a task on every core already; the tokenizers' own threads would each keep memory of their own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)
