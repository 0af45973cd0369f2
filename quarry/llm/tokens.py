"""Encode whole texts with a tokenizer file, each distinct word once.

No token of the supported tokenizers crosses a single space or line break
between two other characters, so a text's ids are the ids of its words in
order.  Words already seen are looked up; only new ones go through the
tokenizer, many at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np

_CUT = re.compile(r"(?<=\S)(?= \S)")
_WORDS = 1_500_000  # words remembered by each worker process


class _Places(dict):
    """A place for each word in order of first use; ``fresh`` lists words that have only just got theirs."""

    def __init__(self):
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        at = self[word] = len(self)
        self.fresh.append(word)
        return at


class WordEncoder:
    """Token ids of texts under the tokenizer in ``path``, without special tokens.

    Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        alone = self._plain(["a"])[0]
        self._mark = None
        for mark in ("\n", " 0 "):  # a text that is one token wherever it stands between words
            ids = self._plain([mark])[0]
            if len(ids) == 1 and self._plain([f"a{mark}a"])[0] == [*alone, *ids, *alone]:
                self._mark = mark, ids[0]
        self._clear()

    def _clear(self) -> None:
        self._index, self._used = _Places(), 0
        self._ids = np.empty(1 << 16, np.uint32)
        self._starts, self._lengths = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, words: list[str], first: int) -> None:
        """Encode new words, whose places begin at ``first``, and remember their ids."""
        if first + len(words) > len(self._starts):
            self._starts, self._lengths = (np.resize(a, 2 * (first + len(words))) for a in (self._starts, self._lengths))
        mark, mark_id = self._mark or ("", -1)
        sign = mark.strip() or mark

        def joins(word: str) -> bool:
            # White space other than one leading space could merge with the mark beside it.
            parts = word.split()
            return bool(mark) and sign not in word and len(parts) == 1 and word in (parts[0], " " + parts[0])

        rest = [i for i, w in enumerate(words) if joins(w)]
        odd = sorted(set(range(len(words))).difference(rest))
        if odd:
            found = self._plain([words[i] for i in odd])
            self._store(first + np.array(odd), np.fromiter(chain.from_iterable(found), np.uint32),
                        np.fromiter(map(len, found), np.int64, len(found)))
        for i in range(0, len(rest), 200):
            part = rest[i: i + 200]
            ids = np.array(self._plain([mark.join([words[j] for j in part]) + mark])[0], np.uint32)
            marks = np.flatnonzero(ids == mark_id)
            self._store(first + np.array(part), ids[ids != mark_id], np.diff(marks, prepend=-1) - 1)

    def _store(self, places: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        n, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, 2 * self._used)
        self._ids[n: self._used] = ids
        self._starts[places], self._lengths[places] = n + np.cumsum(lengths) - lengths, lengths

    @staticmethod
    def _pieces(text: str) -> list[str]:
        words = text.split()
        if len("".join(words)) + len(words) - 1 == len(text) == len(text.replace("\0", "")) and (
                text.count(" ") + text.count("\n") == len(words) - 1):
            return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
        return _CUT.split(text) if text else []  # other white space stays inside its piece

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after the other, and where each text's ids begin (one entry more than texts)."""
        pieces = [self._pieces(text or "") for text in texts]
        if len(self._index) > _WORDS:
            self._clear()
        known = len(self._index)
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        at = np.fromiter(map(self._index.__getitem__, chain.from_iterable(pieces)), np.int64, int(counts.sum()))
        fresh, self._index.fresh = self._index.fresh, []
        self._add(fresh, known)
        starts, lengths = self._starts[at], self._lengths[at]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        ids = self._ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)]
        return ids, ends[np.concatenate(([0], np.cumsum(counts)))]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This process's encoder for the tokenizer file ``path``."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
