"""Vectorized word and shingle hashing over Arrow string columns.

Words are the runs of bytes other than ASCII white space (space and 0x09 to
0x0D).  All texts of a batch are processed at once on the UTF-8 bytes, with no
Python object per word: a prefix sum of position-weighted byte codes gives the
hash of any byte range in constant time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PIECE = 1 << 22  # bytes per block, so that temporaries stay small


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _PIECE + 1), _powers(_INVERSE, _PIECE + 1)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text begins (one entry more than texts); null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return raw[ends[0]: ends[-1]], ends - ends[0]


def word_hashes(texts: pa.Array | pa.ChunkedArray, lower: bool = False,
                spaces: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words begin.

    The second array has one entry more than there are texts.  ``lower`` folds
    A-Z.  ``spaces`` says for each byte value whether it separates words.
    """
    raw, ends = text_bytes(texts)
    gap = np.ones(len(raw) + 2, dtype=bool)
    gap[1:-1] = spaces[raw]
    first = ~gap[1:-1] & gap[:-2]
    last = ~gap[1:-1] & gap[2:]
    inner = ends[1:-1]
    inner = inner[(inner > 0) & (inner < len(raw))]
    first[inner] = ~gap[inner + 1]
    last[inner - 1] = ~gap[inner]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):  # whole words, as many as fit a block
        begin = start[at]
        to = max(at + 1, int(np.searchsorted(stop, begin + _PIECE, side="right")))
        block = raw[begin: stop[to - 1]]
        up, down = (_UP, _DOWN) if len(block) <= _PIECE else (_powers(_BASE, len(block) + 1), _powers(_INVERSE, len(block) + 1))
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_CODES[_LOWER[block] if lower else block] * up[: len(block)], out=sums[1:])
        s, e = start[at:to] - begin, stop[at:to] - begin
        hashes[at:to] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        at = to
    return mix(hashes), np.searchsorted(start, ends)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words; texts must be cut apart by the caller."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        out *= np.uint64(_BASE)
        out += words[i: i + n]
    return mix(out)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int, lower: bool = True):
    """Yield each text's sorted distinct shingle hashes.

    A text with fewer than ``width`` words is one shingle of all its words;
    without words the set is empty.
    """
    words, bounds = word_hashes(texts, lower)
    all_shingles = shingle_hashes(words, width)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            part = np.sort(all_shingles[a: b - width + 1])
            yield part[np.concatenate(([True], part[1:] != part[:-1]))]
        else:
            yield shingle_hashes(words[a:b], b - a) if b > a else np.empty(0, np.uint64)
