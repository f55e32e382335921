"""Word shingles of many texts at once, as sorted arrays of 64-bit hashes.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
A text's set holds its distinct five-word shingles; a shorter text has its
whole word sequence as the only shingle, and a text without words has none.
All arithmetic is on numpy arrays of a few megabytes, never per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WIDTH = 5
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CASED_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE = _CASED_BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLACE = mix(np.arange(1000, 1000 + WIDTH, dtype=np.uint64)) | np.uint64(1)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand and kept per process."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def word_hashes(texts: Sequence[bytes], cased: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the index of each word's text; A-Z count as a-z unless ``cased``."""
    joined = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    blank = _SPACE[joined]
    edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if not blank[0]:
        edge = np.concatenate([[0], edge])
    start, end = edge[0::2], edge[1::2]
    up, down = _Powers.of(len(joined) + 1)
    total = np.zeros(len(joined) + 1, dtype=np.uint64)
    np.cumsum((_CASED_BYTE if cased else _BYTE)[joined] * up[: len(joined)], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    firsts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    return hashes, np.searchsorted(firsts, start, side="right") - 1


def chunks(texts: Sequence[bytes]) -> Iterator[tuple[int, int]]:
    """Cuts the texts into spans of some ``CHUNK_BYTES``; a longer text is a span of its own."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        if i > first and size + len(t) > CHUNK_BYTES:
            yield first, i
            first, size = i, 0
        size += len(t) + 1
    if first < len(texts):
        yield first, len(texts)


def shingle_sets(texts: Sequence[bytes | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text (None counts as empty)."""
    texts = [t or b"" for t in texts]
    for lo, hi in chunks(texts):
        words, owner = word_hashes(texts[lo:hi])
        counts = np.bincount(owner, minlength=hi - lo)
        ends = np.cumsum(counts)
        width = max(0, len(words) - WIDTH + 1)
        rolled = np.zeros(width, dtype=np.uint64)
        for k in range(WIDTH):
            rolled += words[k : k + width] * _PLACE[k]
        rolled = mix(rolled)
        for n, end in zip(counts.tolist(), ends.tolist()):
            if n >= WIDTH:
                s = np.sort(rolled[end - n : end - WIDTH + 1])
                keep = np.ones(len(s), dtype=bool)
                np.not_equal(s[1:], s[:-1], out=keep[1:])
                yield s[keep]
            elif n:
                short = (words[end - n : end] * _PLACE[:n]).sum(dtype=np.uint64) + np.uint64(n)
                yield mix(np.array([short], dtype=np.uint64))
            else:
                yield np.empty(0, dtype=np.uint64)


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """How many hashes two sorted distinct arrays share."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())
