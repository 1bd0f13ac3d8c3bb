"""Vectorised hashing of words and word n-grams over batches of texts.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return); A-Z are
lower-cased, other characters stay as they are. Whole batches are hashed with
array operations on their UTF-8 bytes, so the cost per word is a few
nanoseconds and no word ever becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers; the byte table and all hashes derive from them.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))

#: Bytes hashed at once; a longer single text forms a batch of its own.
BATCH_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser that spreads every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * _MIX[0]
    x = x ^ (x >> np.uint64(33))
    x = x * _MIX[1]
    return x ^ (x >> np.uint64(33))


_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Every ASCII character but letters separates words.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_VALUES = mix((_LOWER.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return self.up, self.down


_POWERS = _Powers()


class HashedWords:
    """The words of a list of texts, ready to be hashed whole or by prefix."""

    def __init__(self, texts: list[str | None], separators: np.ndarray = _SPACE) -> None:
        data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        raw = np.frombuffer(b"\n".join(data) + b"\n", np.uint8)
        space = separators[raw]
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            edge = np.concatenate(([0], edge))
        self.starts, self.ends = edge[0::2], edge[1::2]
        up, self._down = _POWERS.get(len(raw) + 1)
        self._sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[raw] * up[: len(raw)], out=self._sums[1:])
        #: Position of the first word of each text, and one more for the end.
        text_ends = np.cumsum([len(d) + 1 for d in data])
        self.bounds = np.concatenate(([0], np.searchsorted(self.starts, text_ends)))

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Hash of every word, or of its first ``prefix`` bytes."""
        ends = self.ends if prefix is None else np.minimum(self.ends, self.starts + prefix)
        values = (self._sums[ends] - self._sums[self.starts]) * self._down[self.starts]
        return mix(values + (ends - self.starts).astype(np.uint64))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n-word window; all the words as one gram when fewer."""
    size = min(n, len(words))
    if not size:
        return words
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k : len(words) - size + 1 + k]
    return mix(out + np.uint64(size))


def batches(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs of about BATCH_BYTES characters."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "") + 1
        if size >= BATCH_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def ngram_sets(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for a, b in batches(texts):
        words = HashedWords(texts[a:b])
        hashes = words.hashes()
        for first, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            yield np.unique(ngram_hashes(hashes[first:end], n))


def row_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what a task derives from one batch stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
