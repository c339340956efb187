"""Word and shingle hashes of whole texts, computed over Arrow buffers in one sweep.

A word is a run of bytes other than space and the controls 0x09 to 0x0D; A-Z count as a-z.
Hashes are 64 bits wide and depend on the word alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SWEEP_BYTES = 1 << 21
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = h ^ (h >> _U(33))
    h *= _U(0xFF51AFD7ED558CCD)
    h ^= h >> _U(33)
    h *= _U(0xC4CEB9FE1A85EC53)
    h ^= h >> _U(33)
    return h


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=_U))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[_SPACE] = 0
    return values


_VALUES = _byte_values()


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown as longer sweeps ask for them."""

    up = down = np.ones(1, _U)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SWEEP_BYTES)
            cls.up, cls.down = (np.cumprod(np.concatenate([np.ones(1, _U), np.full(size, b, _U)])) for b in (_BASE, _INVERSE))
        return cls.up, cls.down


def sweeps(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about SWEEP_BYTES: first row, end row, their bytes, and offsets from 0."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SWEEP_BYTES, "right")) - 1)
        yield at, end, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in order, and for each text the index of its first word (and the end)."""
    if not len(data):
        return np.zeros(0, _U), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, _U), np.zeros(len(offsets), np.int64)
    up, down = _Powers.to(len(data))
    values = _VALUES[data]
    values *= up[: len(data)]
    return mix(np.add.reduceat(values, starts) * down[starts]), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words, by its first word."""
    if len(words) < size:
        return np.zeros(0, _U)
    n = len(words) - size + 1
    h = np.zeros(n, _U)
    for j in range(size):
        h *= _U(_BASE)
        h += words[j : j + n]
    return mix(h)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text, its distinct word shingles as sorted hashes.

    A text of fewer words counts as one shingle; one without words has none.
    """
    for at, end, data, offsets in sweeps(texts):
        words, bounds = word_hashes(data, offsets)
        windows = window_hashes(words, size)
        for i in range(end - at):
            a, b = bounds[i], bounds[i + 1]
            if b - a >= size:
                h = np.sort(windows[a : b - size + 1])
                yield h[np.concatenate([[True], h[1:] != h[:-1]])]
            elif b > a:
                yield window_hashes(words[a:b], int(b - a)) ^ _U(b - a)
            else:
                yield np.zeros(0, _U)
