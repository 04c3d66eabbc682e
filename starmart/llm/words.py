"""Word and shingle hashes of whole texts, computed in numpy over Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Each word gets a 64-bit hash from
a polynomial over its bytes.  The polynomial's prefix sums are taken once per
text, so the hash of any word, or of the first bytes of a word, is a
difference of two sums and no Python code runs per word.  The hashes are the
same in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NO_TERM = np.ones(256, dtype=bool)
"""Bytes that stand between terms, as ``Words`` takes them: all of ASCII but letters and digits."""
NO_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUE = (_LOWER.astype(np.uint64) + 1)
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, 2 * len(_powers["up"]), 1 << 16)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


class Words:
    """The words of one buffer: where they start and end, and hashes of them.

    ``between`` tells for each byte whether it separates words.
    """

    def __init__(self, data: np.ndarray, between: np.ndarray = _SPACE):
        up, self._down = _tables(len(data) + 1)
        gap = np.ones(len(data) + 2, dtype=bool)
        np.take(between, data, out=gap[1:-1])
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUE[data] * up[: len(data)], out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """A hash per word, or per its first ``first_bytes`` bytes."""
        ends = self.ends if first_bytes is None else np.minimum(self.ends, self.starts + first_bytes)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._down[self.starts])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of every run of ``size`` words, sorted; of the whole sequence when it is shorter."""
    size = min(size, len(words))
    if size == 0:
        return words[:0]
    run = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        run = mix(run * np.uint64(_BASE) + words[i: len(words) - size + 1 + i])
    return np.unique(run)


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each value of a string or binary column; none for null."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    empty = data[:0]
    nulls = column.is_null().to_numpy(zero_copy_only=False) if column.null_count else None
    for i in range(len(column)):
        yield empty if nulls is not None and nulls[i] else data[ends[i]: ends[i + 1]]
