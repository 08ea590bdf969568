"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space and the ASCII controls tab to carriage return,
so words never depend on the language or on a locale. Hashes are a pure function of the
word's bytes: every task of every run gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WHITESPACE = b" \t\n\x0b\x0c\r"
# Words of the JVM side, in the syntax of Spark's regular expressions.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
CHUNK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.isin(np.arange(256), list(WHITESPACE))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of the splitmix64 generator)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_powers = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, at least n values, kept for later calls."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps)
        if n <= 4 * CHUNK_BYTES:
            _powers[base] = table
    return table


def word_hashes(texts: list[bytes], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``texts`` in order, and where each text's words begin.

    Text i has the words ``offsets[i]`` to ``offsets[i + 1]``. With ``fold_case`` A-Z
    count as a-z.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
    values *= _power_table(_BASE, len(data))[:len(data)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    hashes = (sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data))[starts]
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, text_starts)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each ``size`` consecutive words, by doubling: 1, 2, 4, ... words."""
    if len(words) < size:
        return words[:0]
    total, covered, span, block = None, 0, 1, words
    while True:
        if size & span:
            total = block if total is None else _joined(total, block[covered:], covered + span)
            covered += span
        if covered == size:
            return mix(total[:len(words) - size + 1])
        block = _joined(block, block[span:], 2 * span + 1_000_003)
        span *= 2


def _joined(left: np.ndarray, right: np.ndarray, salt: int) -> np.ndarray:
    n = min(len(left), len(right))
    factor = np.uint64((2 * salt + 1) * _BASE % (1 << 64) | 1)
    return mix(left[:n] * factor + right[:n])


def inside(offsets: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` words: whether it lies within one text."""
    n = int(offsets[-1])
    whole = np.zeros(max(0, n - size + 1) + 1, dtype=np.int32)
    first, last = offsets[:-1], offsets[1:] - size + 1
    real = last > first
    np.add.at(whole, first[real], 1)
    np.add.at(whole, last[real], -1)
    return np.cumsum(whole[:-1]) > 0


def chunks(sizes: Iterable[int], limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of consecutive texts of about ``limit`` bytes together, one text at least."""
    start, total, i = 0, 0, -1
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size + 1
    if i >= start:
        yield slice(start, i + 1)
