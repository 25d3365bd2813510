"""Vectorised hashing of byte strings and word sequences with numpy.

Strings are hashed as polynomials modulo 2**64: one running sum over a buffer gives the
hash of any piece of it, so equal pieces have equal hashes wherever they stand.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

U = np.uint64
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
#: The white space that separates words: space and the control characters 9 to 13.
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
#: White space and all ASCII signs: what separates words when punctuation does not matter.
UNSPOKEN = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


SYMBOL = mix(np.arange(1, 257, dtype=np.uint64) * U(BASE))
SYMBOL_LOWER = SYMBOL[LOWER]


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(1 << bits, BASE, np.uint64), np.full(1 << bits, INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    up, down = _powers(max(20, int(n).bit_length()))
    return up[:n], down[:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums of 64-bit symbols, starting with 0."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=out[1:])
    return out


def piece_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the pieces ``[start, end)`` of the sequence behind ``sums``."""
    return (sums[end] - sums[start]) * powers(len(sums))[1][start]


def word_bounds(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in a buffer of texts that begin at ``offsets``; ``blank`` marks separating bytes."""
    solid = ~blank[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = solid.copy()
    start[1:] &= ~solid[:-1] | edge[1:-1]
    end = solid
    end[:-1] &= ~solid[1:] | edge[1:-1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` reads A-Z as a-z."""
    sums = prefix_sums((SYMBOL_LOWER if lower else SYMBOL)[data])
    return mix(piece_hash(sums, start, end) ^ (end - start).astype(np.uint64))
