"""64-bit hashes of substrings, computed for many substrings at once."""

from __future__ import annotations

from functools import cache

import numpy as np

BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for texts of up to 2**bits bytes."""
    return tuple(
        np.cumprod(np.r_[np.uint64(1), np.full(2**bits, b % 2**64, np.uint64)], dtype=np.uint64)
        for b in (BASE, pow(BASE, -1, 2**64))
    )


class SubstringHashes:
    """Hashes of any substrings of ``data`` (bytes as an array), from one pass over it.

    Equal substrings have equal hashes wherever they lie.
    """

    def __init__(self, data: np.ndarray) -> None:
        power, self.inverse = _powers(max(16, len(data).bit_length()))
        terms = (data.astype(np.uint64) + np.uint64(1)) * power[: len(data)]
        self.sums = np.cumsum(np.r_[np.uint64(0), terms], dtype=np.uint64)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])
