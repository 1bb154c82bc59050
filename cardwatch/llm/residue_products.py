"""Exact integer matrix products from single-precision arithmetic.

The matrices are reduced modulo a few small primes, multiplied in float32,
where every sum stays below 2**24 and is therefore exact, and the products are
put together by Chinese remaindering with digits around zero, which gives
signed results directly.
"""

from __future__ import annotations

from math import ceil

import numpy as np

# The largest prime lets 64 products of centred residues add up without rounding.
LARGEST = 1021
PRIMES = [p for p in range(LARGEST, 700, -1) if all(p % d for d in range(2, 32))]


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues between -prime/2 and prime/2."""
    residues = values % prime
    return residues - prime * (residues > prime // 2)


def primes_for(bound: float) -> list[int]:
    """As many primes as tell apart all numbers up to ``bound`` in size."""
    chosen, reach = [], 1
    for prime in PRIMES:
        if reach > 2 * ceil(bound * 1.001) + 1:
            break
        chosen.append(prime)
        reach *= prime
    return chosen


def longest_row(matrix: np.ndarray) -> float:
    return float(np.sqrt((matrix.astype(np.float64) ** 2).sum(1).max(initial=0)))


class LeftFactor:
    """Integer rows that are multiplied with many other matrices; their residues are computed once."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.length = rows, longest_row(rows)
        self.residues: dict[int, np.ndarray] = {}

    def _residues(self, prime: int) -> np.ndarray:
        if prime not in self.residues:
            self.residues[prime] = centred(self.rows, prime).astype(np.float32)
        return self.residues[prime]

    def times(self, others: np.ndarray, chosen: slice | np.ndarray) -> np.ndarray:
        """Inner products of the ``chosen`` rows with each row of ``others``; all must lie below 2**62."""
        total, modulus = None, 1
        for prime in primes_for(self.length * longest_row(others)):
            product = self._product(self._residues(prime)[chosen], centred(others, prime).astype(np.float32), prime)
            if total is None:
                total = centred(product, prime)
            else:
                total += modulus * centred((product - total % prime) * pow(modulus, -1, prime), prime)
            modulus *= prime
        return total

    @staticmethod
    def _product(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
        width = 2**24 // (prime // 2) ** 2
        total = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, left.shape[1], width):
            total += (left[:, start : start + width] @ right[:, start : start + width].T).astype(np.int64)
        return total
