"""Exact integer matrix multiplication at float32 speed, using a residue number system.

Modulo a prime below 256, every centred residue has magnitude at most 125. A sum of 1,024 products of such residues
stays below 2**24, where float32 is exact regardless of BLAS summation order. The true products are recovered from the
products modulo several primes by the Chinese remainder theorem, using Garner's algorithm to stay within that range.
"""

import math

import numpy as np

# The largest primes below 256. Their product exceeds the 64-bit integer range.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
MAX_EXACT_TERMS = 1_024


class ResidueMatrix:
    """An int64 matrix whose residues modulo each prime are computed lazily and cached."""

    def __init__(self, values: np.ndarray):
        self._values, self._planes = values, []
        self.norms = np.linalg.norm(values.astype(np.float64), axis=1)

    def plane(self, index: int) -> np.ndarray:
        while len(self._planes) <= index:
            prime = PRIMES[len(self._planes)]
            self._planes.append(
                _reduce_mod_prime((self._values % prime).astype(np.float32), prime)
            )
        return self._planes[index]


def exact_inner_products(
    left: ResidueMatrix, left_rows: slice, right: ResidueMatrix, right_rows: slice
) -> np.ndarray:
    """Return the exact pairwise inner products of the selected left and right rows."""
    primes = select_primes(
        left.norms[left_rows].max(initial=0) * right.norms[right_rows].max(initial=0)
    )
    residue_pairs = (
        (left.plane(index)[left_rows], right.plane(index)[right_rows])
        for index in range(len(primes))
    )
    return reconstruct_from_residues(
        [_modular_matmul(*pair, prime) for pair, prime in zip(residue_pairs, primes)]
    )


def select_primes(bound: float) -> tuple[int, ...]:
    """Return the fewest primes that uniquely represent all integers in ``[-bound, bound]``, with a 2x safety margin."""
    if not bound < 2**63 * (1 - 1e-9):
        raise OverflowError(
            "inner products of these vectors may not fit 64 bits; quantise them with a smaller scale"
        )
    return next(
        PRIMES[:n]
        for n in range(1, len(PRIMES) + 1)
        if math.prod(PRIMES[:n]) > 4 * bound
    )


def reconstruct_from_residues(residues: list[np.ndarray]) -> np.ndarray:
    """Reconstruct signed integers from their residues modulo the first primes. Overwrites the input arrays.

    The mixed-radix form is ``d0 + d1 * p0 + d2 * p0 * p1 + ...``. Zero-centred digits need no separate sign handling.
    """
    digits = []
    for index, (residue, prime) in enumerate(zip(residues, PRIMES)):
        if digits:
            for position, digit in enumerate(digits):
                residue -= digit * _centred_mod(math.prod(PRIMES[:position]), prime)
            residue *= _centred_mod(pow(math.prod(PRIMES[:index]), -1, prime), prime)
            _reduce_mod_prime(residue, prime)
        digits.append(residue)
    values = digits.pop().astype(np.int64)
    while digits:
        values *= PRIMES[len(digits) - 1]
        values += digits.pop().astype(np.int64)
    return values


def _modular_matmul(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    total = _reduce_mod_prime(
        left[:, :MAX_EXACT_TERMS] @ right[:, :MAX_EXACT_TERMS].T, prime
    )
    for start in range(MAX_EXACT_TERMS, left.shape[1], MAX_EXACT_TERMS):
        total += (
            left[:, start : start + MAX_EXACT_TERMS]
            @ right[:, start : start + MAX_EXACT_TERMS].T
        )
        _reduce_mod_prime(total, prime)
    return total


def _reduce_mod_prime(values: np.ndarray, prime: int) -> np.ndarray:
    """Subtract the nearest multiple of the prime in place. The residue is exact despite rounding in the quotient."""
    multiples = values * np.float32(1 / prime)
    np.rint(multiples, out=multiples)
    multiples *= prime
    values -= multiples
    return values


def _centred_mod(value: int, prime: int) -> int:
    return (value + prime // 2) % prime - prime // 2
