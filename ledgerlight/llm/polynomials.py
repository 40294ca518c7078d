"""Exact characteristic polynomials of whole-number matrices, and their roots."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, prod

import numpy as np
from pyspark.sql import SparkSession


def primes(limit: int) -> Iterator[int]:
    """Odd primes below ``limit``, largest first."""
    small = np.arange(2, int(limit**0.5) + 2)
    small = small[[bool((n % np.arange(2, int(n**0.5) + 1)).all()) for n in small]]
    for number in range(limit - 1 | 1, 2, -2):
        if (number % small[small * small <= number]).all():
            yield number


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of ``det(xI - matrix)`` modulo a prime below 2**31, constant first.

    Similarity steps bring the matrix to Hessenberg form (zeros below the first
    subdiagonal), whose leading minors follow one from another."""
    h, size = (matrix % prime).astype(np.int64), len(matrix)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        swap = [k + below[0], k]
        h[[k, swap[0]]] = h[swap]
        h[:, [k, swap[0]]] = h[:, swap]
        factor = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1 :] = (h[k + 1 :] - np.outer(factor, h[k]) % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factor % prime).sum(1)) % prime
    minors = np.zeros((size + 1, size + 1), np.int64)
    minors[0, 0] = 1
    for k in range(size):
        weights, path = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * path % prime
            path = path * int(h[i, i - 1]) % prime
        minors[k + 1, 1:] = minors[k, :-1]
        minors[k + 1] = (minors[k + 1] - (weights[:, None] * minors[: k + 1] % prime).sum(0)) % prime
    return minors[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of ``det(xI - matrix)``, constant first, for a symmetric whole-number matrix without negative eigenvalues.

    Executors work out the polynomial modulo one prime each; the remainders of
    enough primes fix the exact coefficients."""
    size, trace = len(matrix), int(np.trace(matrix))
    # The k-th coefficient is largest when all eigenvalues are equal.
    bound = max(comb(size, k) * trace**k // size**k + 1 for k in range(size + 1))
    chosen, source = [], primes(2**31)
    while prod(chosen) <= 2 * bound:
        chosen += [next(source) for _ in range(16)]

    def remainders(batches):
        for batch in batches:
            found = [polynomial_modulo(matrix, p).tolist() for p in batch["prime"]]
            yield batch.assign(remainder=found)

    tasks = min(len(chosen), spark.sparkContext.defaultParallelism)
    dealt = spark.createDataFrame([(p,) for p in chosen], "prime long").repartition(tasks)
    found = {r.prime: r.remainder for r in dealt.mapInPandas(remainders, "prime long, remainder array<long>").collect()}
    whole = prod(chosen)
    shares = [whole // p * pow(whole // p, -1, p) for p in chosen]
    sums = [sum(found[p][k] * share for p, share in zip(chosen, shares)) % whole for k in range(size + 1)]
    return [x - whole if 2 * x > whole else x for x in sums]


def value(polynomial: list[int], point: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * point + c
    return total


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed ``point``, if all roots are real.

    Moved so that ``point`` is zero, such a polynomial changes the sign of its
    coefficients once for each positive root."""
    moved = np.array([c * point**k for k, c in enumerate(polynomial)] if point else polynomial, object)[::-1]
    if point:
        for k in range(len(moved) - 1):
            moved[: len(moved) - k] = np.cumsum(moved[: len(moved) - k])
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], number: int, bits: int = 96) -> tuple[list[int], int]:
    """The ``number`` largest positive roots, repeated ones each, as whole numbers times ``2**-shift``, and ``shift``.

    Halving isolates every root; the shift gives the smallest of them at least ``bits`` bits."""
    number = min(number, roots_above(polynomial, 0))
    shift, size = 0, len(polynomial) - 1
    while number:
        fine = [c << shift * (size - k) for k, c in enumerate(polynomial)]
        top = 1 << (abs(fine[-2]).bit_length() + 1)
        counts, found = {0: number, top: 0}, []
        for rank in range(1, number + 1):
            low = max(p for p, n in counts.items() if n >= rank)
            high = min(p for p, n in counts.items() if n < rank)
            while high - low > 1:
                middle = (low + high) // 2
                if counts[low] - counts[high] == 1:
                    # One root is left between them, so the sign tells on which side it lies.
                    sign = value(fine, middle) * (-1) ** rank
                    counts[middle] = rank if sign > 0 else rank - 1
                else:
                    counts[middle] = roots_above(fine, middle)
                low, high = (middle, high) if counts[middle] >= rank else (low, middle)
            found.append(high)
        short = bits - found[-1].bit_length()
        if short <= 0:
            return found, shift
        shift += short + 1 if found[-1] > 1 else bits
    return [], 0
