"""Array expressions for item sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_items(items: Column) -> Column:
    """Non-null elements, distinct, ascending. A null list stays null."""
    return F.array_sort(F.array_distinct(F.filter(items, lambda x: x.isNotNull())))


def jaccard(a: Column, b: Column) -> Column:
    """Shared elements over all elements of two duplicate-free arrays."""
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def shifted_mod_minhash(items: Column, n_hashes: int = 20, mult: int = 3, shift: int = 13, modulus: int = 100) -> Column:
    """Signature sig[h] = min over x of (mult*x + shift*h) mod modulus, h = 0..n-1.

    This is the small correlated hash family the similarity jobs are specified with:
    the hashes are shifts of one map, so items `modulus` apart always collide.
    """
    hs = F.sequence(F.lit(0), F.lit(n_hashes - 1))
    return F.transform(
        hs,
        lambda h: F.array_min(
            F.transform(items, lambda x: F.pmod(x * mult + h * shift, F.lit(modulus)))
        ).cast("long"),
    )


def xxhash_minhash(items: Column, n_hashes: int, seed: int = 0) -> Column:
    """Signature from n independent 64-bit hashes: sig[h] = min over x of xxhash64(seed, h, x)."""
    hs = F.sequence(F.lit(0), F.lit(n_hashes - 1))
    return F.transform(
        hs, lambda h: F.array_min(F.transform(items, lambda x: F.xxhash64(F.lit(seed), h, x)))
    )
