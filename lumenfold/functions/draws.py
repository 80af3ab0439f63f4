"""Deterministic pseudo-random values hashed from a seed and row key, as SQL strings for use in larger expressions.

Unlike ``rand()``, the results are stable across repartitioning and task retries.
"""


def seeded_hash(seed: int, salt: str, *keys: str) -> str:
    """Return SQL for a 64-bit hash. Different salts give independent values for the same keys."""
    return f"xxhash64({seed}L, '{salt}', {', '.join(keys)})"


def uniform(
    seed: int, salt: str, *keys: str, low: float = 0.0, high: float = 1.0
) -> str:
    """Return SQL for a uniformly distributed double in ``[low, high)``."""
    return f"({low}D + ({high}D - {low}D) * (shiftrightunsigned({seeded_hash(seed, salt, *keys)}, 11) / {2**53}D))"
