"""Deterministic, seeded random values derived from a row's key.

``rand()`` depends on a row's position in its partition, so a task retry or a different file layout would
sample different rows. Hashing the key makes sampling reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform 64-bit hash per key. Different salts or seeds give independent hashes."""
    return F.xxhash64(F.lit(f"{salt}/{seed}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform double in [0, 1) per key."""
    return F.shiftrightunsigned(seeded_hash(seed, salt, *key_cols), 11) / float(1 << 53)
