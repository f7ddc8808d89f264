"""Repeatable randomness derived from a seed and a row key.

Spark's ``rand``/``randn`` depend on partitioning; hashing the seed with a unique row key gives
the same draw for a row under any partitioning, row order or retry.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def row_hash(seed: int, *key: Column | str) -> Column:
    """A 64-bit hash of the seed and the row key."""
    cols = [F.col(k) if isinstance(k, str) else k for k in key]
    return F.xxhash64(F.lit(seed), *cols)


def uniform_open(seed: int, salt: int, *key: Column | str) -> Column:
    """A uniform value in the open interval (0, 1) from 53 bits of the keyed hash."""
    h = row_hash(seed * 1_000_003 + salt, *key)
    bits = F.shiftrightunsigned(h, 11).cast("double")
    return (bits + F.lit(0.5)) / F.lit(_TWO_POW_53)


def standard_normal(seed: int, *key: Column | str) -> Column:
    """A standard normal draw per row by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform_open(seed, 1, *key)
    u2 = uniform_open(seed, 2, *key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
