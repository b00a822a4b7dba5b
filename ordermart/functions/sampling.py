"""Deterministic hash-based sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform_draw(key_col: str, salt: str, seed: int) -> Column:
    """Return a uniform value in [0, 1) determined only by the row key, salt and seed.

    Unlike ``rand``, the result is stable across repartitioning and task retries. Different salts
    produce independent values.
    """
    digest = F.xxhash64(F.lit(f"{seed}:{salt}"), key_col)
    return F.shiftrightunsigned(digest, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)
