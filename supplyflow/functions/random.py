"""Seeded per-row randomness that does not depend on partitioning.

``F.rand(seed)`` changes with the partition layout. Hashing the seed, a tag and
the row's own key gives every row the same draw however the data is split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 2**53


def uniform(seed: int, tag: str, *key: Column | str) -> Column:
    """A value uniform in [0, 1), fixed by seed, tag and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in key]
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *cols)
    return F.pmod(h, F.lit(_MANTISSA)).cast("double") / F.lit(float(_MANTISSA))


def uniform_between(seed: int, tag: str, lo: float, hi: float, *key: Column | str) -> Column:
    return F.lit(float(lo)) + uniform(seed, tag, *key) * F.lit(float(hi - lo))


def uuid_text(seed: int, tag: str, *key: Column | str) -> Column:
    """Version-4 shaped UUID text derived from the seed and key (md5 of both)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in key]
    hexed = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *[c.cast("string") for c in cols]))
    return F.concat_ws(
        "-",
        F.substring(hexed, 1, 8),
        F.substring(hexed, 9, 4),
        F.concat(F.lit("4"), F.substring(hexed, 14, 3)),
        F.concat(F.lit("8"), F.substring(hexed, 18, 3)),
        F.substring(hexed, 21, 12),
    )
