"""Seeded, layout-independent pseudo-random numbers.

Every random draw in the library is a pure function of a seed and the row's
keys: the first eight hex digits of the MD5 digest of ``"seed:key1:key2..."``.
Results therefore do not depend on partitioning, retries or engine, and the
same numbers can be reproduced in SQL elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _key(parts) -> Column:
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.concat_ws(":", *[c.cast("string") for c in cols])


def hash_uint32(*parts) -> Column:
    """First 8 hex digits of md5("p1:p2:..."), as a bigint in [0, 2^32)."""
    return F.conv(F.substring(F.md5(_key(parts)), 1, 8), 16, 10).cast("bigint")


def hash_unit(*parts) -> Column:
    """``hash_uint32`` divided by 2^32: a uniform double in [0, 1)."""
    return hash_uint32(*parts) / F.lit(TWO_POW_32)
