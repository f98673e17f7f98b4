"""Seeded, portable row hashing for repeatable sampling, splitting and folds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed, c) -> Column:
    """Unsigned integer from the first 8 hex digits of ``md5(seed + ':' + value)``.

    The same text hashes to the same number in any engine that has MD5, and
    the value does not depend on row order or partitioning.
    """
    text = F.concat(F.lit(str(seed)), F.lit(":"), (F.col(c) if isinstance(c, str) else c).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
