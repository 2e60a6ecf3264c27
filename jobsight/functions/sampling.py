"""Deterministic row selection by content hash.

Spark's ``randomSplit`` and ``sample`` depend on partitioning and row order;
these expressions depend only on the row itself, so a split or a sample is the
same on any cluster, after any repartitioning and on every rerun.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator used when hashing a row (the ASCII unit separator).
UNIT_SEPARATOR = "\x1f"


def split_bucket(fields: list[str], seed: int | str = 42) -> Column:
    """A number in 0..99 from the md5 of the seed and the fields joined by U+001F.

    The first eight hex digits of the digest, read as an unsigned number,
    modulo 100.
    """
    joined = F.concat_ws(UNIT_SEPARATOR, F.lit(str(seed)), *[F.col(f) for f in fields])
    head = F.substring(F.md5(joined), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") % F.lit(100)


def is_train_row(fields: list[str], seed: int | str = 42, train_percent: int = 80) -> Column:
    """True for about ``train_percent`` percent of distinct rows, by content."""
    return split_bucket(fields, seed) < F.lit(train_percent)


def bernoulli_pick(fields: list[str], fraction: float, seed: int = 0) -> Column:
    """True with probability ``fraction`` per distinct row, independently, by content hash."""
    h = F.xxhash64(F.lit(seed), *[F.col(f) for f in fields])
    # Top 53 bits of the 64-bit hash as a uniform number in [0, 1).
    u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
    return u < F.lit(float(fraction))
