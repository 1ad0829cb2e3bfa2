"""Deterministic, hash-based random sampling.

Each value is derived from a hash of a seed and key columns. It does not depend on partitioning or
row order, so task retries and reruns on other clusters produce the same values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    cos,
    lit,
    log,
    md5,
    shiftright,
    sqrt,
    substring,
)


def sampling_key(seed: int, *cols: Column | str) -> Column:
    """Return the hex MD5 of ``seed:col:col...``; sorting by it gives a uniformly random order."""
    return md5(concat_ws(":", lit(str(seed)), *cols))


def _hex_prefix_to_long(key: Column, num_digits: int) -> Column:
    return conv(substring(key, 1, num_digits), 16, 10).cast("bigint")


def key_bucket(key: Column, num_buckets: int) -> Column:
    """Assign a key to one of ``num_buckets`` equal-width, ordered ranges, numbered from 0."""
    return shiftright(_hex_prefix_to_long(key, 8) * num_buckets, 32).cast("int")


def uniform(key: Column) -> Column:
    """Return a uniform sample in the open interval (0, 1) from the first 52 bits of a key."""
    return (_hex_prefix_to_long(key, 13) + 0.5) / 2.0**52


def normal(u1: Column, u2: Column, mean: float, stddev: float) -> Column:
    """Transform two uniform samples into a normal sample (Box and Muller, 1958)."""
    return stddev * sqrt(log(u1) * -2.0) * cos(u2 * (2 * math.pi)) + mean
