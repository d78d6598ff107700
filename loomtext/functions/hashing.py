"""Hashes shared by sampling, hold-out splits and feature hashing.

The value of a string is the first 8 hex digits of its md5, read as an
unsigned 32-bit integer. It is computed on the JVM and is the same in any
engine with md5, so splits and slots are reproducible everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(text: Column) -> Column:
    """First 8 hex digits of md5(text) as a bigint in [0, 2^32)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def held_out(key: Column, modulus: int = 5) -> Column:
    """True for the hold-out fold: md5 prefix of the key's decimal text is 0 mod ``modulus``."""
    return (md5_prefix_int(key.cast("string")) % modulus) == 0


def keyed_sample(key: Column, percent: float, seed: int = 42) -> Column:
    """Keep-predicate of the keyed sample: md5 of 'SEED:key' below P/100 * 2^32."""
    threshold = float(percent) / 100.0 * 4294967296.0
    return md5_prefix_int(F.concat(F.lit(f"{seed}:"), key.cast("string"))) < F.lit(threshold)
