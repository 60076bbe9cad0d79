"""Seeded, partition-independent hashes and noise derived from a row key.

Values depend only on the seed and the key, never on row order or on how the
table is partitioned, so every executor computes the same value for a key.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _hex_slice_unsigned(hex_col: Column, start: int, length: int = 8) -> Column:
    """Unsigned integer value of ``length`` hex digits starting at ``start`` (1-based)."""
    return F.conv(F.substring(hex_col, start, length), 16, 10).cast("bigint")


def keyed_md5(prefix: str, key) -> Column:
    """MD5 digest, 32 lower-case hex digits, of ``prefix`` followed by the key in decimal."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(prefix), k.cast("string")))


def split_hash(key, seed: int = 42) -> Column:
    """First 32 bits of MD5('<seed>:<key>') as an unsigned bigint."""
    return _hex_slice_unsigned(keyed_md5(f"{seed}:", key), 1)


def uniform_pair(key, seed: int = 42, tag: str = "noise"):
    """Two uniforms in (0, 1) from MD5('<tag>:<seed>:<key>'), digits 1-8 and 9-16."""
    h = keyed_md5(f"{tag}:{seed}:", key)
    u1 = (_hex_slice_unsigned(h, 1) + F.lit(0.5)) / F.lit(TWO_POW_32)
    u2 = (_hex_slice_unsigned(h, 9) + F.lit(0.5)) / F.lit(TWO_POW_32)
    return u1, u2


def gaussian_noise(key, seed: int = 42, stddev: float = 0.8) -> Column:
    """Box-Muller normal noise with mean 0 and the given standard deviation."""
    u1, u2 = uniform_pair(key, seed)
    return (
        F.lit(stddev)
        * F.sqrt(F.lit(-2.0) * F.log(u1))
        * F.cos(F.lit(2.0 * math.pi) * u2)
    )
