"""Bounded, repeatable samples of labelled rows for fitting small models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The row's fold: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def _chance(key: str) -> Column:
    """A number from 0 up to 1, in steps fine enough for a few rows of a trillion."""
    return F.pmod(F.xxhash64(key), F.lit(10 ** 12)) / 10 ** 12


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows (all, if there are fewer), chosen by a hash of the key."""
    share = min(1.0, rows / max(1, df.count()))
    return df if share == 1 else df.filter(_chance(key) < share)


def hashed_sample_of_each(df: DataFrame, key: str, group: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each group (all, if it has fewer), chosen by a hash of the key."""
    shares = df.groupBy(group).agg((F.lit(rows) / F.count("*")).alias("_share"))
    return df.join(F.broadcast(shares), group).filter(_chance(key) < F.col("_share")).select(*df.columns)  # a row for each group
