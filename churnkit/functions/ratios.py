"""Guarded ratio used by the derived model features."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator, 0.0 when the denominator is 0.

    The zero rule wins even when the numerator is NULL; otherwise a NULL on
    either side gives NULL. ``try_divide`` keeps the expression safe under ANSI.
    """
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(den == F.lit(0.0), F.lit(0.0)).otherwise(F.try_divide(num, den))
