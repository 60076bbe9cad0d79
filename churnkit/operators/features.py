"""Derived columns: ratios, the satisfaction score and feature assembly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.hashing import gaussian_noise
from churnkit.functions.ratios import safe_ratio
from churnkit.functions.text import null_tokens, numeric_value


def add_ratio(df: DataFrame, numerator: str, denominator: str, out: str) -> DataFrame:
    """Append ``out`` = numerator / denominator, 0.0 when the denominator is 0."""
    return df.withColumn(out, safe_ratio(numerator, denominator))


def satisfaction_base(products, exited) -> "Column":
    """2.0 + 0.7 x products, less 0.8 where the label text is exactly '1'.

    ``products`` is raw text: disguised nulls and non-numeric text give NULL.
    """
    n = numeric_value(null_tokens(products))
    base = F.lit(2.0) + F.lit(0.7) * n
    ex = F.col(exited) if isinstance(exited, str) else exited
    return F.when(ex == F.lit("1"), base - F.lit(0.8)).otherwise(base)


def satisfaction_score(base, key, seed=42, stddev=0.8) -> "Column":
    """base + seeded noise, rounded half to even, clipped to 1..5, as int.

    NULL when the base is NULL (``greatest``/``least`` would skip a NULL).
    """
    b = F.col(base) if isinstance(base, str) else base
    x = F.bround(b + gaussian_noise(key, seed, stddev), 0)
    clipped = F.least(F.greatest(x, F.lit(1.0)), F.lit(5.0))
    return F.when(b.isNotNull(), clipped).cast("int")


def select_features(df: DataFrame, key: str, features, out="features") -> DataFrame:
    """key and one array of the features in the given order (NULLs kept)."""
    return df.select(key, F.array(*[F.col(c).cast("double") for c in features]).alias(out))


def feature_label_split(df: DataFrame, key: str, features, label: str,
                        out="label") -> DataFrame:
    """key, the feature columns unchanged and a numeric label: 1.0 for text
    '1', 0.0 for '0', NULL otherwise."""
    lab = F.col(label)
    numeric = (F.when(lab == F.lit("1"), F.lit(1.0))
               .when(lab == F.lit("0"), F.lit(0.0)))
    return df.select(key, *features, numeric.alias(out))
