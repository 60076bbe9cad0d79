"""Column expressions for cleaning customer text.

All expressions are ANSI-safe: they never cast text that might not parse, so a
session with ``spark.sql.ansi.enabled=true`` evaluates them without errors.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnkit.schema import NULL_TOKENS

# A value is numeric text when, trimmed of spaces, it matches this pattern
# (optional sign; digits with an optional point and fraction, or a point and
# digits) and lies strictly inside the 32-bit integer range widened by one.
NUMERIC_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
NUMERIC_LOWER_EXCLUSIVE = -2147483649.0
NUMERIC_UPPER_EXCLUSIVE = 2147483648.0


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c, tokens=NULL_TOKENS) -> Column:
    """True where the text is exactly one of the disguised null tokens."""
    return _col(c).isin(list(tokens))


def null_tokens(c, tokens=NULL_TOKENS) -> Column:
    """The text, or NULL where it is exactly a disguised null token."""
    col = _col(c)
    return F.when(~col.isin(list(tokens)) | col.isNull(), col)


def is_nan_text(c) -> Column:
    """True where the text, trimmed of spaces, spells nan in any letter case."""
    return F.lower(F.trim(_col(c))) == F.lit("nan")


def nan_text_to_null(c) -> Column:
    """The text, or NULL where it spells not-a-number."""
    col = _col(c)
    return F.when(~is_nan_text(col) | col.isNull(), col)


def is_numeric_text(c) -> Column:
    """True where the text is a number in the 32-bit-castable sense.

    NULL input gives NULL, which filters and counts treat as not numeric.
    """
    t = F.trim(_col(c))
    v = t.try_cast("double")
    return (
        t.rlike(NUMERIC_TEXT_PATTERN)
        & (v > F.lit(NUMERIC_LOWER_EXCLUSIVE))
        & (v < F.lit(NUMERIC_UPPER_EXCLUSIVE))
    )


def numeric_value(c) -> Column:
    """The decimal value of numeric text as a double; NULL for any other text."""
    t = F.trim(_col(c))
    return F.when(is_numeric_text(c), t.try_cast("double"))


def spark_string(c) -> Column:
    """Decimal text of a number column, as a string concatenation would give it."""
    return _col(c).cast("string")
