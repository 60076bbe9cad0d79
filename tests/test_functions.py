import pytest
from pyspark.sql import functions as F

from churnkit.functions.hashing import split_hash
from churnkit.functions.text import is_numeric_text, nan_text_to_null, null_tokens, numeric_value

NUMERIC = ["12", "12.7", "  12  ", "-3.5", "+4", ".5", "5.", "007", "2147483647.9", "-2147483648"]
NOT_NUMERIC = ["1e3", "3000000000", "2147483648", "NaN", "Infinity", "1d", "1f", "1,000",
               "0x10", "abc", "-", ".", "-."]


def test_numeric_text_cases(spark):
    rows = [(s,) for s in NUMERIC + NOT_NUMERIC]
    df = spark.createDataFrame(rows, "s string").select(
        "s", is_numeric_text("s").alias("ok"), numeric_value("s").alias("v"))
    got = {r.s: (r.ok, r.v) for r in df.collect()}
    for s in NUMERIC:
        assert got[s][0] is True, s
        assert got[s][1] == pytest.approx(float(s.strip()))
    for s in NOT_NUMERIC:
        assert not got[s][0], s
        assert got[s][1] is None


def test_tokens_are_exact(spark):
    rows = [("_",), ("",), (" ",), ("  ",), (" _",), ("__",), (None,), ("x",)]
    got = [r.v for r in spark.createDataFrame(rows, "s string")
           .select(null_tokens("s").alias("v")).collect()]
    assert got == [None, None, None, "  ", " _", "__", None, "x"]


def test_nan_spellings(spark):
    rows = [("NaN",), (" nan ",), ("Nan",), ("nAN",), ("nana",), ("N/A",), (None,)]
    got = [r.v for r in spark.createDataFrame(rows, "s string")
           .select(nan_text_to_null("s").alias("v")).collect()]
    assert got == [None, None, None, None, "nana", "N/A", None]


def test_split_hash_value(spark):
    row = spark.range(7, 8).select(split_hash(F.col("id"), 42).alias("h")).first()
    assert row.h == 1409445407
