"""Category dictionaries and encoding by frequency.

A dictionary maps every distinct value of a text column to a code: values
ordered by count descending, then by value in code-point order, get 0.0,
1.0, ... The ranking runs as a distributed sort (no single-task window), and
encoding is a left equi-join, broadcast only when the dictionary's row count,
checked at fit time, is below a limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators.cleaning import value_counts
from churnkit.operators.ordering import with_row_position

# Dictionaries with at most this many rows per column are broadcast to the
# scoring tasks; larger ones are joined with a shuffle (AQE splits skew).
BROADCAST_DICTIONARY_ROWS = 1_000_000


def ranked_dictionary(df: DataFrame, cols):
    """(dictionary, sizes): the dictionary as in ``category_dictionary`` and
    the number of values per column, from one ranking pass.

    Values are ranked by a distributed sort on (column, count desc, value);
    each column's first position and size come back in one small collect
    (one row per column) and become literal offsets, so no join is needed.
    """
    counts = value_counts(df, cols)
    ranked, _ = with_row_position(
        counts, [F.col("column_name"), F.col("count").desc(), F.col("value")], "__pos")
    bounds = {r[0]: (r[1], r[2]) for r in ranked.groupBy("column_name").agg(
        F.min("__pos"), F.count(F.lit(1))).collect()}
    first = F.lit(0).cast("bigint")
    for c, (lo, _) in bounds.items():
        first = F.when(F.col("column_name") == F.lit(c), F.lit(lo)).otherwise(first)
    coded = ranked.select("column_name", "value",
                          (F.col("__pos") - first).cast("double").alias("code"),
                          F.col("count").cast("bigint").alias("count"))
    return coded, {c: n for c, (_, n) in bounds.items()}


def category_dictionary(df: DataFrame, cols) -> DataFrame:
    """(column_name, value, code, count) for every non-NULL value of the text columns.

    Codes run 0..m-1 within each column by count descending, then value.
    The ranking is materialized (checkpointed), so codes stay fixed when the
    dictionary is reused.
    """
    return ranked_dictionary(df, cols)[0]


def frequency_index(df: DataFrame, col: str) -> DataFrame:
    """(value, code, count) for one text column, coded by falling frequency."""
    d = category_dictionary(df, [col])
    return d.select("value", "code", "count").orderBy("code")


def dictionary_sizes(dictionary: DataFrame):
    """Row count of each column's dictionary (a small collect)."""
    return dict((r[0], r[1]) for r in
                dictionary.groupBy("column_name").count().collect())


def encode_with_dictionary(df: DataFrame, dictionary: DataFrame, cols,
                           sizes=None,
                           broadcast_rows=BROADCAST_DICTIONARY_ROWS) -> DataFrame:
    """Replace each text column by its code from ``dictionary``.

    A value absent from the dictionary (or NULL) gives NULL and the row is
    kept. Column order is preserved. Each column's dictionary is broadcast
    when its known size is at most ``broadcast_rows``.
    """
    out = df
    original = df.columns
    for i, c in enumerate(cols):
        v_name, c_name = f"__v{i}", f"__c{i}"
        d = (dictionary.filter(F.col("column_name") == F.lit(c))
             .select(F.col("value").alias(v_name), F.col("code").alias(c_name)))
        if sizes is not None and sizes.get(c, 0) <= broadcast_rows:
            d = F.broadcast(d)
        out = out.join(d, out[c] == d[v_name], "left").drop(v_name)
        out = out.withColumn(c, F.col(c_name)).drop(c_name)
    return out.select(*original)
