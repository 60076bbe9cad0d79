"""Connected components of a table of links, and keys that name one row each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators.ordering import with_row_position
from churnkit.session import reliable_checkpoint


def with_row_key(df: DataFrame, key: str, text: str) -> DataFrame:
    """Add ``_row``, a number that is unique and ordered as (key, text).

    That is the key itself where it is a whole number, never null and never
    repeated. Otherwise the rows are numbered in order, and stored once so that
    the numbers hold.
    """
    if df.schema[key].dataType.typeName() in ("long", "integer", "short", "byte"):
        repeated = df.groupBy(key).count().filter((F.col("count") > 1) | F.col(key).isNull())
        if repeated.isEmpty():
            return df.withColumn("_row", F.col(key).cast("long"))
    return with_row_position(df, [key, text], "_row")[0]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is
    named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. The number of
    links never grows and a few rounds suffice even for long chains.
    """
    smaller = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    edges = reliable_checkpoint(links.filter("a <> b").select(*smaller).select("a", "b").distinct())
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        handed = large.join(least, "a")
        small = handed.select(F.col("b").alias("a"), F.col("m").alias("b")).union(handed.select("a", F.col("m").alias("b")))
        edges = reliable_checkpoint(small.filter("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
