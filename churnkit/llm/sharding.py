"""Contiguous shards of near-equal bytes from global prefix sums.

Rows are put in key order over range partitions. The bytes of each partition
give the offset of the next, so every row knows how many bytes lie before it,
and the total is cut at equal targets. Only one pair of numbers for each
partition reaches the driver.

A null text has no bytes but takes its row overhead; rows with a null key come
first, and rows with equal keys are ordered by checksum and size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.session import reliable_checkpoint

_POSITION_BITS = 33


def assign_shards(df: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                  row_overhead: int = 16) -> DataFrame:
    """(key, size, text_crc32, shard, slot) for every row.

    ``size`` is the text's UTF-8 length plus ``row_overhead``; ``slot`` numbers
    the rows of a shard from 0. A row belongs to the shard that holds its middle
    byte, so shards differ by one row's size at most.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["key", "text_crc32", "size"]
    rows = reliable_checkpoint(
        df.select(F.col(key).alias("key"),
                  (F.coalesce(F.octet_length(text), F.lit(0)) + row_overhead).cast("long").alias("size"),
                  F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"))
        .repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .withColumn("id", F.monotonically_increasing_id()))
    part = F.shiftright("id", _POSITION_BITS)
    totals = rows.groupBy(part.alias("part")).agg(F.count("*"), F.sum("size")).collect()
    offsets, n, total = [], 0, 0
    for p, count, size in sorted(totals):
        offsets.append((p, n, total))
        n, total = n + count, total + size
    offsets = spark.createDataFrame(offsets, "part long, rows_before long, bytes_before long")
    placed = rows.withColumn("part", part).join(F.broadcast(offsets), "part")
    within = Window.partitionBy("part").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(within)) - F.col("size")
    placed = placed.select(
        "key", "size", "text_crc32",
        F.floor(middle.cast("decimal(38,0)") * shards / F.lit(2 * total).cast("decimal(38,0)")).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))).alias("row"))
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
