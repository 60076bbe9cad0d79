"""Readers for the Parquet tables a job receives."""

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


# A partition is worth its task when it holds at least this much compressed
# input; smaller tables are spread over fewer partitions.
SPREAD_BYTES_PER_PARTITION = 128 * 1024


def _input_bytes(df: DataFrame) -> int:
    sc = df.sparkSession.sparkContext
    conf = sc._jsc.hadoopConfiguration()
    total = 0
    for f in df.inputFiles():
        path = sc._jvm.org.apache.hadoop.fs.Path(f)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return total


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A large table arrives in many splits and is left alone (no shuffle). A
    table stored as a few small files would otherwise run every later narrow
    step (parsing, cleaning, scoring) in a handful of tasks; it is spread
    round-robin over at most one partition per 128 KB of input, so a tiny
    table does not become thousands of empty tasks on a large cluster.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    parts = df.rdd.getNumPartitions()
    if parts >= target:
        return df
    wanted = min(target, max(1, -(-_input_bytes(df) // SPREAD_BYTES_PER_PARTITION)))
    return df.repartition(wanted) if wanted > parts else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; projections and filters push down to the scan."""
    return spread(spark.read.parquet(table_path(data_dir, name)))
