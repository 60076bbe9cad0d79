"""Arriving score requests as a Structured Streaming source.

Request files land in a folder in arrival (LoadedAt) order; the stream picks
them up oldest first. A request may arrive more than once; the first-delivery
filter keeps per RequestId only its earliest delivery, remembering every key
it has emitted in the checkpointed state store, so a restart neither loses
nor repeats a request.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnkit.schema import ACCOUNT_TEXT_COLUMNS, REQUEST_KEY

REQUEST_SCHEMA = T.StructType(
    [T.StructField("RequestId", T.LongType()),
     T.StructField("BatchId", T.LongType()),
     T.StructField("Channel", T.StringType()),
     T.StructField("SubmittedAt", T.TimestampType()),
     T.StructField("LoadedAt", T.TimestampType()),
     T.StructField("CustomerId", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ACCOUNT_TEXT_COLUMNS])

OUTCOME_SCHEMA = "OutcomeId bigint, RequestId bigint, RecordedAt timestamp, Exited string"

CHECKED_ROWS = 100_000  # fewer rows of a task are not searched for copies before its end

STATE_PARTITIONS_PER_CORE = 2
_PARTITIONS = "spark.sql.shuffle.partitions"


def request_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Request files under ``source_dir`` as a stream, oldest files first."""
    return (spark.readStream.schema(REQUEST_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false")
            .parquet(source_dir))


def _earliest(rows: pa.Table) -> pa.Table:
    """The row of each RequestId with the earliest LoadedAt."""
    numbered = rows.select([REQUEST_KEY, "LoadedAt"]).append_column("row", pa.array(range(len(rows)), pa.int64()))
    first = numbered.sort_by("LoadedAt").group_by(REQUEST_KEY, use_threads=False).aggregate([("row", "first")])
    return rows.take(first["row_first"])


def _earliest_of_task(batches):
    """Copies are dropped whenever the rows have doubled, so only about twice the result is held."""
    held, kept = [], 0
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) > 2 * max(kept, CHECKED_ROWS):
            held = _earliest(pa.Table.from_batches(held)).to_batches()
            kept = sum(map(len, held))
    if held:
        yield from _earliest(pa.Table.from_batches(held)).to_batches()


def first_deliveries(stream: DataFrame) -> DataFrame:
    """One row per RequestId across the whole stream: its earliest delivery.

    Within a micro-batch the earliest of a key's rows wins; a key already
    emitted in an earlier batch emits nothing (later deliveries arrive later
    in LoadedAt order). State holds the RequestIds seen so far.
    """
    from churnkit.session import ensure_package_on_workers
    ensure_package_on_workers(stream.sparkSession)
    return stream.repartition(REQUEST_KEY).mapInArrow(_earliest_of_task, REQUEST_SCHEMA).dropDuplicates([REQUEST_KEY])


def run_until_caught_up(query) -> None:
    """Block until an ``availableNow`` query has processed everything, then
    surface any failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def _start(writer, spark: SparkSession):
    """Start a query whose state has at most ``STATE_PARTITIONS_PER_CORE`` partitions for each core.

    Every micro-batch opens and commits each partition of the state, even those without
    new rows. The query keeps the setting that it starts with, and so does its checkpoint.
    """
    configured = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, min(int(configured), STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(_PARTITIONS, configured)


def append_files(df: DataFrame, out_dir: str, checkpoint_dir: str, name: str):
    """Start an exactly-once Parquet sink over everything available now."""
    return _start(df.writeStream.format("parquet").outputMode("append")
                  .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
                  .queryName(name).trigger(availableNow=True), df.sparkSession)


def keep_counts(df: DataFrame, checkpoint_dir: str, name: str):
    """Start a grouped aggregate whose result stays in its checkpointed state,
    where ``counts_so_far`` reads it."""
    return _start(df.writeStream.format("noop").outputMode("update")
                  .option("checkpointLocation", checkpoint_dir)
                  .queryName(name).trigger(availableNow=True), df.sparkSession)


def counts_so_far(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Groups and aggregates that a stopped query still holds: all of them, or the
    open windows if it has a watermark. Aggregates are named count, sum and so on."""
    return spark.read.format("statestore").load(checkpoint_dir).select("key.*", "value.*")
