"""What was known of a customer when a request was submitted.

Features for training must not know the future: a request sees only requests that
were loaded, and outcomes that were recorded, by the time it was submitted itself.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.text import null_tokens, numeric_value
from churnkit.functions.timeparts import MICROS_PER_HOUR
from churnkit.operators import ranking
from churnkit.operators.metrics import numeric_label
from churnkit.plans.outcomes import OUTCOMES, with_outcomes
from churnkit.plans.requests import distinct_requests
from churnkit.schema import KEY, LABEL, REQUEST_KEY
from churnkit.session import new_work_dir
from churnkit.sources.tables import read_table

RECENT_HOURS = 720


def request_history(requests: DataFrame, outcomes: DataFrame, recent_hours=RECENT_HOURS) -> DataFrame:
    """RequestId, CustomerId, SubmittedAt, recent_requests, previous_request,
    balance_change, last_outcome and label of every request.

    Each request is an event of its customer when it becomes known, another when
    it is no longer recent, and a question when it is submitted; outcomes are
    events when recorded. The answers are running sums and maxima over these
    events in order of time, so no request is joined with all earlier ones.
    """
    submitted = F.unix_micros("SubmittedAt")
    rows = with_outcomes(requests, outcomes).select(
        KEY, REQUEST_KEY, "SubmittedAt", F.col("outcome").alias("label"), numeric_value(null_tokens("Balance")).alias("balance"),
        F.greatest(F.unix_micros("LoadedAt"), submitted + 1).alias("known_at"))
    one = F.struct("SubmittedAt", REQUEST_KEY, "balance")
    found = (outcomes.withColumn("exited", numeric_label(LABEL)).filter("exited is not null")
             .join(rows.select(REQUEST_KEY, KEY, "known_at"), REQUEST_KEY))
    old = submitted + recent_hours * MICROS_PER_HOUR + 1

    def events(df, at, asks=False, step=0, request=None, outcome=None):
        nothing = F.lit(None)
        return df.select(
            KEY, at.alias("at"), F.lit(asks).alias("asks"), F.lit(step).alias("step"),
            (nothing if request is None else request).cast(f"struct<SubmittedAt:timestamp,{REQUEST_KEY}:long,balance:double>").alias("request"),
            (nothing if outcome is None else outcome).cast("struct<RecordedAt:timestamp,OutcomeId:long,exited:int>").alias("outcome"),
            (F.col("label") if asks else nothing).cast("int").alias("label"), (one if asks else nothing).cast(
                f"struct<SubmittedAt:timestamp,{REQUEST_KEY}:long,balance:double>").alias("own"))

    every = (events(rows, F.col("known_at"), step=1, request=one)
             .unionAll(events(rows, F.greatest("known_at", old), step=-1))
             .unionAll(events(found, F.greatest("known_at", F.unix_micros("RecordedAt")), outcome=F.struct("RecordedAt", "OutcomeId", "exited")))
             .unionAll(events(rows, submitted, asks=True)))
    seen = ranking.running(ranking.in_order(every, KEY, "at", "asks"), [KEY], {
        "recent_requests": ("sum", "step"), "previous": ("max", "request"), "last": ("max", "outcome")})
    return seen.filter("asks").select(
        F.col(f"own.{REQUEST_KEY}"), KEY, "own.SubmittedAt", F.col("recent_requests").cast("long").alias("recent_requests"),
        F.col(f"previous.{REQUEST_KEY}").alias("previous_request"),
        (F.col("own.balance") - F.col("previous.balance")).alias("balance_change"),
        F.col("last.exited").alias("last_outcome"), "label")


def request_history_job(spark, data_dir, out_dir=None):
    """Write what was known of its customer at each request, monitoring probes left out."""
    out_dir = out_dir or new_work_dir(spark, "request_history_job")
    requests = distinct_requests(spark, data_dir).filter(F.col("Channel") != "probe")
    request_history(requests, read_table(spark, data_dir, OUTCOMES)).write.parquet(out_dir)
    return spark.read.parquet(out_dir)
