"""Jobs over submitted score requests (``score_requests``).

A request may be delivered more than once; rows equal in RequestId and
LoadedAt are copies. Unless stated otherwise a job works on one row per
RequestId: its earliest-loaded delivery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnkit.functions.text import is_nan_text, null_tokens, nan_text_to_null
from churnkit.functions.timeparts import micros_between, utc_day
from churnkit.operators import ordering
from churnkit.plans.accounts import accounts
from churnkit.plans.preprocessing import fit_preprocessing, model_features
from churnkit.schema import FEATURES, MODEL_FEATURES, REQUEST_COLUMNS, REQUEST_KEY
from churnkit.sources.tables import read_table

REQUESTS = "score_requests"
TEXT_FEATURES = ["Surname", "Geography", "Gender"]
LATE_AFTER_MICROS = 2 * 3_600_000_000


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REQUESTS).select(*REQUEST_COLUMNS)


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per RequestId: its earliest-loaded delivery, all 19 columns."""
    return ordering.earliest_delivery(requests(spark, data_dir), REQUEST_KEY, "LoadedAt")


def preprocess_requests(spark, data_dir, model=None):
    """(model, features) with preprocessing fitted on churn_accounts applied to
    the distinct requests: RequestId, CustomerId and the 14 doubles."""
    if model is None:
        model = fit_preprocessing(accounts(spark, data_dir))
    feats = model_features(model, distinct_requests(spark, data_dir),
                           [REQUEST_KEY, "CustomerId"])
    return model, feats


def preprocess_score_requests(spark, data_dir):
    """Requests turned into model features with state frozen at fit time."""
    return preprocess_requests(spark, data_dir)[1]


def encode_categories(spark, data_dir):
    """Codes of the cleaned, filled text features of every distinct request."""
    _, feats = preprocess_requests(spark, data_dir)
    return feats.select(REQUEST_KEY, *TEXT_FEATURES)


def unseen_category_rates(spark, data_dir):
    """Per text feature: distinct requests and how many carry an unseen value."""
    codes = encode_categories(spark, data_dir)
    row = codes.agg(F.count(F.lit(1)).alias("requests"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in TEXT_FEATURES])
    out = row.select("requests", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("unseen"))
        for c in TEXT_FEATURES])).alias("r"))
    return out.select(
        "r.column_name", "requests", "r.unseen",
        F.try_divide(F.col("r.unseen").cast("double"),
                     F.col("requests").cast("double")).alias("unseen_share"))


def approx_category_cardinality(spark, data_dir, relative_sd=0.01):
    """Daily estimate of distinct cleaned values per text feature (HyperLogLog++)."""
    df = distinct_requests(spark, data_dir)
    stacked = df.select(utc_day("SubmittedAt").alias("day"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 nan_text_to_null(null_tokens(c)).alias("value"))
        for c in TEXT_FEATURES])).alias("s"))
    return (stacked.groupBy("day", F.col("s.column_name").alias("column_name"))
            .agg(F.approx_count_distinct("s.value", relative_sd).alias("approx_distinct")))


def row_number(spark, data_dir):
    """Every stored row numbered 0..n-1 by (LoadedAt, RequestId)."""
    df = requests(spark, data_dir).select("RequestId", "LoadedAt")
    return ordering.row_number(df, ["LoadedAt", "RequestId"]).select(
        "Row_Number", "RequestId", "LoadedAt")


def restore_order(spark, data_dir):
    """Preprocessed distinct requests with the row number of their earliest
    delivery, returned in that order."""
    numbered = ordering.row_number(requests(spark, data_dir), ["LoadedAt", "RequestId"])
    first = numbered.groupBy(REQUEST_KEY).agg(
        F.min_by(F.struct(*[F.col(c) for c in numbered.columns]),
                 F.col("Row_Number")).alias("r")).select("r.*")
    model = fit_preprocessing(accounts(spark, data_dir))
    feats = model_features(model, first, ["Row_Number", REQUEST_KEY, "CustomerId"])
    return feats.orderBy("Row_Number")


def first_requests(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` distinct RequestIds whose earliest delivery has the smallest
    (LoadedAt, RequestId), each as that delivery.

    The first occurrence of a RequestId in (LoadedAt, RequestId) order is its
    earliest delivery, so a short ordered prefix answers the question; the
    prefix grows only if repeated deliveries crowd it.
    """
    order = ["LoadedAt", REQUEST_KEY]
    m = max(2 * n, n + 8)
    while True:
        prefix = df.orderBy(*order).limit(m)
        have, rows = prefix.agg(F.count_distinct(REQUEST_KEY), F.count(F.lit(1))).first()
        if have >= n or rows < m:
            break
        m *= 4
    return ordering.earliest_delivery(prefix, REQUEST_KEY, "LoadedAt").orderBy(*order).limit(n)


def limit_rows(spark, data_dir, n=5):
    """The first five distinct requests in stored order."""
    return first_requests(requests(spark, data_dir), n)


def request_volume_by_customer(spark, data_dir, top=10):
    """The ten customers with the most distinct requests, and their share."""
    req = requests(spark, data_dir).select(REQUEST_KEY, "CustomerId") \
        .dropDuplicates([REQUEST_KEY])
    per_customer = req.groupBy("CustomerId").agg(F.count(F.lit(1)).alias("requests"))
    total = req.agg(F.count(F.lit(1)).alias("__total")).withColumn("__one", F.lit(1))
    leaders = per_customer.orderBy(F.col("requests").desc(), F.col("CustomerId")).limit(top)
    ranked = leaders.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("requests").desc(), F.col("CustomerId"))).cast("int"))
    return (ranked.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
            .select("rank", "CustomerId", "requests",
                    (F.col("requests") / F.col("__total")).alias("share")))


def batch_summary(spark, data_dir):
    """Per batch file: distinct requests and customers and its time range."""
    df = requests(spark, data_dir).filter(F.col("BatchId").isNotNull())
    return df.groupBy("BatchId").agg(
        F.count_distinct(REQUEST_KEY).alias("requests"),
        F.count_distinct("CustomerId").alias("customers"),
        F.min("SubmittedAt").alias("first_submitted"),
        F.max("SubmittedAt").alias("last_submitted"),
        F.max("LoadedAt").alias("last_loaded"))


def late_request_report(spark, data_dir):
    """Per UTC submission day: requests, late arrivals and redeliveries."""
    per_request = requests(spark, data_dir).groupBy(REQUEST_KEY).agg(
        F.min_by(F.col("SubmittedAt"), F.col("LoadedAt")).alias("submitted"),
        F.min("LoadedAt").alias("loaded"),
        F.count(F.lit(1)).alias("deliveries"))
    late = micros_between("submitted", "loaded") > F.lit(LATE_AFTER_MICROS)
    daily = per_request.groupBy(utc_day("submitted").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(late).alias("late"),
        F.count_if(F.col("deliveries") > 1).alias("redelivered"))
    return daily.withColumn("late_share", F.col("late") / F.col("requests"))
