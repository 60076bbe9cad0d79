"""Reference SQL (DuckDB dialect) for the score_requests jobs, including the
final results of the streaming jobs, which equal their batch definitions."""

from churnkit.plans.accounts_sql import (
    TEXT_FEATURES, cleaned, dictionary_cte, fills_cte, filled, nan, preprocess_sql, tok,
)
from churnkit.schema import FEATURES, REQUEST_COLUMNS

DISTINCT_REQUESTS = ("SELECT * FROM score_requests QUALIFY row_number() OVER "
                     "(PARTITION BY RequestId ORDER BY LoadedAt) = 1")

_DAY = "CAST(timezone('UTC', SubmittedAt) AS DATE)"

PREPROCESS_SCORE_REQUESTS_SQL = preprocess_sql(
    "churn_accounts", f"({DISTINCT_REQUESTS})", keep=("RequestId", "CustomerId"),
    extra=("RequestId",))

MODEL_SAVE_LOAD_SQL = PREPROCESS_SCORE_REQUESTS_SQL

ENCODE_CATEGORIES_SQL = (f"SELECT RequestId, {', '.join(TEXT_FEATURES)} "
                         f"FROM ({PREPROCESS_SCORE_REQUESTS_SQL})")

UNSEEN_CATEGORY_RATES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS requests, count_if({c} IS NULL) AS unseen, "
    f"count_if({c} IS NULL) / count(*) AS unseen_share FROM ({ENCODE_CATEGORIES_SQL})"
    for c in TEXT_FEATURES)

ROW_NUMBER_SQL = ("SELECT row_number() OVER (ORDER BY LoadedAt, RequestId) - 1 AS Row_Number, "
                  "RequestId, LoadedAt FROM score_requests")

_FIRST_ROW = ("SELECT RequestId, min(Row_Number) AS Row_Number FROM (SELECT RequestId, "
              "row_number() OVER (ORDER BY LoadedAt, RequestId) - 1 AS Row_Number "
              "FROM score_requests) GROUP BY RequestId")

RESTORE_ORDER_SQL = (
    f"SELECT r.Row_Number, p.* FROM ({PREPROCESS_SCORE_REQUESTS_SQL}) p "
    f"JOIN ({_FIRST_ROW}) r USING (RequestId) ORDER BY r.Row_Number")

LIMIT_ROWS_SQL = (f"SELECT {', '.join(REQUEST_COLUMNS)} FROM ({DISTINCT_REQUESTS}) "
                  f"ORDER BY LoadedAt, RequestId LIMIT 5")

REQUEST_VOLUME_BY_CUSTOMER_SQL = (
    f"WITH d AS ({DISTINCT_REQUESTS}), c AS (SELECT CustomerId, count(*) AS requests FROM d "
    f"GROUP BY CustomerId) SELECT CAST(row_number() OVER (ORDER BY requests DESC, CustomerId) "
    f"AS INTEGER) AS rank, CustomerId, requests, requests / (SELECT count(*) FROM d) AS share "
    f"FROM c ORDER BY requests DESC, CustomerId LIMIT 10")

BATCH_SUMMARY_SQL = (
    "SELECT BatchId, count(DISTINCT RequestId) AS requests, count(DISTINCT CustomerId) AS customers, "
    "min(SubmittedAt) AS first_submitted, max(SubmittedAt) AS last_submitted, "
    "max(LoadedAt) AS last_loaded FROM score_requests WHERE BatchId IS NOT NULL GROUP BY BatchId")

LATE_REQUEST_REPORT_SQL = (
    f"WITH r AS (SELECT RequestId, arg_min(SubmittedAt, LoadedAt) AS SubmittedAt, "
    f"min(LoadedAt) AS loaded, count(*) AS deliveries FROM score_requests GROUP BY RequestId) "
    f"SELECT {_DAY} AS day, count(*) AS requests, "
    f"count_if(epoch_us(loaded) - epoch_us(SubmittedAt) > 7200000000) AS late, "
    f"count_if(deliveries > 1) AS redelivered, "
    f"count_if(epoch_us(loaded) - epoch_us(SubmittedAt) > 7200000000) / count(*) AS late_share "
    f"FROM r GROUP BY day")

APPROX_CATEGORY_CARDINALITY_SQL = (
    f"WITH d AS ({DISTINCT_REQUESTS}) "
    + " UNION ALL ".join(
        f"SELECT {_DAY} AS day, '{c}' AS column_name, count(DISTINCT {nan(tok(c))}) AS approx_distinct "
        f"FROM d GROUP BY day" for c in TEXT_FEATURES))

STREAMING_REQUEST_DEDUP_SQL = DISTINCT_REQUESTS


def _missing(c):
    return (f"({c} IS NULL OR {c} IN ('_', '', ' ') OR lower(trim({c})) = 'nan')")


STREAMING_MISSING_RATES_SQL = (
    f"WITH d AS ({DISTINCT_REQUESTS}) "
    + " UNION ALL ".join(
        f"SELECT {_DAY} AS day, '{c}' AS column_name, count(*) AS requests, "
        f"count_if({_missing(c)}) AS missing FROM d GROUP BY day" for c in FEATURES))

_CODED_WITH_DAY = preprocess_sql(
    "churn_accounts", f"({DISTINCT_REQUESTS})", keep=("RequestId", "SubmittedAt"),
    extra=("RequestId", "SubmittedAt"))

STREAMING_UNSEEN_CATEGORIES_SQL = (
    f"WITH p AS ({_CODED_WITH_DAY}) "
    + " UNION ALL ".join(
        f"SELECT {_DAY} AS day, '{c}' AS column_name, count(*) AS requests, "
        f"count_if({c} IS NULL) AS unseen FROM p GROUP BY day" for c in TEXT_FEATURES))

STREAMING_HOURLY_REQUEST_COUNTS_SQL = (
    f"WITH d AS ({DISTINCT_REQUESTS}), w AS (SELECT Channel, "
    f"timezone('UTC', date_trunc('hour', SubmittedAt)) AS window_start, "
    f"epoch_us(LoadedAt) > epoch_us(date_trunc('hour', SubmittedAt)) + 3 * 3600000000 AS late "
    f"FROM d) SELECT window_start, Channel, count_if(NOT late) AS requests, "
    f"count_if(late) AS late FROM w GROUP BY window_start, Channel")


def statements():
    return {
        "preprocess_score_requests": PREPROCESS_SCORE_REQUESTS_SQL,
        "model_save_load": MODEL_SAVE_LOAD_SQL,
        "encode_categories": ENCODE_CATEGORIES_SQL,
        "unseen_category_rates": UNSEEN_CATEGORY_RATES_SQL,
        "row_number": ROW_NUMBER_SQL,
        "restore_order": RESTORE_ORDER_SQL,
        "limit_rows": LIMIT_ROWS_SQL,
        "request_volume_by_customer": REQUEST_VOLUME_BY_CUSTOMER_SQL,
        "batch_summary": BATCH_SUMMARY_SQL,
        "late_request_report": LATE_REQUEST_REPORT_SQL,
        "streaming_request_dedup": STREAMING_REQUEST_DEDUP_SQL,
        "streaming_missing_rates": STREAMING_MISSING_RATES_SQL,
        "streaming_unseen_categories": STREAMING_UNSEEN_CATEGORIES_SQL,
        "streaming_hourly_request_counts": STREAMING_HOURLY_REQUEST_COUNTS_SQL,
    }


# Exact distinct counts; the job's estimate must lie within 5% of them.
EXACT_DAILY_DISTINCT_SQL = APPROX_CATEGORY_CARDINALITY_SQL
