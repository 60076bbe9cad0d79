"""Jobs over raw CSV account exports and table exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.plans.accounts import accounts
from churnkit.schema import ACCOUNT_COLUMNS, ACCOUNT_TEXT_COLUMNS, KEY, LABEL
from churnkit.session import new_work_dir
from churnkit.sources import csv_lines, sinks
from churnkit.sources.tables import read_table

FILES = "account_files"


def _lines(spark, data_dir):
    return read_table(spark, data_dir, FILES).select("file_name", "line_no", "line")


def csv_scan(spark, data_dir):
    """Every data line of the exports as 14 nullable text fields."""
    return csv_lines.scan_text(_lines(spark, data_dir))


def csv_scan_inferred(spark, data_dir):
    """The exports with one inferred type per column."""
    return csv_lines.scan_inferred(_lines(spark, data_dir))


def typed_scan(spark, data_dir):
    """The exports under the declared typed schema."""
    return csv_lines.scan_typed(_lines(spark, data_dir))


def account_file_ingest(spark, data_dir, out_dir=None):
    """Validated landing table of the exports; malformed lines quarantined.

    Writes ``landing`` and ``quarantine`` Parquet tables under ``out_dir``
    (a fresh folder below the checkpoint root by default) and returns the
    landing table as written.
    """
    out_dir = out_dir or new_work_dir(spark, "account_file_ingest")
    landing, quarantine = csv_lines.ingest(_lines(spark, data_dir))
    landing.write.mode("errorifexists").parquet(out_dir + "/landing")
    quarantine.write.mode("errorifexists").parquet(out_dir + "/quarantine")
    return spark.read.parquet(out_dir + "/landing")


def refresh_accounts(current: DataFrame, exports: DataFrame) -> DataFrame:
    """Every customer's newest record and how it changed: inserted, updated or unchanged.

    ``exports`` are landing rows; those without a 1 or 0 as label are passed over.
    A newer file name, then a later line, wins. Refreshing the result with the same
    exports changes nothing.
    """
    texts = F.struct(*ACCOUNT_TEXT_COLUMNS)
    newest = (exports.filter(F.col(LABEL).isin("0", "1"))
              .groupBy(KEY).agg(F.max_by(texts, F.struct("file_name", "line_no")).alias("new")))
    both = current.select(KEY, texts.alias("old")).join(newest, KEY, "full")
    change = (F.when(F.col("old").isNull(), "inserted")
              .when(F.col("new").isNull() | F.col("new").eqNullSafe(F.col("old")), "unchanged").otherwise("updated"))
    return both.select(KEY, change.alias("change"), F.coalesce("new", "old").alias("r")).select(KEY, "r.*", "change")


def account_refresh_job(spark, data_dir, out_dir=None):
    """Bring the labelled accounts up to date from the CSV exports.

    Ingests the exports as ``account_file_ingest`` does and writes the refreshed
    accounts beside its tables, as ``accounts``, which are returned.
    """
    out_dir = out_dir or new_work_dir(spark, "account_refresh_job")
    refreshed = refresh_accounts(accounts(spark, data_dir), account_file_ingest(spark, data_dir, out_dir))
    refreshed.write.mode("errorifexists").parquet(out_dir + "/accounts")
    return spark.read.parquet(out_dir + "/accounts")


def csv_sink(spark, data_dir, out_dir=None):
    """churn_accounts written as CSV files with a header and read back."""
    out_dir = out_dir or new_work_dir(spark, "csv_sink")
    df = accounts(spark, data_dir)
    sinks.write_csv(df, out_dir)
    return sinks.read_csv(spark, out_dir, df.schema)


def json_records(spark, data_dir, out_dir=None):
    """One JSON object per account, every column present; also written as
    JSON-lines files under ``out_dir``."""
    out_dir = out_dir or new_work_dir(spark, "json_records")
    df = accounts(spark, data_dir)
    records = df.select(KEY, sinks.json_record(ACCOUNT_COLUMNS).alias("record"))
    sinks.write_json_lines(df, out_dir)
    return records
