"""How far the feature values of arriving requests have drifted from training.

Bins are fitted on ``churn_accounts``: tenths of the rows for numbers, the most
frequent values for text, one bin for missing values. Every week's requests are
then counted into the same bins, and the two distributions are compared by the
population stability index.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.timeparts import utc_day
from churnkit.operators import ranking
from churnkit.operators.cleaning import string_columns
from churnkit.plans.accounts import accounts
from churnkit.plans.preprocessing import fit_preprocessing, stage_of
from churnkit.plans.requests import distinct_requests
from churnkit.plans.stages import MissingValueImputerModel
from churnkit.schema import FEATURES

#: Bins of present values; missing ones have a bin of their own after them.
BINS = 10
#: Shares below this count as this much, so that an empty bin has a finite weight.
SMALLEST_SHARE = 0.0001


def decile_edges(df: DataFrame, columns, bins=BINS) -> dict:
    """Per number column the distinct values at positions ceil(k n / bins), k = 1 to
    bins - 1, of its n present values in ascending order."""
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns])).alias("v"))
    counts = values.select("v.*").filter(F.col("value").isNotNull()).groupBy("name", "value").agg(F.count("*").alias("n"))
    counts = ranking.running_sum(ranking.in_order(counts, "name", "value"), ["name"], "n", "up_to")
    totals = counts.groupBy("name").agg(F.sum("n").alias("total"))
    position = F.expr(f"transform(sequence(1, {bins - 1}), k -> (k * total + {bins - 1}) div {bins})")
    at = F.exists(position, lambda p: (p > F.col("up_to") - F.col("n")) & (p <= F.col("up_to")))
    edges = {c: [] for c in columns}
    for row in counts.join(totals, "name").filter(at).select("name", "value").collect():  # bins - 1 for each column
        edges[row.name].append(row.value)
    return {c: sorted(found) for c, found in edges.items()}


def frequent_values(df: DataFrame, columns, n=BINS - 1) -> dict:
    """Per text column its ``n`` most frequent values, ties to the smaller one."""
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns])).alias("v"))
    counts = values.select("v.*").filter(F.col("value").isNotNull()).groupBy("name", "value").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("n"), "value"))
    found = {c: [] for c in columns}
    for row in counts.withColumn("place", place).filter(F.col("place") <= n).orderBy("name", "place").collect():
        found[row.name].append(row.value)
    return found


def _bin(column: str, known: list, is_text: bool) -> Column:
    """The value's bin from 0: below which edge, or which frequent value; the last is for missing ones."""
    value = F.col(column)
    if is_text:
        place = F.array_position(F.array(*map(F.lit, known)).cast("array<string>"), value)
        place = F.when(place > 0, place - 1).otherwise(BINS - 1)
    else:
        place = F.size(F.filter(F.array(*map(F.lit, known)).cast("array<double>"), lambda e: e < value))
    return F.when(value.isNull(), BINS).otherwise(place).cast("int")


def _in_bins(df: DataFrame, bins: dict, keys) -> DataFrame:
    """keys, column_name and bin: a row for each value."""
    return df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), b.alias("bin")) for c, b in bins.items()])).alias("v")).select(*keys, "v.*")


def _counts(condition: Column) -> Column:
    return F.array(*[F.count_if((F.col("bin") == i) & condition) for i in range(BINS + 1)])


def _stability_index(counts: str, reference: str) -> Column:
    """Sum over all bins of (p - q) ln(p / q); NULL where there are no rows."""
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, n: a + n)
    p = F.transform(counts, lambda n: F.greatest(F.try_divide(n, total), F.lit(SMALLEST_SHARE)))
    terms = F.zip_with(p, reference, lambda p, q: (p - q) * F.log(p / q))
    return F.when(total > 0, F.aggregate(terms, F.lit(0.0), lambda a, t: a + t))


def feature_drift(reference: DataFrame, requests: DataFrame, columns=FEATURES) -> DataFrame:
    """week, column_name, requests, psi and psi_without_probes.

    Both tables hold cleaned columns: numbers as doubles, missing values as NULL.
    ``requests`` also have SubmittedAt and Channel.
    """
    text = string_columns(reference, columns)
    known = decile_edges(reference, [c for c in columns if c not in text]) | frequent_values(reference, text)
    bins = {c: _bin(c, known[c], c in text) for c in columns}
    shares = {}
    for row in _in_bins(reference, bins, []).groupBy("column_name").agg(_counts(F.lit(True)).alias("n")).collect():
        shares[row.column_name] = [max(n / sum(row.n), SMALLEST_SHARE) for n in row.n]
    shares = reference.sparkSession.createDataFrame(list(shares.items()), "column_name string, reference array<double>")
    weekly = (_in_bins(requests.withColumn("week", F.trunc(utc_day("SubmittedAt"), "week")), bins, ["week", "Channel"])
              .groupBy("week", "column_name")
              .agg(F.count("*").alias("requests"), _counts(F.lit(True)).alias("all"), _counts(F.col("Channel") != "probe").alias("real")))
    return weekly.join(F.broadcast(shares), "column_name").select(  # a row for each column
        "week", "column_name", "requests", _stability_index("all", "reference").alias("psi"),
        _stability_index("real", "reference").alias("psi_without_probes"))


def feature_drift_report(spark, data_dir):
    """Measure per feature and submission week how far requests drifted from the accounts."""
    df = accounts(spark, data_dir)
    model = fit_preprocessing(df)
    cleaning = PipelineModel(model.stages[:model.stages.index(stage_of(model, MissingValueImputerModel))])
    return feature_drift(cleaning.transform(df), cleaning.transform(distinct_requests(spark, data_dir)))

