"""Cleaning operators: disguised nulls, numeric text, not-a-number text,
fill values and imputation.

Each operator works on any set of columns and runs as one projection or one
aggregate over the table; statistics for all columns share a single scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions.text import (
    is_nan_text, is_null_token, is_numeric_text, nan_text_to_null, null_tokens,
    numeric_value,
)
from churnkit.schema import NULL_TOKENS


def string_columns(df: DataFrame, cols=None):
    """Names of the string-typed columns among ``cols`` (all columns by default)."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = list(cols) if cols is not None else [f.name for f in df.schema.fields]
    return [c for c in cols if isinstance(types[c], T.StringType)]


def numeric_typed_columns(df: DataFrame, cols):
    """Names of the columns among ``cols`` holding numbers or booleans."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return [c for c in cols
            if isinstance(types[c], (T.NumericType, T.BooleanType))]


def normalize_nulls(df: DataFrame, cols=None, tokens=NULL_TOKENS) -> DataFrame:
    """Replace values that are exactly a disguised null token with NULL.

    Only string columns are touched; the match is exact (no trimming or case
    folding). Column order and every other column are preserved.
    """
    targets = string_columns(df, cols)
    return df.withColumns({c: null_tokens(c, tokens) for c in targets})


def nan_to_null(df: DataFrame, cols=None) -> DataFrame:
    """Replace text spelling not-a-number (trimmed, any case) with NULL."""
    targets = string_columns(df, cols)
    return df.withColumns({c: nan_text_to_null(c) for c in targets})


def filter_present(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col`` is neither NULL nor NaN."""
    c = F.col(col)
    dtype = dict((f.name, f.dataType) for f in df.schema.fields)[col]
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return df.filter(c.isNotNull() & ~F.isnan(c))
    return df.filter(c.isNotNull())


def _one_row_to_rows(agg_row: DataFrame, names, fields) -> DataFrame:
    """Turn a one-row aggregate with columns ``<name>__<field>`` into one row per name."""
    structs = [
        F.struct(F.lit(n).alias("column_name"),
                 *[F.col(f"`{n}__{f}`").alias(f) for f in fields])
        for n in names
    ]
    return agg_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def numeric_profile(df: DataFrame, cols) -> DataFrame:
    """Per column: present (non-NULL) values, numeric-text values and whether
    the column is numeric (present equals numeric). One scan for all columns.

    Columns already typed as numbers count every present value as numeric.
    """
    cols = list(cols)
    strings = set(string_columns(df, cols))
    aggs = []
    for c in cols:
        aggs.append(F.count(F.col(c)).alias(f"{c}__present"))
        if c in strings:
            aggs.append(F.count_if(F.coalesce(is_numeric_text(c), F.lit(False)))
                        .alias(f"{c}__numeric"))
        else:
            aggs.append(F.count(F.col(c)).alias(f"{c}__numeric"))
    prof = _one_row_to_rows(df.agg(*aggs), cols, ["present", "numeric"])
    return prof.withColumn("is_numeric", F.col("present") == F.col("numeric"))


def numeric_columns_of(profile: DataFrame):
    """Column names the profile marks numeric (a small, bounded collect)."""
    return [r["column_name"] for r in
            profile.filter("is_numeric").select("column_name").collect()]


def apply_numeric_types(df: DataFrame, numeric_cols) -> DataFrame:
    """Turn the given columns into doubles.

    Text becomes its decimal value when it is numeric text and NULL otherwise;
    number and boolean columns widen to double.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    exprs = {}
    for c in numeric_cols:
        if isinstance(types[c], T.StringType):
            exprs[c] = numeric_value(c)
        elif isinstance(types[c], T.BooleanType):
            exprs[c] = F.col(c).cast("int").cast("double")
        else:
            exprs[c] = F.col(c).cast("double")
    return df.withColumns(exprs)


def coerce_numeric(df: DataFrame, cols) -> DataFrame:
    """Make each column double when all its present values are numeric text,
    leaving other columns unchanged (one profiling scan, then a projection)."""
    return apply_numeric_types(df, numeric_columns_of(numeric_profile(df, cols)))


def value_counts(df: DataFrame, cols) -> DataFrame:
    """(column_name, value, count) for every non-NULL value of the text columns.

    The columns are stacked and counted with one grouped aggregate; partial
    aggregation collapses hot values before the shuffle.
    """
    cols = list(cols)
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("s")).select("s.*")
    return (stacked.filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").count())


def column_mode(df: DataFrame, cols) -> DataFrame:
    """Most frequent non-NULL value per text column; ties go to the smallest
    value in code-point order. Output: column_name, mode, mode_count."""
    counts = value_counts(df, cols)
    best = counts.groupBy("column_name").agg(
        F.min_by(F.struct("value", "count"),
                 F.struct((-F.col("count")).alias("neg"), F.col("value"))).alias("m"))
    return best.select("column_name", F.col("m.value").alias("mode"),
                       F.col("m.count").alias("mode_count"))


def rounded_mean(c: str) -> Column:
    """Mean of the non-NULL, non-NaN values rounded half away from zero to 2 places."""
    col = F.col(c).cast("double")
    return F.round(F.avg(F.when(~F.isnan(col), col)), 2)


def column_mean(df: DataFrame, cols) -> DataFrame:
    """Rounded mean per numeric column, all columns in one scan.
    Output: column_name, mean."""
    cols = list(cols)
    row = df.agg(*[rounded_mean(c).alias(f"{c}__mean") for c in cols])
    return _one_row_to_rows(row, cols, ["mean"])


def fit_fill_values(df: DataFrame, cols):
    """Fit one fill value per column: the mode for text, the rounded mean for numbers.

    Means and modes are computed by one job (two branches of one result).
    Returns (text_fills, numeric_fills) as dicts. Raises ValueError naming
    the first column that has no present value.
    """
    cols = list(cols)
    text_cols = string_columns(df, cols)
    num_cols = [c for c in cols if c not in text_cols]
    parts = []
    if num_cols:
        means = _one_row_to_rows(
            df.agg(*[rounded_mean(c).alias(f"{c}__mean") for c in num_cols]), num_cols, ["mean"])
        parts.append(means.select("column_name", F.lit(None).cast("string").alias("text"),
                                  F.col("mean").cast("double").alias("number")))
    if text_cols:
        modes = column_mode(df, text_cols)
        parts.append(modes.select("column_name", F.col("mode").alias("text"),
                                  F.lit(None).cast("double").alias("number")))
    fitted = parts[0]
    for p in parts[1:]:
        fitted = fitted.unionByName(p)
    found = {r["column_name"]: r for r in fitted.collect()}
    text_fills = {c: (found[c]["text"] if c in found else None) for c in text_cols}
    numeric_fills = {c: (found[c]["number"] if c in found else None) for c in num_cols}
    for c in cols:
        v = text_fills.get(c) if c in text_fills else numeric_fills.get(c)
        if v is None:
            raise ValueError(f"column {c!r} has no present value to fit a fill value from")
    return text_fills, numeric_fills


def fill_values_table(spark, cols, text_fills, numeric_fills) -> DataFrame:
    """The fitted fill values as rows: column_name, kind, text_fill, numeric_fill."""
    rows = []
    for c in cols:
        if c in text_fills:
            rows.append((c, "text", text_fills[c], None))
        else:
            rows.append((c, "numeric", None, float(numeric_fills[c])))
    return spark.createDataFrame(
        rows, "column_name string, kind string, text_fill string, numeric_fill double")


def impute(df: DataFrame, text_fills, numeric_fills) -> DataFrame:
    """Replace every NULL (and NaN in number columns) with its column's fill value."""
    exprs = {}
    for c, v in text_fills.items():
        exprs[c] = F.coalesce(F.col(c), F.lit(v))
    for c, v in numeric_fills.items():
        col = F.col(c)
        exprs[c] = F.when(col.isNull() | F.isnan(col), F.lit(float(v))).otherwise(col)
    return df.withColumns(exprs)


def missing_value_report(df: DataFrame, cols) -> DataFrame:
    """Per text column: rows, NULLs, disguised null tokens, nan spellings and
    the remaining present values, all columns in one scan."""
    cols = list(cols)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        col = F.col(c)
        token = F.coalesce(is_null_token(col), F.lit(False))
        nan = F.coalesce(is_nan_text(col), F.lit(False)) & ~token
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__null_count"),
            F.count_if(token).alias(f"{c}__token_count"),
            F.count_if(nan).alias(f"{c}__nan_count"),
        ]
    row = df.agg(*aggs)
    for c in cols:
        row = row.withColumn(f"{c}__rows", F.col("__rows"))
    out = _one_row_to_rows(
        row, cols, ["rows", "null_count", "token_count", "nan_count"])
    return out.withColumn(
        "present_count",
        F.col("rows") - F.col("null_count") - F.col("token_count") - F.col("nan_count"))
