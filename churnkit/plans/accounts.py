"""Jobs over the labelled customer table ``churn_accounts``.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame (fitting steps run their statistics passes eagerly).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import cleaning, encoding, features, ordering
from churnkit.plans.preprocessing import fit_preprocessing, model_features
from churnkit.schema import (
    ACCOUNT_COLUMNS, ACCOUNT_TEXT_COLUMNS, AGE_TENURE, BALANCE_SALARY, FEATURES,
    KEY, LABEL, MODEL_FEATURES,
)
from churnkit.sources.tables import read_table

ACCOUNTS = "churn_accounts"


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCOUNTS).select(*ACCOUNT_COLUMNS)


def _normalized(spark, data_dir):
    return cleaning.normalize_nulls(accounts(spark, data_dir), ACCOUNT_TEXT_COLUMNS)


def _coerced(spark, data_dir):
    """coerce_numeric over the normalized table, plus the fitted numeric columns."""
    df = _normalized(spark, data_dir)
    numeric = cleaning.numeric_columns_of(cleaning.numeric_profile(df, FEATURES))
    return cleaning.apply_numeric_types(df, numeric), numeric


def _cleaned(spark, data_dir):
    """Coerced table with nan spellings made NULL in the text feature columns."""
    df, numeric = _coerced(spark, data_dir)
    text = [c for c in FEATURES if c not in numeric]
    return cleaning.nan_to_null(df, text), text, numeric


def _imputed(spark, data_dir):
    df, text, numeric = _cleaned(spark, data_dir)
    text_fills, numeric_fills = cleaning.fit_fill_values(df, FEATURES)
    return cleaning.impute(df, text_fills, numeric_fills), text, numeric


def normalize_nulls(spark, data_dir):
    """Disguised null tokens become NULL in the 13 text columns."""
    return _normalized(spark, data_dir)


def nan_to_null(spark, data_dir):
    """After disguised nulls, text spelling not-a-number becomes NULL."""
    return cleaning.nan_to_null(_normalized(spark, data_dir), ACCOUNT_TEXT_COLUMNS)


def numeric_profile(spark, data_dir):
    """Present and numeric-text counts per feature column."""
    return cleaning.numeric_profile(_normalized(spark, data_dir), FEATURES)


def coerce_numeric(spark, data_dir):
    """Feature columns whose present values are all numeric text become double."""
    return _coerced(spark, data_dir)[0]


def column_mode(spark, data_dir):
    """Most frequent value of each text feature column."""
    df, text, _ = _cleaned(spark, data_dir)
    return cleaning.column_mode(df, text)


def column_mean(spark, data_dir):
    """Rounded mean of each numeric feature column."""
    df, numeric = _coerced(spark, data_dir)
    return cleaning.column_mean(df, [c for c in FEATURES if c in numeric])


def fill_values(spark, data_dir):
    """One fitted fill value per feature column."""
    df, _, _ = _cleaned(spark, data_dir)
    text_fills, numeric_fills = cleaning.fit_fill_values(df, FEATURES)
    return cleaning.fill_values_table(spark, FEATURES, text_fills, numeric_fills)


def impute(spark, data_dir):
    """Every missing feature value replaced by its fitted fill value."""
    return _imputed(spark, data_dir)[0]


def missing_value_report(spark, data_dir):
    """NULL, token, nan and present counts per raw text column."""
    return cleaning.missing_value_report(accounts(spark, data_dir), ACCOUNT_TEXT_COLUMNS)


def preprocess_features(spark, data_dir):
    """Full preprocessing fitted and applied on churn_accounts."""
    df = accounts(spark, data_dir)
    model = fit_preprocessing(df)
    return model_features(model, df, [KEY])


def frequency_index(spark, data_dir):
    """Codes of the imputed Geography values by falling frequency."""
    df, _, _ = _imputed(spark, data_dir)
    return encoding.frequency_index(df, "Geography")


def category_dictionary(spark, data_dir):
    """Value, code and count of every imputed text feature value."""
    df, text, _ = _imputed(spark, data_dir)
    d = encoding.category_dictionary(df, text)
    return d.orderBy("column_name", "value")


def category_cardinality(spark, data_dir):
    """Distinct and single-occurrence values per text feature column."""
    df, text, _ = _cleaned(spark, data_dir)
    counts = cleaning.value_counts(df, text)
    return counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.count_if(F.col("count") == 1).alias("single_values"))


def duplicate_key_profile(spark, data_dir):
    """Distinct, repeated values and rows holding them, per stored column."""
    counts = cleaning.value_counts(accounts(spark, data_dir), ACCOUNT_COLUMNS)
    prof = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.count_if(F.col("count") > 1).alias("repeated_values"),
        F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0))
        .cast("bigint").alias("repeated_rows"))
    names = F.explode(F.array(*[F.lit(c) for c in ACCOUNT_COLUMNS])).alias("column_name")
    all_cols = spark.range(1).select(names)
    return (all_cols.join(F.broadcast(prof), "column_name", "left")
            .select("column_name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("distinct_values", "repeated_values", "repeated_rows")]))


def age_tenure_ratio(spark, data_dir):
    """Age / Tenure on the coerced table, 0.0 where Tenure is 0."""
    df = features.add_ratio(_coerced(spark, data_dir)[0], "Age", "Tenure", AGE_TENURE)
    return df.select(KEY, "Age", "Tenure", AGE_TENURE)


def balance_salary_ratio(spark, data_dir):
    """Balance / EstimatedSalary on the coerced table, 0.0 where salary is 0."""
    df = features.add_ratio(_coerced(spark, data_dir)[0], "Balance", "EstimatedSalary",
                            BALANCE_SALARY)
    return df.select(KEY, "Balance", "EstimatedSalary", BALANCE_SALARY)


def satisfaction_base(spark, data_dir):
    """Noise-free satisfaction base from product count and label."""
    df = accounts(spark, data_dir)
    return df.select(KEY, features.satisfaction_base("NumOfProducts", LABEL).alias("base"))


def gaussian_noise(spark, data_dir, seed=42):
    """Seeded N(0, 0.8) noise per account key."""
    from churnkit.functions.hashing import gaussian_noise as noise
    return accounts(spark, data_dir).select(KEY, noise(KEY, seed).alias("noise"))


def satisfaction_score(spark, data_dir, seed=42):
    """Integer satisfaction score 1..5 from base plus seeded noise."""
    df = accounts(spark, data_dir)
    base = features.satisfaction_base("NumOfProducts", LABEL)
    return df.select(KEY, features.satisfaction_score(base, KEY, seed)
                     .alias("RecentSatisfactionScore"))


def train_test_split(spark, data_dir, seed=42):
    """80/20 split by seeded hash of the key."""
    return ordering.train_test_split(accounts(spark, data_dir), KEY, seed).select(
        KEY, "h", "split")


def label_counts(spark, data_dir):
    """Rows per label text (NULL is its own group)."""
    return accounts(spark, data_dir).groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))


def split_label_counts(spark, data_dir, seed=42):
    """Rows per split side and label text."""
    split = ordering.train_test_split(accounts(spark, data_dir), KEY, seed)
    return split.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("rows"))


def select_features(spark, data_dir):
    """The 14 preprocessed features of each account as one array."""
    return features.select_features(preprocess_features(spark, data_dir), KEY,
                                    MODEL_FEATURES)


def drop_columns(spark, data_dir):
    """Every account without its identifier."""
    return accounts(spark, data_dir).drop(KEY)


def feature_label_split(spark, data_dir):
    """Key, the 12 text features and a numeric label."""
    return features.feature_label_split(accounts(spark, data_dir), KEY, FEATURES, LABEL)


def filter_present(spark, data_dir):
    """Typed accounts whose Balance is neither NULL nor NaN."""
    return cleaning.filter_present(read_table(spark, data_dir, "typed_accounts"), "Balance")
