"""Reference SQL (DuckDB dialect) for the churn_accounts jobs.

Each ``<QUERY>_SQL`` constant states, over views named after the tables,
what the job of the same name in ``churnkit.plans.accounts`` returns. The
preprocessing statements are generated from one template, so the fitting
and applying relations can differ (fit on training rows, apply to others).
"""

from churnkit.functions.text import NUMERIC_TEXT_PATTERN
from churnkit.schema import ACCOUNT_COLUMNS, ACCOUNT_TEXT_COLUMNS, FEATURES, MODEL_FEATURES

# Feature kinds of churn_accounts under the numeric-text rule.
TEXT_FEATURES = ["Surname", "Geography", "Gender"]
NUMERIC_FEATURES = [c for c in FEATURES if c not in TEXT_FEATURES]


def tok(c):
    return f"CASE WHEN {c} IN ('_', '', ' ') THEN NULL ELSE {c} END"


def nan(c):
    return f"CASE WHEN lower(trim({c})) = 'nan' THEN NULL ELSE {c} END"


def isnum(c):
    v = f"TRY_CAST(trim({c}) AS DOUBLE)"
    return (f"(regexp_matches(trim({c}), '{NUMERIC_TEXT_PATTERN}') "
            f"AND {v} > -2147483649 AND {v} < 2147483648)")


def num(c):
    return f"CASE WHEN {isnum(c)} THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def mean2(c):
    return f"round(avg({c})::DECIMAL(38,10), 2)::DOUBLE"


def unpivot(cols, rel, value_expr=lambda c: c):
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {value_expr(c)} AS value FROM {rel}" for c in cols)


NORMALIZED = ("SELECT CustomerId, " + ", ".join(f"{tok(c)} AS {c}" for c in ACCOUNT_TEXT_COLUMNS)
              + " FROM churn_accounts")


def coerced(rel):
    """Tokens nulled, numeric columns as doubles (fitted kinds of churn_accounts)."""
    cols = ["CustomerId"] + [
        (f"{num(tok(c))} AS {c}" if c in NUMERIC_FEATURES else f"{tok(c)} AS {c}")
        for c in ACCOUNT_TEXT_COLUMNS]
    return f"SELECT {', '.join(cols)} FROM {rel}"


def cleaned(rel, extra=()):
    """coerced() plus nan spellings nulled in the text features."""
    cols = ["CustomerId"] + list(extra) + [
        (f"{num(tok(c))} AS {c}" if c in NUMERIC_FEATURES
         else f"{nan(tok(c))} AS {c}" if c in TEXT_FEATURES else f"{tok(c)} AS {c}")
        for c in ACCOUNT_TEXT_COLUMNS]
    return f"SELECT {', '.join(cols)} FROM {rel}"


def fills_cte(fit_rel):
    """CTEs fit_clean, modes, means over the fitting relation."""
    return (f"fit_clean AS ({cleaned(fit_rel)}), "
            f"fit_counts AS (SELECT column_name, value, count(*) AS n FROM "
            f"({unpivot(TEXT_FEATURES, 'fit_clean')}) WHERE value IS NOT NULL "
            f"GROUP BY column_name, value), "
            f"modes AS (SELECT column_name, value FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY column_name ORDER BY n DESC, value) AS r FROM fit_counts) WHERE r = 1), "
            f"means AS (SELECT " + ", ".join(f"{mean2(c)} AS {c}" for c in NUMERIC_FEATURES)
            + " FROM fit_clean)")


def filled(rel_alias, extra=()):
    cols = ["x.CustomerId"] + [f"x.{e}" for e in extra]
    for c in ACCOUNT_TEXT_COLUMNS:
        if c in TEXT_FEATURES:
            cols.append(f"coalesce(x.{c}, (SELECT value FROM modes WHERE column_name = '{c}')) AS {c}")
        elif c in NUMERIC_FEATURES:
            cols.append(f"coalesce(x.{c}, (SELECT {c} FROM means)) AS {c}")
        else:
            cols.append(f"x.{c}")
    return f"SELECT {', '.join(cols)} FROM {rel_alias} x"


def dictionary_cte():
    """CTE dict over fit_filled: column_name, value, code, count."""
    return (f"dict AS (SELECT column_name, value, "
            f"(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::DOUBLE AS code, "
            f"count(*) AS count FROM ({unpivot(TEXT_FEATURES, 'fit_filled')}) GROUP BY column_name, value)")


def ratio(a, b):
    return f"CASE WHEN {b} = 0 THEN 0.0 ELSE {a} / {b} END"


def preprocess_sql(fit_rel, apply_rel, keep=("CustomerId",), extra=()):
    """Fit on ``fit_rel``, apply to ``apply_rel``: keep columns and 14 doubles."""
    enc = []
    for c in FEATURES:
        if c in TEXT_FEATURES:
            enc.append(f"(SELECT code FROM dict d WHERE d.column_name = '{c}' AND d.value = a.{c}) AS {c}")
        else:
            enc.append(f"a.{c}")
    body = (f"WITH {fills_cte(fit_rel)}, fit_filled AS ({filled('fit_clean')}), "
            f"{dictionary_cte()}, "
            f"app_clean AS ({cleaned(apply_rel, extra)}), app_filled AS ({filled('app_clean', extra)}), "
            f"coded AS (SELECT {', '.join(['a.' + k for k in keep])}, {', '.join(enc)} FROM app_filled a) "
            f"SELECT {', '.join(keep)}, {', '.join(FEATURES)}, "
            f"{ratio('Age', 'Tenure')} AS Age_Tenure_Ratio, "
            f"{ratio('Balance', 'EstimatedSalary')} AS Balance_Salary_Ratio FROM coded")
    return body


NORMALIZE_NULLS_SQL = NORMALIZED

NAN_TO_NULL_SQL = ("SELECT CustomerId, " + ", ".join(f"{nan(c)} AS {c}" for c in ACCOUNT_TEXT_COLUMNS)
                   + f" FROM ({NORMALIZED})")

NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS present, count_if({isnum(c)}) AS numeric, "
    f"count({c}) = count_if({isnum(c)}) AS is_numeric FROM ({NORMALIZED})" for c in FEATURES)

COERCE_NUMERIC_SQL = coerced("churn_accounts")

COLUMN_MODE_SQL = (
    f"WITH c AS ({cleaned('churn_accounts')}), counts AS (SELECT column_name, value, count(*) AS n "
    f"FROM ({unpivot(TEXT_FEATURES, 'c')}) WHERE value IS NOT NULL GROUP BY column_name, value) "
    f"SELECT column_name, value AS mode, n AS mode_count FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY column_name ORDER BY n DESC, value) AS r FROM counts) WHERE r = 1")

COLUMN_MEAN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {mean2(c)} AS mean FROM ({COERCE_NUMERIC_SQL})"
    for c in NUMERIC_FEATURES)

FILL_VALUES_SQL = (
    f"WITH {fills_cte('churn_accounts')} "
    + " UNION ALL ".join(
        (f"SELECT '{c}' AS column_name, 'text' AS kind, (SELECT value FROM modes WHERE "
         f"column_name = '{c}') AS text_fill, NULL::DOUBLE AS numeric_fill")
        if c in TEXT_FEATURES else
        (f"SELECT '{c}' AS column_name, 'numeric' AS kind, NULL::VARCHAR AS text_fill, "
         f"(SELECT {c} FROM means) AS numeric_fill")
        for c in FEATURES))

IMPUTE_SQL = f"WITH {fills_cte('churn_accounts')} {filled('fit_clean')}"

MISSING_VALUE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count_if({c} IS NULL) AS null_count, "
    f"count_if({c} IN ('_', '', ' ')) AS token_count, "
    f"count_if(lower(trim({c})) = 'nan' AND {c} NOT IN ('_', '', ' ')) AS nan_count, "
    f"count(*) - count_if({c} IS NULL) - count_if({c} IN ('_', '', ' ')) "
    f"- count_if(lower(trim({c})) = 'nan' AND {c} NOT IN ('_', '', ' ')) AS present_count "
    f"FROM churn_accounts" for c in ACCOUNT_TEXT_COLUMNS)

PREPROCESS_FEATURES_SQL = preprocess_sql("churn_accounts", "churn_accounts")

FREQUENCY_INDEX_SQL = (
    f"WITH {fills_cte('churn_accounts')}, fit_filled AS ({filled('fit_clean')}) "
    f"SELECT value, (row_number() OVER (ORDER BY count(*) DESC, value) - 1)::DOUBLE AS code, "
    f"count(*) AS count FROM (SELECT Geography AS value FROM fit_filled) GROUP BY value")

CATEGORY_DICTIONARY_SQL = (
    f"WITH {fills_cte('churn_accounts')}, fit_filled AS ({filled('fit_clean')}), {dictionary_cte()} "
    f"SELECT column_name, value, code, count FROM dict ORDER BY column_name, value")

CATEGORY_CARDINALITY_SQL = (
    f"WITH c AS ({cleaned('churn_accounts')}), counts AS (SELECT column_name, value, count(*) AS n "
    f"FROM ({unpivot(TEXT_FEATURES, 'c')}) WHERE value IS NOT NULL GROUP BY column_name, value) "
    f"SELECT column_name, count(*) AS distinct_values, count_if(n = 1) AS single_values "
    f"FROM counts GROUP BY column_name")

DUPLICATE_KEY_PROFILE_SQL = (
    f"WITH counts AS (SELECT column_name, value, count(*) AS n FROM "
    f"({unpivot(ACCOUNT_COLUMNS, 'churn_accounts', lambda c: f'CAST({c} AS VARCHAR)')}) "
    f"WHERE value IS NOT NULL GROUP BY column_name, value) "
    f"SELECT column_name, count(*) AS distinct_values, count_if(n > 1) AS repeated_values, "
    f"coalesce(sum(CASE WHEN n > 1 THEN n END), 0)::BIGINT AS repeated_rows "
    f"FROM counts GROUP BY column_name")

AGE_TENURE_RATIO_SQL = (f"SELECT CustomerId, Age, Tenure, {ratio('Age', 'Tenure')} AS Age_Tenure_Ratio "
                        f"FROM ({COERCE_NUMERIC_SQL})")

BALANCE_SALARY_RATIO_SQL = (
    f"SELECT CustomerId, Balance, EstimatedSalary, {ratio('Balance', 'EstimatedSalary')} "
    f"AS Balance_Salary_Ratio FROM ({COERCE_NUMERIC_SQL})")

_BASE = (f"CASE WHEN Exited = '1' THEN (2.0 + 0.7 * {num(tok('NumOfProducts'))}) - 0.8 "
         f"ELSE 2.0 + 0.7 * {num(tok('NumOfProducts'))} END")

SATISFACTION_BASE_SQL = f"SELECT CustomerId, {_BASE} AS base FROM churn_accounts"


def _unit(prefix, start):
    return (f"((('0x' || substr(md5('{prefix}' || CAST(CustomerId AS VARCHAR)), {start}, 8))::BIGINT"
            f" + 0.5) / 4294967296.0)")


_NOISE = (f"0.8 * sqrt(-2.0 * ln({_unit('noise:42:', 1)})) * cos(2.0 * pi() * {_unit('noise:42:', 9)})")

GAUSSIAN_NOISE_SQL = f"SELECT CustomerId, {_NOISE} AS noise FROM churn_accounts"

_SCORE = (f"CASE WHEN ({_BASE}) IS NULL THEN NULL ELSE "
          f"CAST(least(greatest(round_even(({_BASE}) + {_NOISE}, 0), 1.0), 5.0) AS INTEGER) END")

SATISFACTION_SCORE_SQL = f"SELECT CustomerId, {_SCORE} AS RecentSatisfactionScore FROM churn_accounts"

SATISFACTION_ENRICHMENT_JOB_SQL = (
    "SELECT " + ", ".join(c for c in ACCOUNT_COLUMNS if c != "RecentSatisfactionScore")
    + f", {_SCORE} AS RecentSatisfactionScore FROM churn_accounts")

_HASH = "('0x' || substr(md5('42:' || CAST(CustomerId AS VARCHAR)), 1, 8))::BIGINT"

SPLIT = (f"SELECT *, {_HASH} AS h, CASE WHEN row_number() OVER (ORDER BY {_HASH}, CustomerId) "
         f"<= (count(*) OVER () + 4) // 5 THEN 'test' ELSE 'train' END AS split FROM churn_accounts")

TRAIN_TEST_SPLIT_SQL = f"SELECT CustomerId, h, split FROM ({SPLIT})"

LABEL_COUNTS_SQL = "SELECT Exited, count(*) AS rows FROM churn_accounts GROUP BY Exited"

SPLIT_LABEL_COUNTS_SQL = f"SELECT split, Exited, count(*) AS rows FROM ({SPLIT}) GROUP BY split, Exited"

SELECT_FEATURES_SQL = (f"SELECT CustomerId, [{', '.join(MODEL_FEATURES)}] AS features "
                       f"FROM ({PREPROCESS_FEATURES_SQL})")

DROP_COLUMNS_SQL = "SELECT " + ", ".join(ACCOUNT_TEXT_COLUMNS) + " FROM churn_accounts"

FEATURE_LABEL_SPLIT_SQL = (
    "SELECT CustomerId, " + ", ".join(FEATURES)
    + ", CASE WHEN Exited = '1' THEN 1.0 WHEN Exited = '0' THEN 0.0 END::DOUBLE AS label FROM churn_accounts")

CSV_SINK_SQL = "SELECT * FROM churn_accounts"

FILTER_PRESENT_SQL = "SELECT * FROM typed_accounts WHERE Balance IS NOT NULL AND NOT isnan(Balance)"


def statements():
    return {
        "normalize_nulls": NORMALIZE_NULLS_SQL,
        "nan_to_null": NAN_TO_NULL_SQL,
        "numeric_profile": NUMERIC_PROFILE_SQL,
        "coerce_numeric": COERCE_NUMERIC_SQL,
        "column_mode": COLUMN_MODE_SQL,
        "column_mean": COLUMN_MEAN_SQL,
        "fill_values": FILL_VALUES_SQL,
        "impute": IMPUTE_SQL,
        "missing_value_report": MISSING_VALUE_REPORT_SQL,
        "preprocess_features": PREPROCESS_FEATURES_SQL,
        "frequency_index": FREQUENCY_INDEX_SQL,
        "category_dictionary": CATEGORY_DICTIONARY_SQL,
        "category_cardinality": CATEGORY_CARDINALITY_SQL,
        "duplicate_key_profile": DUPLICATE_KEY_PROFILE_SQL,
        "age_tenure_ratio": AGE_TENURE_RATIO_SQL,
        "balance_salary_ratio": BALANCE_SALARY_RATIO_SQL,
        "satisfaction_base": SATISFACTION_BASE_SQL,
        "gaussian_noise": GAUSSIAN_NOISE_SQL,
        "satisfaction_score": SATISFACTION_SCORE_SQL,
        "satisfaction_enrichment_job": SATISFACTION_ENRICHMENT_JOB_SQL,
        "train_test_split": TRAIN_TEST_SPLIT_SQL,
        "label_counts": LABEL_COUNTS_SQL,
        "split_label_counts": SPLIT_LABEL_COUNTS_SQL,
        "select_features": SELECT_FEATURES_SQL,
        "drop_columns": DROP_COLUMNS_SQL,
        "feature_label_split": FEATURE_LABEL_SPLIT_SQL,
        "csv_sink": CSV_SINK_SQL,
        "filter_present": FILTER_PRESENT_SQL,
        "typed_roundtrip_check": TYPED_ROUNDTRIP_CHECK_SQL,
    }


def _typed_sql():
    text, nums = ["Name", "Gender"], ["Age", "Balance", "Churn"]
    clean = ("SELECT CustomerId, " + ", ".join(f"{nan(tok(c))} AS {c}" for c in text)
             + ", CAST(Age AS DOUBLE) AS Age, "
             "CASE WHEN isnan(Balance) THEN NULL ELSE CAST(Balance AS DOUBLE) END AS Balance, "
             "CAST(CAST(Churn AS INTEGER) AS DOUBLE) AS Churn FROM typed_accounts")
    counts = (f"SELECT column_name, value, count(*) AS n FROM ({unpivot(text, 'c')}) "
              f"WHERE value IS NOT NULL GROUP BY column_name, value")
    modes = (f"SELECT column_name, value FROM (SELECT *, row_number() OVER (PARTITION BY "
             f"column_name ORDER BY n DESC, value) AS r FROM ({counts})) WHERE r = 1")
    means = "SELECT " + ", ".join(f"{mean2(c)} AS {c}" for c in nums) + " FROM c"
    filled_cols = ", ".join(
        [f"coalesce(c.{t}, (SELECT value FROM modes WHERE column_name = '{t}')) AS {t}" for t in text]
        + [f"coalesce(c.{n}, (SELECT {n} FROM means)) AS {n}" for n in nums])
    dict_sql = (f"SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY "
                f"count(*) DESC, value) - 1)::DOUBLE AS code FROM ({unpivot(text, 'f')}) "
                f"GROUP BY column_name, value")
    def code(t):
        return f"(SELECT code FROM dict d WHERE d.column_name = '{t}' AND d.value = f.{t}) AS {t}"

    return (f"WITH c AS ({clean}), modes AS ({modes}), means AS ({means}), "
            f"f AS (SELECT c.CustomerId, {filled_cols} FROM c), dict AS ({dict_sql}) "
            f"SELECT f.CustomerId, {code('Name')}, f.Age, {code('Gender')}, f.Balance, f.Churn FROM f")


TYPED_ROUNDTRIP_CHECK_SQL = _typed_sql()
