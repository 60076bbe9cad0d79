"""Reference SQL (DuckDB dialect) for scoring with the supplied forest.

Each row walks every tree with a recursive query; a tree's leaf value is
n1 / (n0 + n1) and the probability is the sum of leaf values in tree order
divided by the number of trees.
"""

from churnkit.plans.accounts_sql import PREPROCESS_FEATURES_SQL, SPLIT, preprocess_sql
from churnkit.schema import MODEL_FEATURES


def _feature_value():
    arms = " ".join(f"WHEN '{c}' THEN f.{c}" for c in MODEL_FEATURES)
    return f"(CASE n.feature {arms} END)"


def probability_sql(features_sql, keep=("CustomerId",)):
    """keep columns and Probability for every row of ``features_sql``."""
    keep_f = ", ".join(f"f.{k}" for k in keep)
    return (
        f"WITH RECURSIVE feats AS MATERIALIZED (SELECT *, row_number() OVER () AS rid "
        f"FROM ({features_sql})), "
        f"nodes AS MATERIALIZED (SELECT DISTINCT tree_id, node_id, feature, threshold, left_child, "
        f"right_child, n0, n1 FROM forest_nodes), "
        f"walk(rid, tree_id, node_id) AS (SELECT f.rid, n.tree_id, n.node_id FROM feats f "
        f"JOIN nodes n ON n.node_id = 0 "
        f"UNION ALL SELECT w.rid, n.tree_id, CASE WHEN {_feature_value()} <= n.threshold "
        f"AND NOT isnan(n.threshold) AND NOT isnan({_feature_value()}) "
        f"THEN n.left_child ELSE n.right_child END FROM walk w JOIN nodes n "
        f"ON n.tree_id = w.tree_id AND n.node_id = w.node_id JOIN feats f ON f.rid = w.rid "
        f"WHERE n.left_child >= 0), "
        f"leaves AS (SELECT w.rid, w.tree_id, n.n1::DOUBLE / (n.n0 + n.n1) AS v FROM walk w "
        f"JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id WHERE n.left_child < 0), "
        f"prob AS (SELECT rid, list_reduce(list(v ORDER BY tree_id), lambda a, b: a + b) / count(*) "
        f"AS Probability FROM leaves GROUP BY rid) "
        f"SELECT {keep_f}, p.Probability FROM feats f JOIN prob p ON p.rid = f.rid")


FOREST_PROBABILITY_SQL = probability_sql(PREPROCESS_FEATURES_SQL)

FOREST_PREDICT_SQL = (f"SELECT CustomerId, CASE WHEN Probability > 0.5 THEN 1 ELSE 0 END::INTEGER "
                      f"AS Prediction FROM ({FOREST_PROBABILITY_SQL})")

_TRAIN = f"(SELECT * FROM ({SPLIT}) WHERE split = 'train')"
_TEST = (f"(SELECT *, CASE WHEN Exited = '1' THEN 1 WHEN Exited = '0' THEN 0 END AS actual "
         f"FROM ({SPLIT}) WHERE split = 'test')")

_HOLDOUT_SCORES = (
    "SELECT actual, Probability FROM ("
    + probability_sql(preprocess_sql(_TRAIN, _TEST, keep=("CustomerId", "actual"), extra=("actual",)),
                      keep=("CustomerId", "actual"))
    + ") WHERE actual IS NOT NULL")

PROBABILITY_CALIBRATION_SQL = (
    f"SELECT bin / 10.0 AS bin_start, (bin + 1) / 10.0 AS bin_end, count(*) AS rows, "
    f"avg(Probability) AS mean_probability, avg(actual::DOUBLE) AS observed_rate FROM "
    f"(SELECT *, least(floor(Probability * 10), 9)::INTEGER AS bin FROM ({_HOLDOUT_SCORES})) "
    f"GROUP BY bin")

_HOLDOUT = (
    f"SELECT actual, CASE WHEN Probability > 0.5 THEN 1 ELSE 0 END AS predicted FROM ("
    + probability_sql(preprocess_sql(_TRAIN, _TEST, keep=("CustomerId", "actual"), extra=("actual",)),
                      keep=("CustomerId", "actual"))
    + ") WHERE actual IS NOT NULL")

CONFUSION_MATRIX_SQL = (
    f"WITH h AS ({_HOLDOUT}), grid AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) "
    f"g(actual, predicted)) SELECT g.actual::INTEGER AS actual, g.predicted::INTEGER AS predicted, "
    f"count(h.actual)::BIGINT AS count FROM grid g LEFT JOIN h ON h.actual = g.actual "
    f"AND h.predicted = g.predicted GROUP BY g.actual, g.predicted")

ACCURACY_SQL = (f"SELECT count(*) AS test_rows, count_if(actual = predicted) AS correct, "
                f"count_if(actual = predicted) / count(*) AS accuracy FROM ({_HOLDOUT})")

HOLDOUT_EVALUATION_JOB_SQL = (
    f"SELECT m.*, (SELECT accuracy FROM ({ACCURACY_SQL})) AS accuracy FROM ({CONFUSION_MATRIX_SQL}) m")


def _latest_customer_score():
    from churnkit.plans.requests_sql import DISTINCT_REQUESTS
    feats = preprocess_sql("churn_accounts", f"({DISTINCT_REQUESTS})",
                           keep=("RequestId", "CustomerId", "SubmittedAt"),
                           extra=("RequestId", "SubmittedAt"))
    scored = probability_sql(feats, keep=("RequestId", "CustomerId", "SubmittedAt"))
    return (f"SELECT CustomerId, RequestId, SubmittedAt, CASE WHEN Probability > 0.5 THEN 1 "
            f"ELSE 0 END::INTEGER AS Prediction, Probability FROM ({scored}) QUALIFY "
            f"row_number() OVER (PARTITION BY CustomerId ORDER BY SubmittedAt DESC, RequestId DESC) = 1")


STREAMING_LATEST_CUSTOMER_SCORE_SQL = _latest_customer_score()


def statements():
    return {
        "forest_probability": FOREST_PROBABILITY_SQL,
        "forest_predict": FOREST_PREDICT_SQL,
        "confusion_matrix": CONFUSION_MATRIX_SQL,
        "accuracy": ACCURACY_SQL,
        "holdout_evaluation_job": HOLDOUT_EVALUATION_JOB_SQL,
        "streaming_latest_customer_score": STREAMING_LATEST_CUSTOMER_SCORE_SQL,
        "probability_calibration": PROBABILITY_CALIBRATION_SQL,
    }
