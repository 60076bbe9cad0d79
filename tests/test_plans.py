"""Plan shape: no cartesian products, pushed-down scans, Python only where
the Shapley kernel runs, and no movement of a whole table to one partition."""

from churnkit.plans import accounts, forest_scoring, requests


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_preprocessing_plan(spark, small_dir):
    plan = _plan(requests.preprocess_score_requests(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SinglePartition" not in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(accounts.filter_present(spark, small_dir))
    assert "PushedFilters: [IsNotNull(Balance)" in plan


def test_scoring_keeps_python_to_the_kernel(spark, small_dir):
    plan = _plan(forest_scoring.explained_predictions(spark, small_dir))
    assert plan.count("MapInArrow") == 1
    assert "CartesianProduct" not in plan
    prob = _plan(forest_scoring.forest_probability(spark, small_dir))
    assert prob.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in prob


def test_top_features_are_the_largest_shapley_values(spark, small_dir):
    from churnkit.plans.forest_scoring import top_k_features, tree_shap
    from churnkit.schema import MODEL_FEATURES
    shap = {r.CustomerId: dict(zip(MODEL_FEATURES, r.shap)) for r in tree_shap(spark, small_dir).collect()}
    got = {}
    for r in top_k_features(spark, small_dir).collect():
        got.setdefault(r.CustomerId, {})[r.rank] = (r.feature, r.shap)
    assert got.keys() == shap.keys()
    for key, values in shap.items():
        order = sorted(values, key=lambda f: (-round(abs(values[f]), 12), MODEL_FEATURES.index(f)))[:5]
        assert got[key] == {i: (f, values[f]) for i, f in enumerate(order, 1)}
