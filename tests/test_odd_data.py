"""Reference comparisons on the small copy of the tables with NULLs,
repeated rows, repeated keys and split nodes without a usable test."""

import os

import pytest

from churnkit.plans import accounts, forest_scoring, requests

JOBS = {
    "normalize_nulls": accounts.normalize_nulls,
    "coerce_numeric": accounts.coerce_numeric,
    "fill_values": accounts.fill_values,
    "missing_value_report": accounts.missing_value_report,
    "duplicate_key_profile": accounts.duplicate_key_profile,
    "category_dictionary": accounts.category_dictionary,
    "preprocess_features": accounts.preprocess_features,
    "train_test_split": accounts.train_test_split,
    "filter_present": accounts.filter_present,
    "forest_probability": forest_scoring.forest_probability,
    "preprocess_score_requests": requests.preprocess_score_requests,
    "row_number": requests.row_number,
    "limit_rows": requests.limit_rows,
    "batch_summary": requests.batch_summary,
    "late_request_report": requests.late_request_report,
}


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd copy of the tables")
    return path


def test_odd_forest_explanations_add_up(spark, odd_dir):
    shap = forest_scoring.tree_shap(spark, odd_dir)
    prob = forest_scoring.forest_probability(spark, odd_dir)
    for r in shap.join(prob, "CustomerId").collect():
        assert r.base_value + sum(r.shap) == pytest.approx(r.Probability, abs=1e-12)
