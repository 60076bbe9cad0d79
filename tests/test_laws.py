"""Properties the jobs promise, checked on the small tables."""

import pytest
from pyspark.sql import functions as F
from churnkit.plans import accounts, forest_scoring, requests
from churnkit.schema import MODEL_FEATURES


def test_split_is_complete_disjoint_and_sized(spark, small_dir):
    split = accounts.train_test_split(spark, small_dir)
    n = split.count()
    test = split.filter(F.col("split") == "test").count()
    assert test == -(-n // 5)
    assert split.select("CustomerId").distinct().count() == n
    again = accounts.train_test_split(spark, small_dir).repartition(3)
    assert split.exceptAll(again).count() == 0


def test_row_numbers_cover_every_position(spark, small_dir):
    rn = requests.row_number(spark, small_dir)
    n = rn.count()
    stats = rn.agg(F.min("Row_Number"), F.max("Row_Number"),
                   F.count_distinct("Row_Number")).first()
    assert tuple(stats) == (0, n - 1, n)


def test_explained_prediction_laws(spark, small_dir):
    rows = forest_scoring.explained_predictions(spark, small_dir).collect()
    for r in rows:
        assert r.Prediction == (1 if r.Probability > 0.5 else 0)
        names = [r[f"Top_{i}_Feat"] for i in range(1, 6)]
        assert len(set(names)) == 5 and set(names) <= set(MODEL_FEATURES)
        mags = [abs(r[f"Top_{i}_Feat_SHAP"]) for i in range(1, 6)]
        assert all(a >= b - 1e-12 for a, b in zip(mags, mags[1:]))


def test_shap_sums_to_probability(spark, small_dir):
    shap = forest_scoring.tree_shap(spark, small_dir)
    prob = forest_scoring.forest_probability(spark, small_dir)
    joined = shap.join(prob, "CustomerId").collect()
    assert len({r.base_value for r in joined}) == 1
    for r in joined:
        assert r.base_value + sum(r.shap) == pytest.approx(r.Probability, abs=1e-12)


def test_all_missing_column_fails_naming_it(spark):
    from churnkit.operators.cleaning import fit_fill_values
    df = spark.createDataFrame([("a", None), ("b", None)], "t string, n double")
    with pytest.raises(ValueError, match="'n'"):
        fit_fill_values(df, ["t", "n"])
