"""Jobs that score and explain customers with a supplied forest node table.

The supplied forest (``forest_nodes``) is fixed-size model state: it is
loaded once (size-checked), compiled to JVM expressions for probabilities,
and to pattern tables for the Shapley kernel.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import metrics, ordering
from churnkit.operators.explain import (
    explained_predictions as explain, mean_importance, top_k_long, with_shap,
)
from churnkit.operators.forest import load_forest, score_with_forest
from churnkit.plans.accounts import accounts, preprocess_features
from churnkit.plans.preprocessing import fit_preprocessing, model_features
from churnkit.schema import KEY, LABEL, MODEL_FEATURES, TOP_K
from churnkit.sources.tables import read_table

FOREST = "forest_nodes"


def supplied_forest(spark: SparkSession, data_dir: str):
    """The supplied node table as a size-checked Forest over the 14 features."""
    return load_forest(read_table(spark, data_dir, FOREST), MODEL_FEATURES)


def forest_probability(spark, data_dir):
    """Class-1 probability of every account under the supplied forest."""
    feats = preprocess_features(spark, data_dir)
    scored = score_with_forest(feats, supplied_forest(spark, data_dir))
    return scored.select(KEY, "Probability")


def forest_predict(spark, data_dir):
    """Predicted class (probability > 0.5) of every account."""
    feats = preprocess_features(spark, data_dir)
    scored = score_with_forest(feats, supplied_forest(spark, data_dir))
    return scored.select(KEY, "Prediction")


def tree_shap(spark, data_dir):
    """Base value and the 14 Shapley values of every account."""
    feats = preprocess_features(spark, data_dir)
    return with_shap(feats, supplied_forest(spark, data_dir), [KEY]).select(
        KEY, "base_value", "shap")


def top_k_features(spark, data_dir, k=TOP_K):
    """Top-k features by absolute Shapley value, one row per account and rank."""
    feats = preprocess_features(spark, data_dir)
    forest = supplied_forest(spark, data_dir)
    return top_k_long(with_shap(feats, forest, [KEY]), KEY, forest.feature_names, k)


def explained_predictions(spark, data_dir, k=TOP_K):
    """Prediction, probability and top-k features of every account."""
    feats = preprocess_features(spark, data_dir)
    return explain(feats, supplied_forest(spark, data_dir), [KEY], k)


def shap_feature_importance(spark, data_dir):
    """Mean absolute and mean signed Shapley value per feature."""
    feats = preprocess_features(spark, data_dir)
    forest = supplied_forest(spark, data_dir)
    return mean_importance(with_shap(feats, forest, [KEY]), forest.feature_names)


def holdout_features(spark, data_dir, seed=42) -> DataFrame:
    """Key, actual class and model features of the hold-out rows, with
    preprocessing fitted on the training side only."""
    split = ordering.train_test_split(accounts(spark, data_dir), KEY, seed)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    return model_features(fit_preprocessing(train), test.withColumn(
        "actual", metrics.numeric_label(LABEL)), [KEY, "actual"])


def holdout_scores(spark, data_dir, seed=42) -> DataFrame:
    """Hold-out rows with actual class and the supplied forest's Probability
    and Prediction; rows whose label is neither '1' nor '0' are left out."""
    scored = score_with_forest(holdout_features(spark, data_dir, seed), supplied_forest(spark, data_dir))
    return scored.filter(F.col("actual").isNotNull()).select(
        KEY, "actual", "Probability", "Prediction")


def probability_calibration(spark, data_dir):
    """Calibration of the supplied forest on the hold-out: per probability
    decile bin, rows, mean predicted probability and observed churn rate."""
    return metrics.calibration(holdout_scores(spark, data_dir))


def holdout_predictions(spark, data_dir, seed=42) -> DataFrame:
    """Hold-out rows with actual and predicted class under the supplied forest."""
    return holdout_scores(spark, data_dir, seed).select(
        KEY, "actual", F.col("Prediction").alias("predicted"))


def confusion_matrix(spark, data_dir):
    """Hold-out counts by actual and predicted class, zero cells included."""
    return metrics.confusion_matrix(holdout_predictions(spark, data_dir))


def accuracy(spark, data_dir):
    """Share of hold-out rows predicted correctly."""
    return metrics.accuracy(holdout_predictions(spark, data_dir))
