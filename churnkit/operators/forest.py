"""Tree ensembles as node tables, and scoring with them.

A forest is a table with one row per node: tree_id, node_id, feature (NULL at
a leaf), threshold, left_child, right_child, n0 and n1 (class counts). A row
goes left when its feature value is <= threshold; NULL and NaN go right. A
NULL or NaN threshold sends every row right, as a threshold of minus infinity
does; a split node without a feature tests nothing and sends every row right.
A leaf gives n1 / (n0 + n1), and the forest's probability is the mean over trees.

The node table is model state: it is held as arrays by every scoring task, which
walks all rows of a batch down each tree together, whatever the forest's size.
"""

import os
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.session import ensure_package_on_workers

# Feature index of a split node that sends every row to its right child.
ALWAYS_RIGHT = -2

NODE_SCHEMA = ("tree_id int, node_id int, feature string, threshold double, "
               "left_child int, right_child int, n0 double, n1 double")


@dataclass
class Tree:
    """One tree as parallel arrays indexed by node id."""
    feature: np.ndarray      # feature index, -1 at a leaf, ALWAYS_RIGHT without a test
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    n0: np.ndarray
    n1: np.ndarray

    def cover(self, node):
        return float(self.n0[node] + self.n1[node])

    def leaf_value(self, node):
        c = self.cover(node)
        return float(self.n1[node]) / c if c > 0 else 0.0


@dataclass
class Forest:
    feature_names: list
    trees: list = field(default_factory=list)

    @property
    def node_count(self):
        return sum(len(t.feature) for t in self.trees)


def load_forest(nodes: DataFrame, feature_names, max_nodes=None) -> Forest:
    """Collect a node table into a ``Forest``; with ``max_nodes``, refuse larger ones.

    Repeated rows for one (tree_id, node_id) are copies and count once.
    Features not in ``feature_names`` raise an error.
    """
    nodes = nodes.dropDuplicates(["tree_id", "node_id"])
    if max_nodes is not None and (n := nodes.count()) > max_nodes:
        raise ValueError(f"forest has {n} nodes; the limit is {max_nodes}")
    rows = nodes.select("tree_id", "node_id", "feature", "threshold", "left_child",
                        "right_child", "n0", "n1").collect()
    index = {f: i for i, f in enumerate(feature_names)}
    by_tree = {}
    for r in rows:
        by_tree.setdefault(r["tree_id"], []).append(r)
    forest = Forest(list(feature_names))
    for tid in sorted(by_tree):
        rs = by_tree[tid]
        size = max(r["node_id"] for r in rs) + 1
        feat = np.full(size, -1, dtype=np.int64)
        thr = np.zeros(size)
        left = np.full(size, -1, dtype=np.int64)
        right = np.full(size, -1, dtype=np.int64)
        n0 = np.zeros(size)
        n1 = np.zeros(size)
        for r in rs:
            i = r["node_id"]
            if r["left_child"] is not None and r["left_child"] >= 0:
                t = r["threshold"]
                if r["feature"] is None:
                    feat[i] = ALWAYS_RIGHT
                elif r["feature"] not in index:
                    raise ValueError(f"forest tests unknown feature {r['feature']!r}")
                else:
                    feat[i] = index[r["feature"]]
                    thr[i] = -np.inf if t is None or t != t else float(t)
                left[i] = r["left_child"]
                right[i] = r["right_child"]
            n0[i] = float(r["n0"])
            n1[i] = float(r["n1"])
        forest.trees.append(Tree(feat, thr, left, right, n0, n1))
    return forest


def forest_probabilities(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Class-1 probability of each row (NaN = missing): the trees' leaf values
    summed in tree order, divided by the number of trees."""
    total = np.zeros(len(rows))
    for tree in forest.trees:
        cover = tree.n0 + tree.n1
        value = np.divide(tree.n1, cover, out=np.zeros(len(cover)), where=cover > 0)
        node = np.zeros(len(rows), np.int64)
        moving = np.arange(len(rows))
        while len(moving):
            at = node[moving]
            moving, at = moving[tree.feature[at] != -1], at[tree.feature[at] != -1]
            feature = tree.feature[at]
            left = (rows[moving, np.maximum(feature, 0)] <= tree.threshold[at]) & (feature != ALWAYS_RIGHT)
            node[moving] = np.where(left, tree.left[at], tree.right[at])
        total += value[node]
    return total / float(len(forest.trees))


def prediction_from_probability(prob: Column) -> Column:
    """Class 1 exactly when the probability exceeds 0.5 (a tie gives 0)."""
    return F.when(prob > F.lit(0.5), 1).otherwise(0).cast("int")


def score_with_forest(df: DataFrame, forest: Forest, probability="Probability",
                      prediction="Prediction") -> DataFrame:
    """Append Probability and Prediction, computed in Arrow batches."""
    ensure_package_on_workers(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf("double")
    def score(features: pd.DataFrame) -> pd.Series:
        return pd.Series(forest_probabilities(shared.value, features.to_numpy(np.float64, na_value=np.nan)))

    features = F.struct(*[F.col(f"`{n}`").cast("double").alias(f"f{i}") for i, n in enumerate(forest.feature_names)])
    out = df.withColumn(probability, score(features))
    return out.withColumn(prediction, prediction_from_probability(F.col(probability)))


def nodes_from_mllib(spark: SparkSession, model, feature_names, work_dir: str) -> DataFrame:
    """Node table of a fitted MLlib ``RandomForestClassificationModel``.

    The model is saved under ``work_dir`` and its tree data read back as a
    table, so the export is a Spark read rather than a walk over JVM objects.
    Class counts are the leaf's impurity statistics (bootstrap-weighted).
    """
    path = os.path.join(work_dir, "mllib_forest")
    model.write().save(path)
    data = spark.read.parquet(os.path.join(path, "data"))
    names = F.array(*[F.lit(n) for n in feature_names])
    nd = data.select(F.col("treeID").alias("tree_id"), F.col("nodeData").alias("n"))
    leaf = F.col("n.leftChild") < 0
    return nd.select(
        "tree_id",
        F.col("n.id").alias("node_id"),
        F.when(~leaf, F.element_at(names, F.col("n.split.featureIndex") + 1)).alias("feature"),
        F.when(~leaf, F.element_at(F.col("n.split.leftCategoriesOrThreshold"), 1)).alias("threshold"),
        F.col("n.leftChild").alias("left_child"),
        F.col("n.rightChild").alias("right_child"),
        F.element_at(F.col("n.impurityStats"), 1).alias("n0"),
        F.element_at(F.col("n.impurityStats"), 2).alias("n1"),
    )
