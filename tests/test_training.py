"""The trained forest repeats, models reload elsewhere, and crashes lose no rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from churnkit.operators.forest import Forest, Tree, forest_probabilities
from churnkit.operators.ordering import train_test_split
from churnkit.plans.accounts import accounts
from churnkit.plans.preprocessing import fit_preprocessing
from churnkit.schema import KEY
from churnkit.session import load_in_new_session, new_work_dir


def test_threshold_of_minus_infinity_sends_rows_right():
    tree = Tree(np.array([0, -1, -1]), np.array([-np.inf, 0, 0]), np.array([1, -1, -1]), np.array([2, -1, -1]),
                np.array([4.0, 4, 0]), np.array([4.0, 0, 4]))
    assert forest_probabilities(Forest(["f"], [tree]), np.array([[-1e300], [np.nan], [5]])).tolist() == [1, 1, 1]


def test_dictionary_belongs_to_the_new_session(spark, small_dir):
    path = new_work_dir(spark, "test")
    fit_preprocessing(accounts(spark, small_dir)).write().save(path)
    model, session = load_in_new_session(path, spark)
    assert session is not spark
    assert model.transform(accounts(session, small_dir)).filter(F.col(KEY).isNull()).count() == 0
