"""Request histories, feature importance and the challenger, against SQL and pairs."""

import datetime
import hashlib
from itertools import product

import pytest

from churnkit.operators.forest import forest_probabilities
from churnkit.plans import history, importance
from churnkit.plans.forest_scoring import holdout_features, supplied_forest
from churnkit.schema import MODEL_FEATURES


def test_history_does_not_see_the_future(spark):
    # Made up: one customer's requests, the second of them loaded only after the third was submitted.
    def day(n):
        return datetime.datetime(2026, 1, 1) + datetime.timedelta(days=n)

    requests = spark.createDataFrame(
        [(1, 7, day(0), day(0), "10", None), (2, 7, day(5), day(9), "20", "1"), (3, 7, day(8), day(8), "_", None),
         (4, 7, day(30), day(30), "50.5", None), (5, 7, day(39), day(39), "1", None)],
        "RequestId long, CustomerId long, SubmittedAt timestamp, LoadedAt timestamp, Balance string, Exited string")
    outcomes = spark.createDataFrame([(1, 1, day(8), "0"), (2, 1, day(31), "1"), (3, 3, day(30), None), (4, 99, day(1), "1")],
                                     "OutcomeId long, RequestId long, RecordedAt timestamp, Exited string")
    got = {r.RequestId: tuple(r)[3:] for r in history.request_history(requests, outcomes).collect()}
    assert got == {1: (0, None, None, None, 1), 2: (1, 1, 10.0, None, 1), 3: (1, 1, None, 0, None),
                   4: (3, 3, None, 0, None), 5: (1, 4, -49.5, 1, None)}


def _auc(pairs):
    pairs = list(pairs)
    ones, zeros = ([round(p, 12) for p, y in pairs if y == k] for k in (1, 0))
    return sum((a > b) + (a == b) / 2 for a, b in product(ones, zeros)) / len(ones) / len(zeros)


def test_importance_equals_shuffling_by_hand(spark, small_dir):
    forest = supplied_forest(spark, small_dir)
    rows = holdout_features(spark, small_dir).filter("actual is not null").toPandas()
    got = {r.feature: r for r in importance.permutation_importance_job(spark, small_dir).collect()}
    assert set(got) == set(MODEL_FEATURES)
    actual = rows["actual"].tolist()
    whole = _auc(zip(forest_probabilities(forest, rows[MODEL_FEATURES].to_numpy(float)), actual))
    for feature in MODEL_FEATURES:
        order = sorted(range(len(rows)), key=lambda i: (
            hashlib.md5(f"42:{feature}:{rows.CustomerId[i]}".encode()).hexdigest(), rows.CustomerId[i]))
        changed = rows[MODEL_FEATURES].to_numpy(float)
        values = changed[:, MODEL_FEATURES.index(feature)].copy()
        for place, i in enumerate(order):
            changed[i, MODEL_FEATURES.index(feature)] = values[order[(place + 1) % len(order)]]
        after = _auc(zip(forest_probabilities(forest, changed), actual))
        assert got[feature].evaluated == len(rows) and got[feature].auc == pytest.approx(whole)
        assert got[feature].shuffled_auc == pytest.approx(after)
        assert got[feature].importance == pytest.approx(round(whole, 9) - round(after, 9), abs=1e-9)
