import pytest
from pyspark.sql import functions as F
from churnkit.plans.preprocessing import fit_preprocessing, model_features, stage_of
from churnkit.plans.stages import CategoryEncoderModel, MissingValueImputerModel
from churnkit.schema import KEY
from tests.fixtures import  golden_accounts


@pytest.fixture(scope="module")
def golden(spark):
    df = golden_accounts(spark)
    model = fit_preprocessing(df.filter(F.col(KEY) <= 6))
    feats = model_features(model, df, [KEY])
    return df, model, feats


def test_fill_values(golden):
    _, model, _ = golden
    text, numeric = stage_of(model, MissingValueImputerModel).fills()
    assert text == {"Surname": "Okafor", "Geography": "France", "Gender": "Male"}
    assert numeric == {"CreditScore": 682.8, "Age": 44.6, "Tenure": 4.83, "Balance": 43416.88,
                       "NumOfProducts": 1.67, "HasCrCard": 0.67, "IsActiveMember": 0.5,
                       "EstimatedSalary": 53333.44, "RecentSatisfactionScore": 2.83}


def test_dictionaries(golden):
    _, model, _ = golden
    d = stage_of(model, CategoryEncoderModel).dictionary
    got = sorted((r.column_name, r.code, r.value, r["count"]) for r in d.collect())
    assert got == sorted([
        ("Surname", 0.0, "Okafor", 3), ("Surname", 1.0, "Brandt", 1),
        ("Surname", 2.0, "Lindqvist", 1), ("Surname", 3.0, "Van Dijk", 1),
        ("Geography", 0.0, "France", 4), ("Geography", 1.0, "Germany", 1),
        ("Geography", 2.0, "Spain", 1), ("Gender", 0.0, "Male", 4), ("Gender", 1.0, "Female", 2)])


def test_preprocessed_rows(golden):
    _, _, feats = golden
    rows = {r[KEY]: r for r in feats.collect()}
    expected = {
        1: (0, 2, 1, 640, 45, 9, 0), 2: (2, 0, 0, 705, 33, 0, 1.344265),
        3: (0, 0, 0, 682.8, 52, 6.5, 0), 4: (3, 1, 0, 590, 44.6, 22.3, 0.158171),
        5: (0, 0, 1, 811, 29, 7.25, 0), 6: (1, 0, 0, 668, 64, 6.4, 1.102553),
        7: (None, None, 1, 700, 44.6, 14.866667, 0.2),
    }
    for k, exp in expected.items():
        r = rows[k]
        got = (r.Surname, r.Geography, r.Gender, r.CreditScore, r.Age,
               r.Age_Tenure_Ratio, r.Balance_Salary_Ratio)
        for g, e in zip(got, exp):
            if e is None:
                assert g is None
            else:
                assert g == pytest.approx(e, abs=5e-7)
