"""Small hand-made inputs with known answers.

The customer rows and the two-tree forest are made up for the tests; their
expected values were worked out by hand and by exhaustive Shapley
enumeration in exact fractions.
"""

from churnkit.schema import ACCOUNT_COLUMNS

GOLDEN_CSV = """\
1,Okafor,640,Spain,Female,45,5,0,1,1,0,50000,1,1
2,Lindqvist,705,France,Male,33,0,82000.5,2,1,1,61000.25,0,4
3,Okafor,_,France,Male,52,8,120000,1,0,0,0,1,2
4,Van Dijk,590,Germany,,,2,15500.75,3,1,1,98000,0,5
5,_,811,France,Female,29,4,0,2,0,1,72000,0,3
6,Brandt,668, ,Male,64,10,43000,1,1,0,39000.4,1,2
7,Zielinski,700,Italy,Female,_,3,9000,2,1,0,45000,0,2"""


def golden_rows():
    rows = []
    for line in GOLDEN_CSV.splitlines():
        f = line.split(",")
        rows.append(tuple([int(f[0])] + [None if v == "" and i in (4, 5) else v
                                         for i, v in enumerate(f[1:], start=1)]))
    return rows


def golden_accounts(spark):
    schema = ", ".join(f"{c} {'bigint' if c == 'CustomerId' else 'string'}"
                       for c in ACCOUNT_COLUMNS)
    return spark.createDataFrame(golden_rows(), schema)


FIXED_FOREST = [
    (0, 0, "RecentSatisfactionScore", 2.5, 1, 2, 80, 20),
    (0, 1, "Age", 40.5, 3, 4, 24, 16),
    (0, 2, "Balance_Salary_Ratio", 0.5, 7, 8, 56, 4),
    (0, 3, None, None, -1, -1, 18, 4),
    (0, 4, "Age", 60.5, 5, 6, 6, 12),
    (0, 5, None, None, -1, -1, 2, 10),
    (0, 6, None, None, -1, -1, 4, 2),
    (0, 7, None, None, -1, -1, 39, 1),
    (0, 8, None, None, -1, -1, 17, 3),
    (1, 0, "NumOfProducts", 1.5, 1, 2, 78, 22),
    (1, 1, "IsActiveMember", 0.5, 3, 4, 30, 18),
    (1, 2, "Surname", 2.5, 5, 6, 48, 4),
    (1, 3, None, None, -1, -1, 8, 14),
    (1, 4, None, None, -1, -1, 22, 4),
    (1, 5, None, None, -1, -1, 19, 1),
    (1, 6, None, None, -1, -1, 29, 3),
]

# CustomerId: (Prediction, Probability, {feature: shap}) for the golden rows
# preprocessed with fitting on rows 1-6; other features get 0.
FIXED_FOREST_EXPECTED = {
    1: (1, 0.734848, {"Surname": -0.003500, "Age": 0.151667, "NumOfProducts": 0.114977,
                      "IsActiveMember": 0.096705, "RecentSatisfactionScore": 0.171250,
                      "Balance_Salary_Ratio": -0.006250}),
    2: (0, 0.100000, {"Surname": -0.010231, "Age": -0.021818, "NumOfProducts": -0.048231,
                      "IsActiveMember": -0.026538, "RecentSatisfactionScore": -0.036515,
                      "Balance_Salary_Ratio": 0.033333}),
    3: (1, 0.734848, {"Surname": -0.003500, "Age": 0.151667, "NumOfProducts": 0.114977,
                      "IsActiveMember": 0.096705, "RecentSatisfactionScore": 0.171250,
                      "Balance_Salary_Ratio": -0.006250}),
    4: (0, 0.059375, {"Surname": 0.006394, "Age": 0.043333, "NumOfProducts": -0.042981,
                      "IsActiveMember": -0.026538, "RecentSatisfactionScore": -0.114167,
                      "Balance_Salary_Ratio": -0.016667}),
    5: (0, 0.037500, {"Surname": -0.010231, "Age": -0.021818, "NumOfProducts": -0.048231,
                      "IsActiveMember": -0.026538, "RecentSatisfactionScore": -0.049015,
                      "Balance_Salary_Ratio": -0.016667}),
    6: (0, 0.484848, {"Surname": -0.003500, "Age": -0.023333, "NumOfProducts": 0.114977,
                      "IsActiveMember": 0.096705, "RecentSatisfactionScore": 0.077500,
                      "Balance_Salary_Ratio": 0.012500}),
    7: (0, 0.463542, {"Surname": 0.006394, "Age": 0.151667, "NumOfProducts": -0.100883,
                      "IsActiveMember": 0.031364, "RecentSatisfactionScore": 0.171250,
                      "Balance_Salary_Ratio": -0.006250}),
}
