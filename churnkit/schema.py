"""Column names shared by the churn tables and the model features."""

KEY = "CustomerId"
LABEL = "Exited"
REQUEST_KEY = "RequestId"

# The 12 raw feature columns of a customer record, in export order.
FEATURES = [
    "Surname", "CreditScore", "Geography", "Gender", "Age", "Tenure", "Balance",
    "NumOfProducts", "HasCrCard", "IsActiveMember", "EstimatedSalary",
    "RecentSatisfactionScore",
]

# All 14 columns of a customer record, in export (and header) order.
ACCOUNT_COLUMNS = [
    "CustomerId", "Surname", "CreditScore", "Geography", "Gender", "Age", "Tenure",
    "Balance", "NumOfProducts", "HasCrCard", "IsActiveMember", "EstimatedSalary",
    "Exited", "RecentSatisfactionScore",
]

# The 13 text columns of churn_accounts (every column but the key).
ACCOUNT_TEXT_COLUMNS = [c for c in ACCOUNT_COLUMNS if c != KEY]

AGE_TENURE = "Age_Tenure_Ratio"
BALANCE_SALARY = "Balance_Salary_Ratio"

# The 14 model features: the 12 raw features, then the two derived ratios.
MODEL_FEATURES = FEATURES + [AGE_TENURE, BALANCE_SALARY]

# Request metadata columns that precede the customer record in score_requests.
REQUEST_META = ["RequestId", "BatchId", "Channel", "SubmittedAt", "LoadedAt"]
REQUEST_COLUMNS = REQUEST_META + ACCOUNT_COLUMNS

# Disguised null tokens of the customer exports: underscore, empty, one space.
NULL_TOKENS = ["_", "", " "]

TOP_K = 5


def explained_columns(k=TOP_K):
    """Column names of an explained prediction with ``k`` top features."""
    cols = ["Prediction", "Probability"]
    for i in range(1, k + 1):
        cols += [f"Top_{i}_Feat", f"Top_{i}_Feat_SHAP"]
    return cols
