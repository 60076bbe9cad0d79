"""The churn preprocessing pipeline: raw customer text in, 14 doubles out.

Stages, each fitted on the previous one's output:

1. disguised null tokens become NULL;
2. columns whose present values are all numeric text become double (frozen
   at fit; later non-numeric text becomes NULL);
3. text spelling not-a-number becomes NULL in the remaining text columns;
4. NULLs take the fitted mode (text) or rounded mean (numbers);
5. text columns are replaced by frequency codes (unseen values give NULL);
6. Age_Tenure_Ratio and Balance_Salary_Ratio are derived.

Fitting costs a handful of aggregate passes, whatever the column count;
transforming is a single lazy plan with no action.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.plans.stages import (
    CategoryEncoder, MissingValueImputer, NanTextCleaner, NullTokenCleaner,
    NumericTypeCoercer, RatioFeature,
)
from churnkit.schema import AGE_TENURE, BALANCE_SALARY, FEATURES, MODEL_FEATURES


def preprocessing_pipeline(features=FEATURES) -> Pipeline:
    """An unfitted pipeline over the raw feature columns."""
    features = list(features)
    return Pipeline(stages=[
        NullTokenCleaner(inputCols=features),
        NumericTypeCoercer(inputCols=features),
        NanTextCleaner(inputCols=features),
        MissingValueImputer(inputCols=features),
        CategoryEncoder(inputCols=features),
        RatioFeature(numeratorCol="Age", denominatorCol="Tenure", outputCol=AGE_TENURE),
        RatioFeature(numeratorCol="Balance", denominatorCol="EstimatedSalary",
                     outputCol=BALANCE_SALARY),
    ])


def fit_preprocessing(df: DataFrame, features=FEATURES) -> PipelineModel:
    """Fit the preprocessing on ``df`` (only the feature columns are read)."""
    return preprocessing_pipeline(features).fit(df.select(*features))


def model_features(model: PipelineModel, df: DataFrame, keys) -> DataFrame:
    """keys followed by the 14 model features as doubles."""
    out = model.transform(df)
    return out.select(*keys, *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES])


def stage_of(model: PipelineModel, cls):
    """The first fitted stage of the given class."""
    for s in model.stages:
        if isinstance(s, cls):
            return s
    raise KeyError(cls.__name__)
