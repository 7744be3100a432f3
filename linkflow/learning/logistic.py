"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Round coefficients to this many decimals to remove floating-point noise from summation order.
_DECIMALS = 5


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], reg_param: float = 0.001
) -> Column:
    """Fit the boolean ``label`` on non-null numeric features and return a probability expression.

    ``train_df`` is scanned once per iteration, about ten times, so it should be materialised.
    """
    feature_array = F.array(*(F.col(name).cast("double") for name in features))
    observations = train_df.select(
        F.col("label").cast("double"), feature_array.alias("values")
    )
    # Add one all-zero example per class so the fit is defined for single-class or empty input.
    zero_features = F.array_repeat(F.lit(0.0), len(features))
    classes = train_df.sparkSession.range(2, numPartitions=1)
    pseudo_observations = classes.select(F.col("id").cast("double"), zero_features)
    augmented_df = observations.union(pseudo_observations).withColumn(
        "features", array_to_vector(F.col("values"))
    )

    model = GeneralizedLinearRegression(
        family="binomial", regParam=reg_param, tol=1e-4
    ).fit(augmented_df)
    weights = [round(float(weight), _DECIMALS) for weight in model.coefficients]
    terms = (
        F.col(name).cast("double") * weight for name, weight in zip(features, weights)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, _DECIMALS)))))
