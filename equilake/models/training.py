"""Shared feature assembly and model training helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.functions.numbers import finite_or_null


def feature_vector(feature_cols: Sequence[Column]) -> Column:
    """Assemble columns into an MLlib vector, replacing null and non-finite values with 0."""
    imputed = [
        F.coalesce(finite_or_null(value.cast("double")), F.lit(0.0))
        for value in feature_cols
    ]
    return array_to_vector(F.array(*imputed)).alias("features")


def with_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    regularization: float,
    max_iter: int = 30,
) -> DataFrame:
    """Fit a logistic regression and add the ``probability`` of label 1 to ``scoring_df``.

    Both inputs have ``features`` and ``label`` columns. If ``training_df`` is empty, every
    probability is 0.5.
    """
    if training_df.isEmpty():
        return scoring_df.withColumn("probability", F.lit(0.5))
    model = LogisticRegression(
        family="binomial",
        regParam=regularization,
        maxIter=max_iter,
        tol=1e-5,
        standardization=False,
        probabilityCol="chances",
    ).fit(training_df)
    return model.transform(scoring_df).select(
        *scoring_df.columns, vector_to_array(F.col("chances"))[1].alias("probability")
    )
