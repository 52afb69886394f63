"""Predict earnings from forecast text and half-year results."""

from datetime import date

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.functions.numbers import finite_or_null
from equilake.functions.text import character_ngrams
from equilake.jobs.financials import current_financials, is_actual
from equilake.models.training import feature_vector, with_probability
from equilake.operators.skew import spread
from equilake.session import materialize
from equilake.sources.feeds import Feeds

# Forecast types that indicate improving and deteriorating earnings, respectively.
POSITIVE_FORECAST_TYPES = ("预增", "略增", "扭亏")
NEGATIVE_FORECAST_TYPES = ("预减", "略减", "首亏")

TEXT_FEATURES = 1 << 16


def classify_forecast_direction(
    spark: SparkSession, feed_dir: str, scored_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict the probability that a forecast is positive, using only its ``change_reason`` text.

    Chinese has no word delimiters, so the features are character bigram counts. The model is
    trained on forecasts announced before ``scored_from`` and scores the rest.
    """
    forecast_type = F.col("type")
    examples = (
        spread(Feeds(spark, feed_dir).typed("forecast"), "src_seq")
        .filter(
            forecast_type.isin(*POSITIVE_FORECAST_TYPES, *NEGATIVE_FORECAST_TYPES)
            & F.col("change_reason").isNotNull()
        )
        .select(
            "src_seq",
            (F.col("ann_date") >= F.lit(scored_from)).alias("is_scored"),
            forecast_type.isin(*POSITIVE_FORECAST_TYPES).cast("int").alias("label"),
            character_ngrams("change_reason", 2).alias("pairs"),
        )
    )
    hashing_tf = HashingTF(
        inputCol="pairs", outputCol="counts", numFeatures=TEXT_FEATURES
    )
    normalizer = Normalizer(inputCol="counts", outputCol="features")
    examples = normalizer.transform(hashing_tf.transform(examples))
    return with_probability(
        examples.filter("NOT is_scored"),
        examples.filter("is_scored"),
        regularization=2e-3,
    ).select("src_seq", "label", "probability")


def _period_value(col_name: str, period: int) -> Column:
    return F.max(F.when(F.col("fiscal_period") == period, finite_or_null(col_name)))


def _bounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Bound a ratio to [-1, 1] with tanh, so that a tiny denominator cannot dominate the fit."""
    return F.tanh(F.try_divide(numerator, F.abs(denominator)))


def annual_loss_examples(actuals: DataFrame) -> DataFrame:
    """Build one example per security and fiscal year, using only features known at mid-year."""
    yearly = actuals.groupBy("security_id", "fiscal_year").agg(
        _period_value("net_profit", 1).alias("quarter"),
        _period_value("net_profit", 2).alias("half"),
        _period_value("net_profit", 4).alias("annual"),
        _period_value("revenue", 2).alias("revenue"),
        _period_value("net_assets", 2).alias("net_assets"),
        _period_value("operating_cash_flow", 2).alias("cash_flow"),
    )
    q1_profit, h1_profit, annual_profit, revenue, net_assets, cash_flow = map(
        F.col, yearly.columns[2:]
    )
    prior_year_window = (
        Window.partitionBy("security_id").orderBy("fiscal_year").rangeBetween(-1, -1)
    )
    prior_year_profit = F.col("previous")
    features = [
        F.signum(h1_profit),
        F.signum(h1_profit - q1_profit),
        F.signum(prior_year_profit),
        _bounded_ratio(h1_profit * 10, revenue),
        _bounded_ratio((h1_profit - q1_profit) * 20, revenue),
        _bounded_ratio(h1_profit * 20, net_assets),
        _bounded_ratio(prior_year_profit * 10, net_assets),
        _bounded_ratio(cash_flow * 10, revenue),
    ]
    return (
        yearly.withColumn("previous", F.max(annual_profit).over(prior_year_window))
        .filter(h1_profit.isNotNull() & annual_profit.isNotNull())
        .withColumn("label", (annual_profit < 0).cast("int"))
        .select("security_id", "fiscal_year", "label", feature_vector(features))
    )


def predict_annual_loss(
    spark: SparkSession, feed_dir: str, scored_from: int = 2022
) -> DataFrame:
    """Predict each security's probability of a full-year loss from its half-year results."""
    actuals = current_financials(Feeds(spark, feed_dir)).filter(is_actual())
    examples = materialize(annual_loss_examples(actuals), "loss-examples")
    is_scored = F.col("fiscal_year") >= scored_from
    return with_probability(
        examples.filter(~is_scored), examples.filter(is_scored), regularization=0.01
    ).drop("features")
