"""Predict next-day price direction and next-month volatility."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.analytics.prices import net_volume
from equilake.analytics.series import (
    security_window,
    daily_returns,
    month_start,
    priced_days,
)
from equilake.functions.numbers import finite_or_null
from equilake.functions.units import FLOW_COLUMNS, ORDER_SIZES, SHARES_PER_LOT
from equilake.models.training import feature_vector, with_probability
from equilake.session import materialize
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import SECURITY_DAY

SCORED_FROM = date(2024, 7, 1)

# Minimum number of daily returns required to compute a month's volatility.
MIN_MONTHLY_RETURNS = 10

# Added before taking logarithms to avoid log(0) in months with no price movement.
VOLATILITY_FLOOR = 1e-3


def flow_volume() -> Column:
    """Sum a day's money flow buy and sell volume in shares; null if any order size is missing."""
    return (
        sum(F.abs(finite_or_null(col_name)) for col_name in FLOW_COLUMNS.values())
        * SHARES_PER_LOT
    )


def predict_next_day_direction(
    spark: SparkSession, feed_dir: str, scored_from: date = SCORED_FROM
) -> DataFrame:
    """Predict the probability of a next-day price increase from flow imbalance by order size.

    The model is trained only on days whose label was known before ``scored_from``.
    """
    imbalances = [
        F.try_divide(net_volume(size) * 100, "flow_volume") for size in ORDER_SIZES
    ]
    examples = (
        priced_days(Feeds(spark, feed_dir), "moneyflow")
        .withColumns(
            {
                "next_day": F.lead("trade_date").over(security_window()),
                "label": (
                    F.lead("price").over(security_window()) > F.col("price")
                ).cast("int"),
                "flow_volume": flow_volume(),
            }
        )
        .filter(F.col("label").isNotNull() & F.col("flow_volume").isNotNull())
        .select(
            *SECURITY_DAY,
            "next_day",
            "label",
            *map(Column.alias, imbalances, ORDER_SIZES)
        )
    )
    examples = materialize(examples, "direction-examples")
    examples = examples.select(
        "*", feature_vector([F.col(size) for size in ORDER_SIZES])
    )
    return with_probability(
        examples.filter(F.col("next_day") < F.lit(scored_from)),
        examples.filter(F.col("trade_date") >= F.lit(scored_from)),
        regularization=1e-3,
    ).select(*SECURITY_DAY, "label", "probability")


def _log_volatility(volatility: Column) -> Column:
    return F.ln(volatility + VOLATILITY_FLOOR)


def volatility_examples(returns: DataFrame) -> DataFrame:
    """Build one example per security and month, with volatility features from prior months."""
    monthly = (
        returns.groupBy("security_id", month_start())
        .agg(
            F.count("*").alias("return_count"),
            F.stddev_samp("daily_return").alias("volatility"),
            _log_volatility(F.avg(F.abs("daily_return"))).alias("typical_move"),
        )
        .filter(F.col("return_count") >= MIN_MONTHLY_RETURNS)
        .withColumn("label", finite_or_null(_log_volatility(F.col("volatility"))))
    )
    month_window = Window.partitionBy("security_id").orderBy("month_start")
    features = [
        F.avg(col_name).over(month_window.rowsBetween(frame_start, -1))
        for col_name in ("label", "typical_move")
        for frame_start in (-1, -3, Window.unboundedPreceding)
    ]
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    return monthly.select(
        "*",
        is_consecutive.alias("follows"),
        F.lag("label").over(month_window).alias("last_level"),
        feature_vector(features),
    ).filter("follows")


def predict_volatility(
    spark: SparkSession, feed_dir: str, scored_from: date = SCORED_FROM
) -> DataFrame:
    """Predict each security's monthly volatility from its prior-month, recent and long-run levels.

    The regression is fitted in log space, so it targets the median and is robust to outlier months.
    If the training labels are empty or constant, it falls back to the previous month's volatility.
    """
    returns = daily_returns(Feeds(spark, feed_dir))
    examples = materialize(volatility_examples(returns), "volatility-examples")
    is_scored = F.col("month_start") >= F.lit(scored_from)
    training = examples.filter(~is_scored).dropna(subset="label")
    scored = examples.filter(is_scored)

    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        scored = scored.withColumn("prediction", F.col("last_level"))
    else:
        scored = (
            LinearRegression(solver="normal", regParam=0.01)
            .fit(training)
            .transform(scored)
        )
    predicted = F.greatest(
        finite_or_null(F.exp("prediction")) - VOLATILITY_FLOOR, F.lit(0.0)
    )
    return scored.select(
        "security_id", "month_start", "volatility", predicted.alias("predicted")
    )
