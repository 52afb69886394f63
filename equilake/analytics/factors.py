"""Monthly cross-sectional tests of the value and size factors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.analytics.market import has_multiple_values
from equilake.analytics.series import (
    daily_valuations,
    month_ends,
    month_start,
    priced_days,
)
from equilake.functions.numbers import is_positive
from equilake.functions.units import market_value
from equilake.operators.ranking import rank_within
from equilake.session import materialize
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import SECURITY_DAY

QUINTILES = 5
MIN_OBSERVATIONS = 10

# Two factors are treated as collinear if their squared correlation is within this tolerance of 1.
COLLINEARITY_TOLERANCE = 1e-12


def valuation_quintile_returns(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the mean next-month return per PB quintile, where quintile 1 has the lowest PB."""
    feeds = Feeds(spark, feed_dir)
    last_pb = (
        daily_valuations(feeds)
        .filter(is_positive("pb"))
        .groupBy("security_id", month_start())
        .agg(F.max_by("pb", "trade_date").alias("pb"))
    )
    universe = month_ends(priced_days(feeds)).join(
        last_pb, ["security_id", "month_start"]
    )
    universe = materialize(universe.drop("trade_date", "price"), "month-ends")
    quintile = (
        F.floor(F.col("rows_below") * QUINTILES / F.col("group_size")).cast("int") + 1
    )
    return (
        rank_within(universe, ["month_start"], ["pb", "security_id"])
        .groupBy("month_start", quintile.alias("quintile"))
        .agg(
            F.count("*").alias("security_count"),
            F.avg("pb").alias("mean_pb"),
            F.count("forward_return").alias("return_count"),
            F.avg("forward_return").alias("mean_return"),
        )
    )


def fit_size_and_value(observations: DataFrame) -> DataFrame:
    """Fit an OLS regression of ``y`` on ``size`` and ``value`` for each month.

    Coefficients are solved from covariances, which support partial aggregation, so no task has to
    hold a full month of rows.
    """
    covariance_pairs = {
        "ss": ("size", "size"),
        "sv": ("size", "value"),
        "vv": ("value", "value"),
        "sy": ("size", "y"),
        "vy": ("value", "y"),
        "yy": ("y", "y"),
    }
    moments = observations.groupBy("month_start").agg(
        F.count("*").alias("security_count"),
        (
            has_multiple_values("y")
            & has_multiple_values("size")
            & has_multiple_values("value")
        ).alias("all_vary"),
        *[F.avg(name).alias(f"mean_{name}") for name in ("y", "size", "value")],
        *[F.covar_pop(*pair).alias(name) for name, pair in covariance_pairs.items()],
    )
    ss, sv, vv, sy, vy, yy = (F.col(name) for name in covariance_pairs)
    determinant = ss * vv - sv * sv
    is_solvable = (
        (F.col("security_count") >= MIN_OBSERVATIONS)
        & F.col("all_vary")
        & (determinant > ss * vv * COLLINEARITY_TOLERANCE)
    )
    slopes = {
        "size_slope": F.when(is_solvable, F.try_divide(vv * sy - sv * vy, determinant)),
        "value_slope": F.when(
            is_solvable, F.try_divide(ss * vy - sv * sy, determinant)
        ),
    }
    size_slope, value_slope = (F.col(name) for name in slopes)
    explained_mean = size_slope * F.col("mean_size") + value_slope * F.col("mean_value")
    return moments.withColumns(slopes).select(
        "month_start",
        "security_count",
        (F.col("mean_y") - explained_mean).alias("intercept"),
        *slopes,
        F.try_divide(size_slope * sy + value_slope * vy, yy).alias("r_squared"),
    )


def factor_regression(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate monthly size and value premiums by cross-sectional regression of forward returns."""
    feeds = Feeds(spark, feed_dir)
    observations = (
        month_ends(priced_days(feeds, "daily_basic"), "close", "total_share")
        .filter(is_positive("total_share") & F.col("forward_return").isNotNull())
        .join(daily_valuations(feeds).filter(is_positive("pb")), SECURITY_DAY)
        .select(
            "month_start",
            F.col("forward_return").alias("y"),
            F.ln(market_value(F.col("close"), F.col("total_share"))).alias("size"),
            (-F.ln("pb")).alias("value"),
        )
    )
    return fit_size_and_value(observations)
