"""Market breadth, turnover rankings and per-security market beta."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.analytics.series import (
    daily_returns,
    daily_values,
    priced_days,
    with_returns,
)
from equilake.functions.numbers import finite_or_null, is_positive, positive_or_null
from equilake.functions.units import (
    SHARES_PER_COUNT_UNIT,
    SHARES_PER_LOT,
    YUAN_PER_AMOUNT_UNIT,
    market_value,
)
from equilake.operators.ranking import lower_median
from equilake.session import materialize
from equilake.sources.feeds import Feeds

MIN_BETA_RETURNS = 20


def market_breadth(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute daily advance/decline counts, median return, traded amount and market value."""
    prices = with_returns(priced_days(Feeds(spark, feed_dir), "daily_basic"))
    moves = prices.select(
        "trade_date",
        "daily_return",
        F.signum(F.col("price") - F.col("previous_price")).alias("direction"),
        (finite_or_null("amount") * YUAN_PER_AMOUNT_UNIT).alias("amount"),
        market_value(F.col("close"), positive_or_null("total_share")).alias(
            "market_value"
        ),
    )
    moves = materialize(moves, "daily-moves")
    direction = F.col("direction")
    counts = {
        "security_count": F.count("*"),
        "advancers": F.count_if(direction == 1),
        "decliners": F.count_if(direction == -1),
        "unchanged": F.count_if(direction == 0),
    }
    sums = {"total_amount": F.sum("amount"), "market_value": F.sum("market_value")}
    return (
        moves.groupBy("trade_date")
        .agg(*[expr.alias(name) for name, expr in (counts | sums).items()])
        .join(lower_median(moves, ["trade_date"], "daily_return"), "trade_date", "left")
        .select("trade_date", *counts, F.col("median").alias("median_return"), *sums)
    )


def top_turnover(spark: SparkSession, feed_dir: str, limit: int = 20) -> DataFrame:
    """Return each day's top securities by turnover, as a percentage of free float.

    Spark keeps only the top ``limit`` rows per day in every task before the shuffle.
    """
    rank_window = Window.partitionBy("trade_date").orderBy(
        F.desc("turnover_pct"), "security_id"
    )
    return (
        daily_values(Feeds(spark, feed_dir), "daily", "daily_basic")
        .filter(is_positive("vol") & is_positive("float_share"))
        .withColumn("turnover_pct", F.try_divide("vol", "float_share"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= limit)
        .select(
            "trade_date",
            "place",
            "security_id",
            "turnover_pct",
            (F.col("vol") * SHARES_PER_LOT).alias("volume"),
            (F.col("float_share") * SHARES_PER_COUNT_UNIT).alias("float_shares"),
        )
    )


def has_multiple_values(col_name: str) -> Column:
    """Return an aggregate that checks for at least two distinct values, without rounding error."""
    return F.min(col_name) < F.max(col_name)


def compute_betas(returns: DataFrame) -> DataFrame:
    """Fit an OLS regression of each security's returns on the mean return of all securities."""
    # Safe to broadcast: one row per calendar day, regardless of the number of securities.
    market = F.broadcast(
        returns.groupBy("trade_date").agg(F.avg("daily_return").alias("market"))
    )
    can_fit = (F.count("*") >= MIN_BETA_RETURNS) & has_multiple_values("market")
    covariance = F.when(can_fit, F.covar_pop("daily_return", "market"))
    beta = F.try_divide(covariance, F.var_pop("market"))
    correlation = F.try_divide(
        covariance, F.stddev_pop("market") * F.stddev_pop("daily_return")
    )
    return (
        returns.join(market, "trade_date")
        .groupBy("security_id")
        .agg(
            F.count("*").alias("return_count"),
            beta.alias("beta"),
            (F.avg("daily_return") - beta * F.avg("market")).alias("alpha"),
            F.when(has_multiple_values("daily_return"), correlation).alias(
                "correlation"
            ),
        )
    )


def market_beta(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute each security's beta against the equal-weighted market."""
    return compute_betas(daily_returns(Feeds(spark, feed_dir)))
