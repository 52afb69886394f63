"""Detect anomalous trading days relative to each security's own baseline."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.analytics.prices import net_volume
from equilake.analytics.series import security_window, priced_days, with_returns
from equilake.functions.numbers import finite_or_null, positive_or_null
from equilake.models.prices import flow_volume
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import SECURITY_DAY

# Minimum number of days required to estimate a signal's baseline.
MIN_DAYS = 30

# The distance from the first to the ninth decile of a normal distribution, in standard deviations.
NORMAL_INTERDECILE_RANGE = 2.5631


def trading_signals(prices: DataFrame) -> DataFrame:
    """Compute daily return, turnover (% of float), and large plus extra-large order imbalance."""
    net_large_volume = net_volume("large") + net_volume("xlarge")
    return with_returns(prices).select(
        *SECURITY_DAY,
        "daily_return",
        (positive_or_null("vol") / positive_or_null("float_share")).alias(
            "turnover_pct"
        ),
        F.try_divide(net_large_volume, flow_volume()).alias("flow_imbalance"),
    )


def find_anomalous_days(signals: DataFrame, threshold: float) -> DataFrame:
    """Return the days on which any signal's absolute robust z-score is at least ``threshold``.

    Each security's baseline is the median and interdecile range of each signal, which are robust
    to outliers. ``signal`` names the most extreme signal and ``severity`` is its absolute z-score.
    Missing or near-constant signals have a null score.
    """
    signal_cols = {
        "return": finite_or_null(F.log1p("daily_return")),
        "turnover": finite_or_null(F.ln("turnover_pct")),
        "flow": finite_or_null("flow_imbalance"),
    }
    full_window = security_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    baselines, z_scores, severities = {}, {}, []
    for name, value in signal_cols.items():
        deciles = F.percentile_approx(value, [0.1, 0.5, 0.9]).over(full_window)
        baselines[name] = F.when(F.count(value).over(full_window) >= MIN_DAYS, deciles)
        p10, median, p90 = (F.get(name, i) for i in range(3))
        z_scores[f"{name}_score"] = F.try_divide(
            value - median, (p90 - p10) / NORMAL_INTERDECILE_RANGE
        )
        severity = F.abs(f"{name}_score").alias("severity")
        severities.append(F.struct(severity, F.lit(name).alias("signal")))
    detail_cols = [*signals.drop(*SECURITY_DAY).columns, *z_scores]
    return (
        signals.withColumns(baselines)
        .withColumns(z_scores)
        .withColumn("furthest", F.greatest(*severities))
        .filter(F.col("furthest.severity") >= threshold)
        .select(*SECURITY_DAY, "furthest.signal", "furthest.severity", *detail_cols)
    )


def detect_unusual_trading(
    spark: SparkSession, feed_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Find days whose return, turnover or order flow deviates from the security's baseline."""
    prices = priced_days(Feeds(spark, feed_dir), "daily_basic", "moneyflow")
    return find_anomalous_days(trading_signals(prices), threshold)
