"""Per-security statistics on price, volume and capital history."""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.analytics.series import (
    PRICE_COLUMNS,
    security_window,
    daily_values,
    expanding_window,
    rolling_window,
    priced_days,
    with_returns,
)
from equilake.functions.numbers import finite_or_null, is_positive, positive_or_null
from equilake.functions.units import ORDER_SIZES, SHARES_PER_LOT, YUAN_PER_AMOUNT_UNIT
from equilake.operators.batches import map_series
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import SECURITY_DAY, double_columns_ddl

# Window spans, measured in each security's own trading days.
FLOW_SPAN = 20
FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9
RSI_SPAN = 14


def adjusted_prices(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute prices and returns adjusted for splits and dividends.

    ``back_close`` is adjusted relative to the listing date, and the ``forward_`` prices relative
    to the security's last day.
    """
    full_window = security_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    forward_prices = [
        (positive_or_null(name) * F.col("scale")).alias(f"forward_{name}")
        for name in ("open", "high", "low", "close")
    ]
    return (
        with_returns(priced_days(Feeds(spark, feed_dir)))
        .withColumn(
            "scale", F.col("adj_factor") / F.last("adj_factor").over(full_window)
        )
        .select(
            *SECURITY_DAY,
            F.col("price").alias("back_close"),
            *forward_prices,
            "daily_return",
        )
    )


def period_bars(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build unadjusted weekly and monthly bars from days where all four OHLC prices are valid."""
    quotes = daily_values(Feeds(spark, feed_dir), "daily")
    for price_col in PRICE_COLUMNS:
        quotes = quotes.where(is_positive(price_col))
    periods = [
        F.struct(F.lit(kind), F.trunc("trade_date", kind)) for kind in ("week", "month")
    ]
    return (
        quotes.repartition("security_id")
        .select("*", F.inline(F.array(*periods)).alias("period_kind", "period_start"))
        .groupBy("security_id", "period_kind", "period_start")
        .agg(
            F.max("trade_date").alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
            F.min_by("open", "trade_date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "trade_date").alias("close"),
            F.sum(finite_or_null("vol") * SHARES_PER_LOT).alias("volume"),
            F.sum(finite_or_null("amount") * YUAN_PER_AMOUNT_UNIT).alias("amount"),
        )
    )


def _window_segments(col_name: str, segment_size: int, span: int) -> list[Column]:
    """Return lags of a ``segment_size``-row aggregate that cover the last ``span`` rows."""
    window = security_window()
    return [
        F.lag(col_name, offset).over(window) for offset in range(0, span, segment_size)
    ]


def moving_statistics(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute moving averages, the 250-day high and return volatility for every priced day.

    Averages and volatility are null until their window is full. There is no look-ahead.
    Spark re-evaluates the whole sliding frame for every row, so long windows are composed from
    shorter ones.
    """
    window_20 = rolling_window(20)
    volatility = F.when(
        F.col("day_no") > 20, F.stddev_samp("daily_return").over(window_20)
    )
    return (
        with_returns(priced_days(Feeds(spark, feed_dir)))
        .withColumns(
            {
                "day_no": F.row_number().over(security_window()),
                "sum_5": sum(_window_segments("price", 1, 5)),
                "high_25": F.max("price").over(rolling_window(25)),
            }
        )
        .select(
            *SECURITY_DAY,
            "price",
            *[
                (sum(_window_segments("sum_5", 5, span)) / span).alias(f"avg_{span}")
                for span in (5, 20, 60)
            ],
            F.greatest(*_window_segments("high_25", 25, 250)).alias("high_250"),
            volatility.alias("volatility_20"),
        )
    )


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each security's maximum drawdown. The dates are null if the price never fell."""
    day, price = F.col("trade_date"), F.col("price")
    worst_drawdown = F.min_by(
        F.when(F.col("drawdown") > 0, F.struct(day, "peak")),
        F.struct(-F.col("drawdown"), day),
    )
    trough_date = F.col("worst.trade_date")
    peak_price = F.col("worst.peak")
    return (
        prices.withColumn("peak", F.max(price).over(expanding_window()))
        .withColumn("drawdown", 1 - F.try_divide(price, "peak"))
        .withColumn("worst", worst_drawdown.over(Window.partitionBy("security_id")))
        .groupBy("security_id")
        .agg(
            F.max("drawdown").alias("max_drawdown"),
            F.min(F.when((day < trough_date) & (price == peak_price), day)).alias(
                "peak_date"
            ),
            F.min(trough_date).alias("trough_date"),
            F.min(F.when((day > trough_date) & (price >= peak_price), day)).alias(
                "recovery_date"
            ),
            F.max_by("drawdown", day).alias("current_drawdown"),
        )
    )


def max_drawdown(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report each security's maximum adjusted-price drawdown, with peak and recovery dates."""
    return compute_max_drawdowns(priced_days(Feeds(spark, feed_dir)))


def capital_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of adjustment factors and share counts, one row per change.

    Changes indicate splits, dividends and share issues. Missing days and invalid values do not
    end a validity interval.
    """
    measures = [
        F.struct(F.lit(name).alias("measure"), F.col(name).alias("new_value"))
        for name in ("adj_factor", "total_share", "float_share")
    ]
    window = Window.partitionBy("security_id", "measure").orderBy("trade_date")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = (
        daily_values(Feeds(spark, feed_dir), "adj_factor", "daily_basic")
        .repartition("security_id")
        .select(*SECURITY_DAY, F.inline(F.array(*measures)))
        .where(is_positive("new_value"))
        .withColumns(
            {
                "old_value": F.lag("new_value").over(window),
                "days_before": F.row_number().over(window) - 1,
                "all_days": F.count("*").over(full_window).cast("int"),
            }
        )
        .where(~F.col("new_value").eqNullSafe(F.col("old_value")))
    )
    cumulative_days = F.coalesce(F.lead("days_before").over(window), "all_days")
    return changes.select(
        "security_id",
        "measure",
        F.col("trade_date").alias("valid_from"),
        F.date_sub(F.lead("trade_date").over(window), 1).alias("valid_to"),
        "new_value",
        "old_value",
        (cumulative_days - F.col("days_before")).alias("day_count"),
    )


def net_volume(size: str) -> Column:
    """Return shares bought minus shares sold for one order size; null unless both are known."""
    bought, sold = (
        finite_or_null(f"{side}_{ORDER_SIZES[size]}_vol") for side in ("buy", "sell")
    )
    return (bought - sold) * SHARES_PER_LOT


def net_money_flow(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute net buying by order size, plus the rolling total and buying streak of main orders.

    Main orders are the large and extra-large orders.
    """
    day_no = F.col("day_no")
    net_main = F.col("net_main")
    last_reset = F.max(F.when(net_main > 0, 0).otherwise(day_no)).over(
        expanding_window()
    )
    return (
        daily_values(Feeds(spark, feed_dir), "moneyflow")
        .select(
            *SECURITY_DAY,
            *[net_volume(size).alias(f"net_{size}") for size in ORDER_SIZES],
        )
        .withColumn("net_main", F.col("net_large") + F.col("net_xlarge"))
        .withColumn("day_no", F.row_number().over(security_window()))
        .withColumns(
            {
                f"net_main_{FLOW_SPAN}": F.sum(net_main).over(
                    rolling_window(FLOW_SPAN)
                ),
                "buying_streak": day_no - last_reset,
            }
        )
        .drop("day_no")
    )


def _compute_indicators(prices: pd.DataFrame) -> pd.DataFrame:
    group_ids = pd.factorize(prices["security_id"])[0]

    def compute_ema(values: pd.Series, **decay: float) -> pd.Series:
        smoothed = values.groupby(group_ids).ewm(adjust=False, **decay).mean()
        return pd.Series(smoothed.to_numpy())

    fast, slow = (
        compute_ema(prices["price"], span=span) for span in (FAST_SPAN, SLOW_SPAN)
    )
    delta = prices["price"].groupby(group_ids).diff()
    gain, loss = (
        compute_ema(side.clip(lower=0), alpha=1 / RSI_SPAN) for side in (delta, -delta)
    )
    return prices[SECURITY_DAY].assign(
        ema_12=fast,
        ema_26=slow,
        macd=fast - slow,
        macd_signal=compute_ema(fast - slow, span=SIGNAL_SPAN),
        rsi=100 * gain / (gain + loss),
    )


def exponential_indicators(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute exponential moving averages, MACD and RSI over each security's full price history.

    Exponential smoothing is recursive and cannot be expressed as a window function, so it runs
    in pandas on series that Spark has partitioned and sorted.
    """
    prices = priced_days(Feeds(spark, feed_dir)).select(*SECURITY_DAY, "price")
    indicators_ddl = double_columns_ddl(
        ["ema_12", "ema_26", "macd", "macd_signal", "rsi"]
    )
    schema = f"security_id string, trade_date date, {indicators_ddl}"
    return map_series(
        prices, "security_id", ["trade_date"], _compute_indicators, schema
    )
