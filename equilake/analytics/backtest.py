"""Backtests of equal-weighted portfolios rebalanced on the first trading day of each month.

Portfolio value depends on earlier months only through the product of their growth factors. Each
month's growth is therefore computed independently, then compounded in a one-row-per-month table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.analytics.score_replay import replay_scores
from equilake.analytics.series import security_window, expanding_window, priced_days
from equilake.session import materialize
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import SECURITY_DAY

MAX_PB_RANK = 0.2


def build_market_calendar(prices: DataFrame) -> DataFrame:
    """Number the distinct trading days and add each month's ``first_no`` and ``last_no``.

    ``signal_date`` is the previous trading day. The result stays small, with one row per date.
    """
    date_window = Window.partitionBy(F.lit(0)).orderBy("trade_date")
    month_window = Window.partitionBy(F.trunc("trade_date", "month"))
    return (
        prices.select("trade_date")
        .distinct()
        .withColumn("day_no", F.row_number().over(date_window))
        .withColumn("signal_date", F.lag("trade_date").over(date_window))
        .withColumn("first_no", F.min("day_no").over(month_window))
        .withColumn("last_no", F.max("day_no").over(month_window))
    )


def _build_positions(
    prices: DataFrame, calendar: DataFrame, signals: DataFrame
) -> DataFrame:
    """Return a position row per priced day for securities priced on the month's rebalance date.

    ``worth`` is the value of one unit invested at the rebalance, valid through day ``until_no``.
    ``held`` flags portfolio holdings. A security's last row in each month also carries
    ``exit_worth`` and ``held_next``, which indicates whether it is held the following month.
    """
    day_no, price = F.col("day_no"), F.col("price")
    selected = signals.select(*SECURITY_DAY, F.lit(True)).toDF(
        "security_id", "signal_date", "chosen"
    )
    purchase = F.struct(day_no, price, F.col("chosen").isNotNull().alias("held"))
    entry = F.col("bought")
    next_entry = F.lead("purchase").over(security_window())
    next_day_no = F.coalesce(
        F.lead(day_no).over(security_window()), F.col("last_no") + 1
    )
    rollover = F.when(next_entry.day_no == F.col("last_no") + 1, next_entry)
    exit_price = F.when(
        next_day_no > F.col("last_no"), F.coalesce(rollover.price, price)
    )
    return (
        prices.join(F.broadcast(calendar), "trade_date")
        .join(selected, ["security_id", "signal_date"], "left")
        .withColumn("purchase", F.when(day_no == F.col("first_no"), purchase))
        .withColumn(
            "bought", F.last("purchase", ignorenulls=True).over(expanding_window())
        )
        .select(
            *("day_no", "first_no", "last_no", "bought.held"),
            (entry.day_no == F.col("first_no")).alias("in_market"),
            F.least(next_day_no - 1, "last_no").alias("until_no"),
            (price / entry.price).alias("worth"),
            (exit_price / entry.price).alias("exit_worth"),
            rollover.held.alias("held_next"),
        )
        .filter("in_market")
    )


def _when_held(col_name: str) -> Column:
    return F.when(F.col("held"), F.col(col_name))


def _summarise_months(positions: DataFrame) -> DataFrame:
    """Compute each month's holding count, opening values and fraction of the portfolio traded."""
    by_month = Window.partitionBy(F.lit(0)).orderBy("first_no")
    prior_months = by_month.rowsBetween(Window.unboundedPreceding, -1)
    closing_positions = positions.filter("exit_worth IS NOT NULL")
    totals = closing_positions.groupBy("first_no").agg(
        F.count_if("held").alias("holding_count"),
        F.sum(_when_held("exit_worth")).alias("exit_total"),
        F.avg(_when_held("exit_worth")).alias("portfolio"),
        F.avg("exit_worth").alias("benchmark"),
    )
    opening_values = {
        f"{name}_start": F.coalesce(F.product(name).over(prior_months), F.lit(1.0))
        for name in ("portfolio", "benchmark")
    }
    next_count = F.lead("holding_count").over(by_month)
    months = materialize(
        totals.withColumns(opening_values | {"next_count": next_count}), "months"
    )

    # The overlap between a security's old and new weights is not traded.
    overlap = F.least(
        F.try_divide("exit_worth", "exit_total"), F.try_divide(F.lit(1), "next_count")
    )
    retained = (
        closing_positions.filter("held AND held_next")
        .join(F.broadcast(months), "first_no")
        .groupBy((F.col("last_no") + 1).alias("first_no"))
        .agg(F.sum(overlap).alias("kept"))
    )
    invested = F.least("holding_count", F.lit(1))
    traded = (
        invested
        + F.lag(invested, 1, 0).over(by_month)
        - 2 * F.coalesce("kept", F.lit(0.0))
    )
    return months.join(retained, "first_no", "left").withColumn(
        "traded", F.greatest(traded, F.lit(0))
    )


def run_backtest(prices: DataFrame, signals: DataFrame) -> DataFrame:
    """Return post-trade values per trading day, assuming initial capital of 1 and no trading costs.

    Each month the portfolio equally weights the securities that are priced on the first trading day
    and have a row in ``signals`` for the previous trading day. If none qualify, it holds cash. The
    benchmark buys all priced securities. Missing prices for holdings are forward-filled.
    """
    prices = materialize(prices.select(*SECURITY_DAY, "price"), "prices")
    calendar = materialize(build_market_calendar(prices), "market-days")
    signal_days = calendar.filter("day_no = first_no").selectExpr(
        "signal_date AS trade_date"
    )
    signals = signals.join(F.broadcast(signal_days), "trade_date", "left_semi")
    positions = materialize(_build_positions(prices, calendar, signals), "positions")
    growth = (
        positions.withColumn("day_no", F.explode(F.sequence("day_no", "until_no")))
        .groupBy("day_no")
        .agg(F.avg(_when_held("worth")).alias("own"), F.avg("worth").alias("market"))
    )
    return (
        calendar.join(growth, "day_no")
        .join(_summarise_months(positions), "first_no")
        .selectExpr(
            "trade_date",
            "holding_count",
            "portfolio_start * coalesce(own, 1) AS portfolio_value",
            "IF(day_no = first_no, traded, 0) AS traded_share",
            "benchmark_start * market AS benchmark_value",
        )
    )


def backtest_value_portfolio(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Backtest securities with a low PB relative to their own history against the market."""
    feeds = Feeds(spark, feed_dir)
    is_low_pb = (
        (F.col("pb_rate") > 0) & ~F.isnan("pb_rate") & (F.col("pb_rank") <= MAX_PB_RANK)
    )
    return run_backtest(
        priced_days(feeds), replay_scores(feeds.valuation_history()).filter(is_low_pb)
    )
