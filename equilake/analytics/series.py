"""Deduplicated time series used as input to the reports.

Each has one row per key, taken from its latest delivery. A security's series therefore has at most
one row per calendar day, which keeps windows partitioned by security safe at any data size.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from equilake.functions.numbers import simple_return, is_positive
from equilake.functions.units import BAR_MEASURES
from equilake.operators.revisions import (
    deduplicate_by_arrival,
    latest_per_feed,
    stack_feeds,
)
from equilake.operators.skew import transform_by_group_size
from equilake.operators.snapshots import latest_snapshots
from equilake.sources.feeds import Feeds
from equilake.sources.scans import INDUSTRY_MARKET
from equilake.sources.schemas import SECURITY_DAY, SNAPSHOT_KEY

PRICE_COLUMNS = ("open", "close", "high", "low")


def security_window() -> WindowSpec:
    """Return a window partitioned by security and ordered by trade date."""
    return Window.partitionBy("security_id").orderBy("trade_date")


def rolling_window(size: int) -> WindowSpec:
    """Return a window over a security's last ``size`` rows, including the current row."""
    return security_window().rowsBetween(1 - size, Window.currentRow)


def expanding_window() -> WindowSpec:
    """Return a window over a security's rows up to and including the current row."""
    return security_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def daily_values(feeds: Feeds, *feed_names: str) -> DataFrame:
    """Merge daily feeds, in source units, into one row per security and day found in any of them.

    Rows are partitioned by security, so downstream per-security windows need no further shuffle.
    A security with too many duplicates for one task is deduplicated before the shuffle instead.
    """
    measures = {
        name: [source for source, _ in BAR_MEASURES[name].values()]
        for name in feed_names
    }
    stacked = stack_feeds({name: feeds.usable(name) for name in feed_names})
    deduplicate = partial(latest_per_feed, key=SECURITY_DAY, measures=measures)
    return transform_by_group_size(stacked, ["security_id"], deduplicate, deduplicate)


def quoted_days(feeds: Feeds) -> DataFrame:
    """Return each distinct security and day that has a quote, regardless of its values."""
    return feeds.usable("daily").select(*SECURITY_DAY).distinct()


def priced_days(feeds: Feeds, *extra_feeds: str) -> DataFrame:
    """Return days with a valid close and adjustment factor, adding the adjusted ``price``."""
    return (
        daily_values(feeds, "daily", "adj_factor", *extra_feeds)
        .filter(is_positive("close") & is_positive("adj_factor"))
        .withColumn("price", F.col("close") * F.col("adj_factor"))
    )


def with_returns(prices: DataFrame) -> DataFrame:
    """Add ``previous_price``, regardless of date gaps, and the ``daily_return`` relative to it."""
    lagged = prices.withColumn("previous_price", F.lag("price").over(security_window()))
    return lagged.withColumn("daily_return", simple_return("price", "previous_price"))


def daily_returns(feeds: Feeds) -> DataFrame:
    """Compute ``daily_return`` for every priced day except each security's first."""
    returns = with_returns(priced_days(feeds)).select(*SECURITY_DAY, "daily_return")
    return returns.filter(F.col("daily_return").isNotNull())


def month_start() -> Column:
    """Truncate ``trade_date`` to the first day of its month."""
    return F.trunc("trade_date", "month").alias("month_start")


def month_ends(prices: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each security's last priced day of each month, with that day's ``extra_cols``.

    ``forward_return`` is the return to the last price of the next calendar month, or null if that
    month has no price.
    """
    aggs = [
        F.max_by(name, "trade_date").alias(name)
        for name in ("trade_date", "price", *extra_cols)
    ]
    window = Window.partitionBy("security_id").orderBy("month_start")
    has_next_month = F.lead("month_start").over(window) == F.add_months(
        "month_start", 1
    )
    forward_return = F.when(
        has_next_month, simple_return(F.lead("price").over(window), "price")
    )
    monthly_prices = prices.groupBy("security_id", month_start()).agg(*aggs)
    return monthly_prices.withColumn("forward_return", forward_return)


def daily_valuations(feeds: Feeds) -> DataFrame:
    """Return the latest stored values of the four valuation ratios per security and day."""
    return deduplicate_by_arrival(
        feeds.valuation_history(), SECURITY_DAY, "bar_id"
    ).drop("bar_id")


def get_latest_weights(weights: DataFrame) -> DataFrame:
    """Deduplicate usable index-weight rows to the latest ``weight`` per snapshot and member."""
    key = [*SNAPSHOT_KEY, "security_id"]
    return deduplicate_by_arrival(weights, key).select(*key, "weight")


def snapshot_days(weights: DataFrame) -> DataFrame:
    """Return the distinct snapshot dates of each index."""
    return weights.select(*SNAPSHOT_KEY).distinct()


def industry_weights(feeds: Feeds) -> DataFrame:
    """Return the usable weight rows of industry indices, including duplicates."""
    industries = feeds.usable("index_basic").filter(F.col("market") == INDUSTRY_MARKET)
    return feeds.usable("index_weight").join(industries, "index_id", "left_semi")


def current_members(weights: DataFrame) -> DataFrame:
    """Return the distinct members of each index's latest snapshot, regardless of weight."""
    return latest_snapshots(weights).select("index_id", "security_id").distinct()
