"""Individual steps of the incremental loads and the daily bar build."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions import dates
from equilake.jobs import daily_bars
from equilake.jobs.corrected_bars import REQUIRED_FEEDS
from equilake.jobs.exchanges import seed_exchanges
from equilake.jobs.securities import current_listings
from equilake.jobs.trading_days import get_announced_open_days
from equilake.operators import incremental
from equilake.plans.backfill import REQUEST_DAYS
from equilake.plans.replay_days import AS_OF, EARLIER_RUN
from equilake.sources.feeds import Feeds
from equilake.sources.scans import FIRST_CALENDAR_DAY
from equilake.sources.schemas import DAILY_FEEDS


def _read_bar_feed(feeds: Feeds, feed: str) -> DataFrame:
    return daily_bars.to_bar_units(feeds.usable(feed), feed)


def _join_bar_feeds(feeds: Feeds, feed_names: Sequence[str]) -> DataFrame:
    feed_dfs = {feed: _read_bar_feed(feeds, feed) for feed in feed_names}
    return daily_bars.join_bars(
        feed_dfs, daily_bars.collect_join_stats(feed_dfs).any_crowded
    )


def _quote_high_water_marks(feeds: Feeds) -> DataFrame:
    return incremental.high_water_mark(
        feeds.usable("daily"), "security_id", "trade_date"
    )


def high_water_mark(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the latest quote date for each security."""
    return _quote_high_water_marks(Feeds(spark, feed_dir))


def shift_days(spark: SparkSession, feed_dir: str, days: int = 1) -> DataFrame:
    """Return each security's latest quote date, with the dates ``days`` before and after it."""
    offsets = {"day_before": -days, "day_after": days}
    date_exprs = {
        name: dates.shift_days("mark_date", offset) for name, offset in offsets.items()
    }
    return high_water_mark(spark, feed_dir).withColumns(date_exprs)


def calendar_resume(
    spark: SparkSession, feed_dir: str, earlier: date = EARLIER_RUN
) -> DataFrame:
    """Return the date from which each exchange's calendar load resumes after an earlier run."""
    existing_df = get_announced_open_days(Feeds(spark, feed_dir, landed_by=earlier))
    watermarks_df = incremental.high_water_mark(
        existing_df, "exchange_id", "trade_date"
    )
    resume_from = incremental.resume_day(F.lit(FIRST_CALENDAR_DAY)).alias("resume_from")
    exchanges_df = seed_exchanges(spark).join(watermarks_df, "exchange_id", "left")
    return exchanges_df.select("exchange_id", resume_from)


def load_windows(
    spark: SparkSession, feed_dir: str, earlier: date = EARLIER_RUN, as_of: date = AS_OF
) -> DataFrame:
    """Return the date range left to load for each security after an earlier run."""
    watermarks_df = _quote_high_water_marks(Feeds(spark, feed_dir, landed_by=earlier))
    return incremental.load_windows(
        current_listings(Feeds(spark, feed_dir)), watermarks_df, as_of
    )


def split_date_ranges(
    spark: SparkSession, feed_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Split each security's listing window into date ranges that fit in a single request."""
    windows_df = incremental.listing_windows(
        current_listings(Feeds(spark, feed_dir)), as_of
    )
    return incremental.split_date_ranges(windows_df, REQUEST_DAYS)


def join_load_window(
    spark: SparkSession, feed_dir: str, earlier: date = EARLIER_RUN, as_of: date = AS_OF
) -> DataFrame:
    """Return the quotes within their security's load window."""
    quotes_df = Feeds(spark, feed_dir).usable("daily")
    windows_df = load_windows(spark, feed_dir, earlier, as_of)
    return incremental.join_load_window(quotes_df, windows_df, "trade_date")


def drop_late_rows(
    spark: SparkSession, feed_dir: str, earlier: date = EARLIER_RUN
) -> DataFrame:
    """Return the quotes after their security's high-water mark, regardless of listing status."""
    quotes_df = Feeds(spark, feed_dir).usable("daily")
    watermarks_df = _quote_high_water_marks(Feeds(spark, feed_dir, landed_by=earlier))
    return incremental.drop_late_rows(
        quotes_df, watermarks_df, "security_id", "trade_date"
    )


def scale_units(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return all valid quotes with units converted to shares and yuan."""
    return _read_bar_feed(Feeds(spark, feed_dir), "daily")


def nan_to_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return all valid money-flow rows converted to shares, with NaN replaced by null."""
    return _read_bar_feed(Feeds(spark, feed_dir), "moneyflow")


def join_daily_feeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Join quotes, share counts and adjustment factors on security and date, keeping duplicates."""
    return _join_bar_feeds(Feeds(spark, feed_dir), REQUIRED_FEEDS)


def join_money_flow(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Join all four daily feeds into candidate bars, before filtering by listing window."""
    return _join_bar_feeds(Feeds(spark, feed_dir), DAILY_FEEDS)
