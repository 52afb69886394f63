"""Steps that read and filter the source feeds."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.jobs import index_members, trading_days
from equilake.jobs.corrected_bars import to_bar_parts
from equilake.plans.replay_days import AS_OF, EARLIER_RUN
from equilake.sources import scans
from equilake.sources.feeds import Feeds, usable_rows
from equilake.sources.schemas import DAILY_FEEDS, REPORT_KEY, STATEMENT_MEASURES

Day = date | None
Codes = Collection[str] | None


def _read_daily_feed(feeds: Feeds, feed_name: str, start: Day, as_of: Day) -> DataFrame:
    raw_df = scans.scan_daily_feed(
        feeds, feed_name, start or date.min, as_of or date.max
    )
    return usable_rows(raw_df, feed_name)


def _read_statement(feeds: Feeds, feed_name: str) -> DataFrame:
    versions = feeds.usable("fin_statements").filter(F.col("feed") == feed_name)
    measures = STATEMENT_MEASURES[feed_name].values()
    return versions.select("src_seq", *REPORT_KEY, "ann_date", "update_flag", *measures)


def scan_calendar(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read all open-day announcements for known exchanges."""
    return trading_days.get_announced_open_days(Feeds(spark, feed_dir))


def scan_listings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read raw listing records with a listed, suspended or delisted status."""
    return scans.scan_listings(Feeds(spark, feed_dir))


def scan_indices(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read raw index catalogue records from known publishers."""
    return scans.scan_indices(Feeds(spark, feed_dir))


def scan_index_weights(
    spark: SparkSession, feed_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Read the raw weights of all indices for the ``as_of`` date."""
    return scans.scan_index_weights(Feeds(spark, feed_dir), as_of)


def scan_quotes(
    spark: SparkSession,
    feed_dir: str,
    codes: Codes = None,
    start: Day = None,
    as_of: Day = None,
) -> DataFrame:
    """Read valid quotes, optionally filtered by security and date range."""
    return _read_daily_feed(Feeds(spark, feed_dir, codes=codes), "daily", start, as_of)


def scan_adj_factors(
    spark: SparkSession,
    feed_dir: str,
    codes: Codes = None,
    start: Day = None,
    as_of: Day = None,
) -> DataFrame:
    """Read valid adjustment factors, optionally filtered by security and date range."""
    return _read_daily_feed(
        Feeds(spark, feed_dir, codes=codes), "adj_factor", start, as_of
    )


def scan_share_counts(
    spark: SparkSession,
    feed_dir: str,
    codes: Codes = None,
    start: Day = None,
    as_of: Day = None,
) -> DataFrame:
    """Read valid share counts, optionally filtered by security and date range."""
    return _read_daily_feed(
        Feeds(spark, feed_dir, codes=codes), "daily_basic", start, as_of
    )


def scan_money_flow(
    spark: SparkSession,
    feed_dir: str,
    codes: Codes = None,
    start: Day = None,
    as_of: Day = None,
) -> DataFrame:
    """Read valid money-flow rows, optionally filtered by security and date range."""
    return _read_daily_feed(
        Feeds(spark, feed_dir, codes=codes), "moneyflow", start, as_of
    )


def scan_balance_sheets(
    spark: SparkSession, feed_dir: str, codes: Codes = None
) -> DataFrame:
    """Read all valid versions of each balance sheet."""
    return _read_statement(Feeds(spark, feed_dir, codes=codes), "balancesheet")


def scan_income(spark: SparkSession, feed_dir: str, codes: Codes = None) -> DataFrame:
    """Read all valid versions of each income statement."""
    return _read_statement(Feeds(spark, feed_dir, codes=codes), "income")


def scan_cash_flows(
    spark: SparkSession, feed_dir: str, codes: Codes = None
) -> DataFrame:
    """Read all valid versions of each cash-flow statement."""
    return _read_statement(Feeds(spark, feed_dir, codes=codes), "cashflow")


def scan_express(spark: SparkSession, feed_dir: str, codes: Codes = None) -> DataFrame:
    """Read all valid versions of each preliminary report."""
    return Feeds(spark, feed_dir, codes=codes).usable("express")


def scan_forecasts(
    spark: SparkSession,
    feed_dir: str,
    codes: Codes = None,
    start: Day = None,
    as_of: Day = None,
) -> DataFrame:
    """Read valid forecast versions, optionally filtered by security and announcement date."""
    feeds = Feeds(spark, feed_dir, codes=codes)
    raw_df = scans.scan_forecasts(feeds, start or date.min, as_of or date.max)
    return usable_rows(raw_df, "forecast")


def union_feeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Union the valid rows of all four daily feeds in the schema used to merge corrections."""
    feeds = Feeds(spark, feed_dir)
    return to_bar_parts({feed: feeds.usable(feed) for feed in DAILY_FEEDS})


def filter_date_range(
    spark: SparkSession, feed_dir: str, earlier: date = EARLIER_RUN, as_of: date = AS_OF
) -> DataFrame:
    """Return valid quotes dated between ``earlier`` and ``as_of``, inclusive."""
    quotes = scans.scan_daily_feed(Feeds(spark, feed_dir), "daily", earlier, as_of)
    return usable_rows(quotes, "daily")


def filter_before(spark: SparkSession, feed_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the announced open days strictly before ``as_of``."""
    return trading_days.days_before(scan_calendar(spark, feed_dir), as_of)


def previous_trading_day(
    spark: SparkSession, feed_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the previous trading day, whose weights the index membership load reads."""
    return trading_days.previous_trading_day(scan_calendar(spark, feed_dir), as_of)


def snapshot_as_of(
    spark: SparkSession, feed_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Read the raw index weights for the previous trading day."""
    calendar = scan_calendar(spark, feed_dir)
    return index_members.snapshot_as_of(Feeds(spark, feed_dir), calendar, as_of)
