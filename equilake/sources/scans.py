"""Filtered scans of the raw feeds, used by the load jobs.

Date bounds are compared as raw ``yyyyMMdd`` strings to allow Parquet predicate pushdown.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.functions.dates import to_feed_date_string
from equilake.sources.feeds import Feeds

# Supported exchanges and their display names.
EXCHANGES = {"SSE": "上交所", "SZSE": "深交所"}

# Calendar start date for an exchange with no stored trading days.
FIRST_CALENDAR_DAY = date(1990, 1, 1)
OPEN = "1"

# Listed, suspended and delisted. If a code has several statuses, later entries take precedence.
LISTING_STATUSES = ("L", "P", "D")

# Index publishers. If a code has several, later entries take precedence.
INDEX_MARKETS = ("MSCI", "CSI", "SSE", "SZSE", "CICC", "SW", "OTH")
INDUSTRY_MARKET = "SW"


def in_date_range(date_col: str, start: date, end: date) -> Column:
    """Return a predicate for ``date_col`` being between ``start`` and ``end``, inclusive."""
    return F.col(date_col).between(to_feed_date_string(start), to_feed_date_string(end))


def scan_calendar(feeds: Feeds) -> DataFrame:
    """Read the trading days of the supported exchanges, including future dates."""
    return feeds.landed("trade_cal").filter(
        F.col("exchange").isin(*EXCHANGES)
        & (F.col("is_open") == OPEN)
        & (F.col("cal_date") >= to_feed_date_string(FIRST_CALENDAR_DAY))
    )


def scan_listings(feeds: Feeds) -> DataFrame:
    """Read listed, suspended and delisted securities on any exchange."""
    return feeds.landed("stock_basic").filter(
        F.col("list_status").isin(*LISTING_STATUSES)
    )


def scan_indices(feeds: Feeds) -> DataFrame:
    """Read the index catalogue entries of the supported publishers."""
    return feeds.landed("index_basic").filter(F.col("market").isin(*INDEX_MARKETS))


def scan_index_weights(feeds: Feeds, trade_date: date) -> DataFrame:
    """Read the constituents of all indices for a single trade date."""
    return feeds.landed("index_weight").filter(
        F.col("trade_date") == to_feed_date_string(trade_date)
    )


def scan_daily_feed(feeds: Feeds, feed: str, start: date, end: date) -> DataFrame:
    """Read quotes, adjustment factors, share counts or money flow for an inclusive date range."""
    return feeds.landed(feed).filter(in_date_range("trade_date", start, end))


def scan_forecasts(feeds: Feeds, start: date, end: date) -> DataFrame:
    """Read the forecasts announced between ``start`` and ``end``, inclusive."""
    return feeds.landed("forecast").filter(in_date_range("ann_date", start, end))
