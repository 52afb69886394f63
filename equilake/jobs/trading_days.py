"""Load the trading calendar, an append-only table of each exchange's trading days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.operators.incremental import drop_late_rows, high_water_mark
from equilake.sources.feeds import Feeds, usable_rows
from equilake.sources.scans import scan_calendar
from equilake.sources.warehouse import Warehouse, run_label


def get_announced_open_days(feeds: Feeds) -> DataFrame:
    """Return all feed rows that mark a day as open, even if a later row marks it as closed."""
    return usable_rows(scan_calendar(feeds), "trade_cal").select(
        F.col("exchange").alias("exchange_id"), F.col("cal_date").alias("trade_date")
    )


def new_trading_days(announced: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the announced days after each exchange's high-water mark."""
    watermarks = high_water_mark(existing, "exchange_id", "trade_date")
    return drop_late_rows(announced, watermarks, "exchange_id", "trade_date")


def days_before(calendar: DataFrame, as_of: date) -> DataFrame:
    """Return the calendar rows dated strictly before ``as_of``."""
    return calendar.filter(F.col("trade_date") < F.lit(as_of))


def previous_trading_day(calendar: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the last trading day on any exchange before ``as_of``, or null."""
    return days_before(calendar, as_of).agg(F.max("trade_date").alias("trade_date"))


def run(feeds: Feeds, warehouse: Warehouse, as_of: date) -> None:
    """Append each exchange's new trading days."""
    warehouse.store(
        "trading_days",
        new_trading_days(
            get_announced_open_days(feeds), warehouse.read("trading_days")
        ),
        run_label("trading_days", as_of),
        quarantine={"trade_cal": feeds.rejected("trade_cal")},
    )
