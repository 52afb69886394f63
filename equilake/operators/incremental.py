"""Incremental loading based on high-water marks.

Watermarks are tracked per key rather than per feed: a newly added security needs a full
backfill, while the others need only the next day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.functions.dates import last_active_day, shift_days
from equilake.operators.skew import join_summary


def high_water_mark(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Return the latest ``date_col`` value for each key as ``mark_date``."""
    return df.groupBy(key).agg(F.max(date_col).alias("mark_date"))


def resume_day(default_start: Column | str) -> Column:
    """Return the day after ``mark_date``, or ``default_start`` if the key has no watermark."""
    return F.coalesce(shift_days("mark_date", 1), default_start)


def drop_late_rows(
    feed: DataFrame, watermarks: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Keep feed rows dated after their key's watermark, and all rows for keys without one."""
    is_new = F.col("mark_date").isNull() | (F.col(date_col) > F.col("mark_date"))
    return (
        join_summary(feed, watermarks, [key], "left")
        .filter(is_new)
        .select(*feed.columns)
    )


def listing_windows(securities: DataFrame, as_of: date) -> DataFrame:
    """Return each security's listing period, from ``first_day`` through ``last_day``."""
    return securities.select(
        "security_id",
        F.col("listed_on").alias("first_day"),
        last_active_day("delisted_on", as_of).alias("last_day"),
    )


def load_windows(
    securities: DataFrame, watermarks: DataFrame, as_of: date
) -> DataFrame:
    """Return each security's date range to load, starting after its watermark or at its listing.

    Securities that are up to date or have no known start date are omitted.
    """
    return (
        listing_windows(securities, as_of)
        .join(watermarks, "security_id", "left")
        .withColumn("first_day", resume_day("first_day"))
        .filter(F.col("first_day") <= F.col("last_day"))
        .drop("mark_date")
    )


def get_date_bounds(windows: DataFrame) -> tuple[date, date]:
    """Return the first and last dates to scan, or an empty range if there are no windows."""
    start, end = windows.agg(F.min("first_day"), F.max("last_day")).first()
    return start or date.max, end or date.min


def join_load_window(feed: DataFrame, windows: DataFrame, date_col: str) -> DataFrame:
    """Keep feed rows whose ``date_col`` falls within their security's window."""
    in_window = F.col(date_col).between(F.col("first_day"), F.col("last_day"))
    return (
        join_summary(feed, windows, ["security_id"])
        .filter(in_window)
        .select(*feed.columns)
    )


def restrict_to_universe(feed: DataFrame, securities: DataFrame) -> DataFrame:
    """Keep feed rows for known securities."""
    return feed.join(securities.select("security_id"), "security_id", "left_semi")


def split_date_ranges(windows: DataFrame, range_days: int) -> DataFrame:
    """Split each window into consecutive ranges of ``range_days`` days, truncating the last.

    ``first_day`` and ``last_day`` are replaced by the range bounds. ``range_no`` is 1-based.
    """
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    offsets = F.when(
        first_day <= last_day,
        F.sequence(F.lit(0), F.datediff(last_day, first_day), F.lit(range_days)),
    )
    range_start = F.date_add(first_day, "offset")
    return (
        windows.select("*", F.posexplode(offsets).alias("range_no", "offset"))
        .withColumns(
            {
                "range_no": F.col("range_no") + 1,
                "first_day": range_start,
                "last_day": F.least(F.date_add(range_start, range_days - 1), last_day),
            }
        )
        .drop("offset")
    )
