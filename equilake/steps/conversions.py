"""Feed value conversions: each distinct input with its converted value and a ``row_count``."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions import codes, dates, text
from equilake.jobs.financials import dedupe_revisions
from equilake.jobs.securities import current_listings
from equilake.plans.replay_days import AS_OF
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import STATEMENT_MEASURES


def _tabulate(
    df: DataFrame, *group_cols: Column | str, **result_cols: Column
) -> DataFrame:
    return (
        df.groupBy(*group_cols)
        .agg(F.count("*").alias("row_count"))
        .withColumns(result_cols)
    )


def to_table_id(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Convert each code in the quote feed to a security ID."""
    quotes = Feeds(spark, feed_dir).landed("daily")
    return _tabulate(quotes, "ts_code", security_id=codes.to_table_id("ts_code"))


def to_feed_code(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Convert each index code to a table ID and back. The round trip does not preserve hyphens."""
    indices = Feeds(spark, feed_dir).landed("index_basic")
    requested_code = codes.to_feed_code(codes.to_table_id("ts_code"))
    return _tabulate(indices, "ts_code", requested_code=requested_code)


def parse_feed_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Parse each trade date string in the quote feed, returning null for invalid dates."""
    quotes = Feeds(spark, feed_dir).landed("daily")
    return _tabulate(quotes, "trade_date", day=dates.parse_feed_date("trade_date"))


def format_feed_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Format each valuation date as a feed date string."""
    history = Feeds(spark, feed_dir).valuation_history()
    return _tabulate(
        history, "trade_date", feed_text=dates.format_feed_date("trade_date")
    )


def fiscal_period(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Derive the fiscal year and period for each statement end date."""
    end_dates = _tabulate(Feeds(spark, feed_dir).usable("fin_statements"), "end_date")
    return end_dates.select("*", *dates.fiscal_columns("end_date"))


def period_end(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Map each statement end date to the standard end date of its fiscal period."""
    standard_end = dates.period_end(F.col("fiscal_year"), F.col("fiscal_period"))
    return fiscal_period(spark, feed_dir).withColumn("standard_end", standard_end)


def last_active_day(
    spark: SparkSession, feed_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Map each delisting date to the last date loaded for its securities."""
    last_day = dates.last_active_day("delisted_on", as_of)
    return _tabulate(
        current_listings(Feeds(spark, feed_dir)), "delisted_on", last_day=last_day
    )


def first_announcement(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Derive a report's publication date from the announcement dates of its three statements."""
    reports = dedupe_revisions(Feeds(spark, feed_dir).usable("fin_statements"))
    ann_dates = {f"{feed}_on": F.col(f"{feed}.ann_date") for feed in STATEMENT_MEASURES}
    pub_date = dates.first_announcement(list(ann_dates), "end_date")
    return _tabulate(
        reports.withColumns(ann_dates), "end_date", *ann_dates, published_on=pub_date
    )


def announcement_or_end(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Derive a preliminary report's publication date from its announcement and end dates."""
    express = Feeds(spark, feed_dir).usable("express")
    pub_date = dates.announcement_or_end("ann_date", "end_date")
    return _tabulate(express, "end_date", "ann_date", published_on=pub_date)


def forecast_subject(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the subject line for each type and change range in the valid forecasts."""
    input_cols = [F.col(name) for name in ("type", "p_change_min", "p_change_max")]
    subject = text.forecast_subject(*input_cols).alias("subject")
    return _tabulate(Feeds(spark, feed_dir).usable("forecast"), *input_cols, subject)
