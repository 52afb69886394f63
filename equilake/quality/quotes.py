"""Completeness and consistency checks for the daily feeds."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.analytics.series import PRICE_COLUMNS, daily_values, quoted_days
from equilake.functions.numbers import finite_or_null
from equilake.functions.units import SHARES_PER_LOT, YUAN_PER_AMOUNT_UNIT
from equilake.jobs.securities import current_listings
from equilake.operators.revisions import arrival_column, deduplicate_by_arrival
from equilake.operators.skew import join_summary
from equilake.sources.feeds import Feeds
from equilake.sources.scans import OPEN
from equilake.sources.schemas import DAILY_FEEDS, SECURITY_DAY

# Maximum factor by which a day's average price may differ from its close, in either direction.
AMOUNT_TOLERANCE = 2

EXCHANGE_DAY = ["exchange_id", "trade_date"]


def reconcile_daily_feeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count, per security, each daily feed's missing days and the quoted days that yield a bar."""
    has_quote, has_factor, has_shares, has_flow = (
        F.col(arrival_column(feed)).isNotNull()
        for feed in ("daily", "adj_factor", "daily_basic", "moneyflow")
    )
    has_bar = has_quote & has_factor & has_shares
    trade_date = F.col("trade_date")
    return (
        daily_values(Feeds(spark, feed_dir), *DAILY_FEEDS)
        .groupBy("security_id")
        .agg(
            F.count_if(has_quote).alias("quote_days"),
            F.count_if(has_bar).alias("bar_days"),
            F.count_if(has_quote & ~has_factor).alias("no_factor_days"),
            F.count_if(has_quote & ~has_shares).alias("no_shares_days"),
            F.count_if(has_quote & ~has_flow).alias("no_flow_days"),
            F.count_if(~has_quote).alias("no_quote_days"),
            F.max(F.when(has_quote, trade_date)).alias("last_quote_date"),
            F.max(F.when(has_bar, trade_date)).alias("last_bar_date"),
        )
    )


def find_quote_problems(quotes_df: DataFrame) -> DataFrame:
    """Return one row per quote and ``problem``. Quotes with missing values skip other checks."""
    open_price, close, high, low = (F.col(price) for price in PRICE_COLUMNS)
    vol, amount = F.col("vol"), F.col("amount")
    vwap = F.try_divide(amount * (YUAN_PER_AMOUNT_UNIT // SHARES_PER_LOT), vol)
    exceeds_tolerance = (vwap > close * AMOUNT_TOLERANCE) | (
        vwap < close / AMOUNT_TOLERANCE
    )
    checks = {
        "price_not_positive": F.least(*PRICE_COLUMNS) <= 0,
        "outside_range": (F.least(open_price, close) < low)
        | (F.greatest(open_price, close) > high),
        "negative_size": F.least(vol, amount) < 0,
        "amount_mismatch": (vol > 0) & (close > 0) & exceeds_tolerance,
    }
    is_incomplete = reduce(
        or_,
        (finite_or_null(name).isNull() for name in (*PRICE_COLUMNS, "vol", "amount")),
    )
    problems = F.when(is_incomplete, F.lit(["missing_value"])).otherwise(
        F.array(*[F.when(condition, problem) for problem, condition in checks.items()])
    )
    return (
        quotes_df.filter(reduce(or_, checks.values(), is_incomplete))
        .select(*SECURITY_DAY, F.explode(problems).alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def check_quotes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report missing or inconsistent values in the latest revision of each quote."""
    return find_quote_problems(daily_values(Feeds(spark, feed_dir), "daily"))


def corrected_open_days(feeds: Feeds) -> DataFrame:
    """Return the days marked open by their latest calendar row, for every exchange in the feed."""
    calendar_df = feeds.usable("trade_cal").select(
        F.col("exchange").alias("exchange_id"),
        F.col("cal_date").alias("trade_date"),
        (F.col("is_open") == OPEN).alias("is_open"),
        "src_seq",
    )
    return (
        deduplicate_by_arrival(calendar_df, EXCHANGE_DAY)
        .filter("is_open")
        .select(*EXCHANGE_DAY)
    )


def trading_gaps(
    securities_df: DataFrame,
    open_days_df: DataFrame,
    quoted_days_df: DataFrame,
    as_of: date,
) -> DataFrame:
    """Find consecutive trading days without a quote, from a security's first quote to delisting.

    Only the intervals between quotes are exploded and joined to the calendar, which avoids
    generating a row for every security and day.
    """
    security_window = Window.partitionBy("security_id").orderBy("trade_date")
    trade_date = F.col("trade_date")
    next_open = F.lead(trade_date, default=date.max).over(
        Window.partitionBy("exchange_id").orderBy(trade_date)
    )
    listed_df = quoted_days_df.join(securities_df, "security_id")
    days_df = join_summary(
        listed_df, open_days_df.withColumn("next_open", next_open), EXCHANGE_DAY, "left"
    )

    # A gap can start after any quote on a trading day, or after the first quote even if the
    # exchange was closed that day.
    gap_start = F.greatest(F.coalesce("next_open", trade_date), "listed_on")
    gap_end = F.least(
        F.date_sub(F.least(F.lead(trade_date).over(security_window), "delisted_on"), 1),
        F.lit(as_of),
    )
    intervals_df = (
        days_df.withColumn("is_first", F.row_number().over(security_window) == 1)
        .filter(F.col("is_first") | F.col("next_open").isNotNull())
        .withColumns({"first_day": gap_start, "last_day": gap_end})
        .filter(F.col("first_day") <= F.col("last_day"))
    )
    is_ongoing = F.col("last_day") == F.least(
        F.date_sub("delisted_on", 1), F.lit(as_of)
    )
    unquoted_days_df = intervals_df.select(
        "security_id",
        "exchange_id",
        "first_day",
        is_ongoing.alias("is_ongoing"),
        F.explode(F.sequence("first_day", "last_day")).alias("trade_date"),
    )
    return (
        join_summary(unquoted_days_df, open_days_df, EXCHANGE_DAY)
        .groupBy("security_id", "first_day")
        .agg(
            F.min(trade_date).alias("first_missing"),
            F.max(trade_date).alias("last_missing"),
            F.count("*").cast("int").alias("missing_days"),
            F.max("is_ongoing").alias("is_ongoing"),
        )
        .drop("first_day")
    )


def find_trading_gaps(spark: SparkSession, feed_dir: str, as_of: date) -> DataFrame:
    """Find each security's gaps against its exchange calendar (suspensions or missing data)."""
    feeds = Feeds(spark, feed_dir)
    return trading_gaps(
        current_listings(feeds), corrected_open_days(feeds), quoted_days(feeds), as_of
    )
