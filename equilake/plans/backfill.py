"""Plan backfill requests to the data vendor."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions.codes import to_feed_code
from equilake.functions.dates import format_feed_date, parse_feed_date
from equilake.jobs.securities import current_listings
from equilake.operators.incremental import listing_windows, split_date_ranges
from equilake.sources.feeds import Feeds

# Maximum number of calendar days per request.
REQUEST_DAYS = 5000


def request_ranges(
    windows: DataFrame, quotes: DataFrame, max_days: int = REQUEST_DAYS
) -> DataFrame:
    """Split ``windows`` into request ranges, using the feed's code and date formats.

    ``landed_days`` counts the days in each range that already exist in the landed ``quotes``.
    """
    ranges = split_date_ranges(windows, max_days).withColumn(
        "ts_code", to_feed_code("security_id")
    )
    landed_dates = quotes.select(
        F.col("ts_code").alias("landed_code"),
        parse_feed_date("trade_date").alias("landed_day"),
    ).distinct()
    join_condition = (F.col("ts_code") == F.col("landed_code")) & F.col(
        "landed_day"
    ).between(F.col("first_day"), F.col("last_day"))
    return (
        ranges.join(landed_dates, join_condition, "left")
        .groupBy("security_id", "range_no", "ts_code", "first_day", "last_day")
        .agg(F.count("landed_day").alias("landed_days"))
        .select(
            "security_id",
            "range_no",
            "ts_code",
            format_feed_date("first_day").alias("start_date"),
            format_feed_date("last_day").alias("end_date"),
            "landed_days",
        )
    )


def plan_backfill_ranges(spark: SparkSession, feed_dir: str, as_of: date) -> DataFrame:
    """Plan the requests for every security's full history, from listing to delisting."""
    feeds = Feeds(spark, feed_dir)
    return request_ranges(
        listing_windows(current_listings(feeds), as_of), feeds.landed("daily")
    )
