"""Date-dependent reports, evaluated as of the last run date of the standard replay."""

from pyspark.sql import DataFrame, SparkSession

from equilake.analytics import valuation
from equilake.plans import backfill
from equilake.plans.replay_days import AS_OF
from equilake.quality import quotes


def plan_backfill_ranges(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Plan the requests for every security's history up to ``AS_OF``."""
    return backfill.plan_backfill_ranges(spark, feed_dir, AS_OF)


def find_trading_gaps(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find date ranges with no quotes up to ``AS_OF``."""
    return quotes.find_trading_gaps(spark, feed_dir, AS_OF)


def value_screen(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the cheapest profitable securities that are still listed on ``AS_OF``."""
    return valuation.value_screen(spark, feed_dir, AS_OF)
