"""Check feeds for foreign key, natural key, column width and date format violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions.codes import to_table_id
from equilake.functions.dates import format_feed_date, parse_feed_date
from equilake.jobs.exchanges import seed_exchanges
from equilake.jobs.indices import current_indices
from equilake.jobs.securities import current_listings
from equilake.operators.constraints import (
    key_violations,
    find_orphan_keys,
    width_violations,
)
from equilake.operators.revisions import union_feeds
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import DAILY_FEEDS, FEEDS, TABLES, VALUATION_HISTORY

# (feed, foreign key column, referenced key in the parent table)
FOREIGN_KEYS = (
    ("stock_basic", "exchange", "exchange_id"),
    ("trade_cal", "exchange", "exchange_id"),
    ("daily", "ts_code", "security_id"),
    ("fin_statements", "ts_code", "security_id"),
    ("forecast", "ts_code", "security_id"),
    ("index_weight", "con_code", "security_id"),
    ("index_weight", "index_code", "index_id"),
)

# feed -> (target table, {source column: target column})
TEXT_COLUMN_MAPPINGS = {
    "stock_basic": (
        "securities",
        {
            "ts_code": "security_id",
            "exchange": "exchange_id",
            "symbol": "symbol",
            "name": "name",
        },
    ),
    "index_basic": ("indices", {"ts_code": "index_id", "name": "name"}),
    "index_weight": (
        "index_members",
        {"index_code": "index_id", "con_code": "security_id"},
    ),
    "forecast": ("forecasts", {"change_reason": "content"}),
}


def find_orphans(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find exchanges, securities and indices that a feed references but no load would store.

    ``row_count`` includes all referencing rows, even those that fail other checks.
    """
    feeds = Feeds(spark, feed_dir)
    parent_tables = {
        "exchange_id": seed_exchanges(spark),
        "security_id": current_listings(feeds),
        "index_id": current_indices(feeds),
    }

    def check_foreign_key(feed: str, column: str, parent_key: str) -> DataFrame:
        key_expr = to_table_id(column) if column in FEEDS[feed].codes else F.col(column)
        orphans = find_orphan_keys(
            feeds.landed(feed).select(key_expr.alias(parent_key)),
            parent_tables[parent_key],
            parent_key,
        )
        return orphans.select(
            F.lit(feed).alias("table_name"),
            F.lit(column).alias("column_name"),
            "missing_id",
            "row_count",
        )

    return union_feeds(check_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS)


def find_key_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find null and duplicate keys in the daily tables, which fan out bars and distort scores.

    Keys are compared as raw values, whether or not they are valid.
    """
    feeds = Feeds(spark, feed_dir)
    tables = {
        feed: feeds.landed(feed).withColumnRenamed("ts_code", "code")
        for feed in DAILY_FEEDS
    }
    tables["index_weight"] = feeds.landed("index_weight").withColumnRenamed(
        "con_code", "code"
    )
    tables[VALUATION_HISTORY] = feeds.landed(VALUATION_HISTORY).select(
        F.col("security_id").alias("code"),
        format_feed_date("trade_date").alias("trade_date"),
        F.col("bar_id").alias("src_seq"),
    )
    key_cols = ["index_code", "code", "trade_date"]

    def check_natural_key(table_name: str, df: DataFrame) -> DataFrame:
        table_key_cols = [column for column in key_cols if column in df.columns]
        return key_violations(df, table_key_cols, "src_seq").withColumn(
            "table_name", F.lit(table_name)
        )

    violations = union_feeds(check_natural_key(*item) for item in tables.items())
    return violations.select(
        "table_name", *key_cols, "problem", "row_count", "delivery_count"
    )


def find_width_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find feed values that exceed their target column's width, and include their full text."""
    feeds = Feeds(spark, feed_dir)

    def check_widths(
        feed: str, table: str, column_mapping: dict[str, str]
    ) -> DataFrame:
        widths = {
            source_col: TABLES[table].widths[target_col]
            for source_col, target_col in column_mapping.items()
        }
        violations = width_violations(feeds.landed(feed), ["src_seq"], widths)
        return violations.select(F.lit(feed).alias("table_name"), "*")

    return union_feeds(
        check_widths(feed, *target) for feed, target in TEXT_COLUMN_MAPPINGS.items()
    ).distinct()


def audit_feed_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report the valid, malformed and null counts and the date range of every feed date column."""
    feeds = Feeds(spark, feed_dir)

    def audit_column(feed: str, column: str) -> DataFrame:
        raw_date = F.col(column)
        parsed_dates = feeds.landed(feed).select(
            raw_date, parse_feed_date(column).alias("day")
        )
        return parsed_dates.agg(
            F.lit(feed).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("day").alias("valid_count"),
            (F.count(raw_date) - F.count("day")).alias("malformed_count"),
            F.count_if(raw_date.isNull()).alias("null_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )

    return union_feeds(
        audit_column(feed, column) for feed in FEEDS for column in FEEDS[feed].all_dates
    )
