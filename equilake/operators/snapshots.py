"""As-of joins: point-in-time lookups of the data known or effective on a given date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake.operators.incremental import high_water_mark
from equilake.operators.revisions import union_feeds
from equilake.operators.skew import join_small_summary, join_summary
from equilake.sources.schemas import SNAPSHOT_KEY

# Bucket width in calendar days for the range join of members to daily rows. Wider buckets
# replicate monthly snapshots less, but compare daily snapshots with more non-matching dates.
DATE_BUCKET_DAYS = 16


def latest_snapshots(weights: DataFrame) -> DataFrame:
    """Return the rows for each index's latest ``trade_date``."""
    latest_dates = high_water_mark(weights, *SNAPSHOT_KEY).withColumnRenamed(
        "mark_date", "trade_date"
    )
    return join_small_summary(weights, latest_dates, SNAPSHOT_KEY, "left_semi")


def _date_bucket(date_col: Column | str) -> Column:
    return F.floor(F.unix_date(date_col) / DATE_BUCKET_DAYS).cast("int")


def join_members_as_of(
    daily: DataFrame,
    members: DataFrame,
    snapshots: DataFrame,
    calendar: DataFrame,
    delay_days: int = 0,
) -> DataFrame:
    """Join each ``daily`` row to every index that contained its security on that date.

    Each snapshot is effective from ``delay_days`` after its date until the index's next snapshot
    takes effect. ``members`` has one row per snapshot and security. ``calendar`` is any DataFrame
    that is cheap to scan and whose ``trade_date`` covers the dates in ``daily``.

    Members are replicated per date bucket rather than per day, so the much larger join output
    is never shuffled.
    """
    valid_from = F.date_add("trade_date", delay_days)
    next_valid_from = F.lead(valid_from).over(
        Window.partitionBy("index_id").orderBy("trade_date")
    )
    validity_ranges = snapshots.select(
        *SNAPSHOT_KEY,
        valid_from.alias("first_day"),
        F.coalesce(F.date_sub(next_valid_from, 1), F.lit(date.max)).alias("last_day"),
        calendar.agg(F.collect_set(_date_bucket("trade_date")))
        .scalar()
        .alias("stretches"),
    )
    covered_buckets = F.filter(
        "stretches",
        lambda bucket: bucket.between(
            _date_bucket("first_day"), _date_bucket("last_day")
        ),
    )
    bucketed_members = (
        join_summary(
            members,
            validity_ranges.withColumn("stretches", covered_buckets),
            SNAPSHOT_KEY,
        )
        .withColumn("stretch", F.explode_outer("stretches"))
        .drop("trade_date", "stretches")
    )
    return (
        daily.withColumn("stretch", _date_bucket("trade_date"))
        .join(bucketed_members, ["security_id", "stretch"])
        .filter(F.col("trade_date").between(F.col("first_day"), F.col("last_day")))
        .drop("stretch", "first_day", "last_day")
    )


def join_versions_as_of(daily: DataFrame, versions: DataFrame) -> DataFrame:
    """For each security and date, add the maximum of each value announced strictly earlier.

    ``versions`` has ``security_id``, ``announced_on`` and value columns, usually structs whose
    leading fields define precedence. Announcements are unioned with the daily rows and carried
    forward with a running maximum, which avoids a range join.
    """
    value_cols = versions.drop("security_id", "announced_on").columns
    announcements = versions.groupBy(
        "security_id", F.col("announced_on").alias("trade_date")
    ).agg(
        *[F.max(name).alias(name) for name in value_cols], F.lit(True).alias("_is_news")
    )
    running_window = (
        Window.partitionBy("security_id")
        .orderBy("trade_date", F.asc_nulls_first("_is_news"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_feeds([daily, announcements])
        .withColumns({name: F.max(name).over(running_window) for name in value_cols})
        .filter(F.col("_is_news").isNull())
        .drop("_is_news")
    )
