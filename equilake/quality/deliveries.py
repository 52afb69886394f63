"""Report which revision of a row a load would select and which late-arriving rows it would miss."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.operators.ranking import rank_within
from equilake.operators.revisions import union_feeds
from equilake.operators.skew import transform_by_group_size, join_summary
from equilake.session import materialize
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import DAILY_FEEDS, REPORT_KEY, SECURITY_DAY

# The column that ranks a report's versions in each feed. Arrival order breaks ties.
PRECEDENCE = {
    "fin_statements": "update_flag",
    "express": "is_audit",
    "forecast": "ann_date",
}

LANDING_KEY = ["feed", *SECURITY_DAY, "landed_on"]


def order_revisions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rank each report's versions by ascending precedence and flag the last as ``is_winner``.

    ``sort_position`` is the position across all of a security's reports in one feed, by end date.
    """
    feeds = Feeds(spark, feed_dir)
    group_cols = [*REPORT_KEY, "feed"]

    def read_versions(table: str, precedence_col: str) -> DataFrame:
        df = feeds.usable(table)
        tagged = df if "feed" in df.columns else df.withColumn("feed", F.lit(table))
        return tagged.select(*group_cols, precedence_col, "src_seq")

    versions = union_feeds(read_versions(*item) for item in PRECEDENCE.items())
    end_date_window = Window.partitionBy("security_id", "feed").orderBy("end_date")
    prior_version_count = (F.sum("count").over(end_date_window) - F.col("count")).alias(
        "earlier_versions"
    )
    offsets = (
        versions.groupBy(*group_cols).count().select(*group_cols, prior_version_count)
    )

    ranked = rank_within(versions, group_cols, [*PRECEDENCE.values(), "src_seq"])
    version_no = F.col("rows_below") + 1
    return join_summary(ranked, offsets, group_cols).select(
        "feed",
        "src_seq",
        *REPORT_KEY,
        (F.col("earlier_versions") + version_no).cast("int").alias("sort_position"),
        version_no.cast("int").alias("version_no"),
        F.col("group_size").cast("int").alias("version_count"),
        (version_no == F.col("group_size")).alias("is_winner"),
    )


def _filter_behind_high_water_mark(landings: DataFrame) -> DataFrame:
    prior_landings_window = (
        Window.partitionBy("security_id", "feed")
        .orderBy(F.unix_date("landed_on"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    first_landed_on = F.min("landed_on").over(Window.partitionBy(*SECURITY_DAY, "feed"))
    return (
        landings.withColumn(
            "mark_date", F.max("trade_date").over(prior_landings_window)
        )
        .withColumn(
            "kind",
            F.when(first_landed_on < F.col("landed_on"), "resent").otherwise("late"),
        )
        .filter(F.col("trade_date") <= F.col("mark_date"))
        .dropna(subset=LANDING_KEY)
    )


def _deduplicate_late_rows(late_rows: DataFrame) -> DataFrame:
    days_late = F.datediff("landed_on", "trade_date").alias("days_late")
    return late_rows.select(
        "feed", "src_seq", *SECURITY_DAY, "mark_date", "kind", days_late
    ).distinct()


def _find_late_in_small_groups(rows: DataFrame) -> DataFrame:
    return _deduplicate_late_rows(_filter_behind_high_water_mark(rows))


def _find_late_in_oversized_groups(rows: DataFrame) -> DataFrame:
    late_landings = _filter_behind_high_water_mark(rows.select(*LANDING_KEY).distinct())
    return _deduplicate_late_rows(
        rows.join(materialize(late_landings, "late-landings"), LANDING_KEY)
    )


def find_late_rows(rows: DataFrame) -> DataFrame:
    """Find rows dated at or before the high-water mark for their security and feed on arrival.

    For groups too large for one task, high-water marks are computed over distinct (trade date,
    landing date) pairs, so the window partition does not grow with the number of corrections.
    """
    return transform_by_group_size(
        rows,
        ["security_id", "feed"],
        _find_late_in_small_groups,
        _find_late_in_oversized_groups,
    )


def report_late_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report daily-feed rows that an incremental load may skip.

    A row is ``resent`` if its trade date was delivered previously, and ``late`` otherwise.
    """
    feeds = Feeds(spark, feed_dir)
    return find_late_rows(
        union_feeds(
            feeds.usable(feed).withColumn("feed", F.lit(feed)) for feed in DAILY_FEEDS
        )
    )
