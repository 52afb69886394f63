"""Steps that load quarterly results and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.jobs import financials, forecasts
from equilake.jobs.securities import current_listings
from equilake.plans.replay_days import EARLIER_RUN
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import REPORT_KEY, STATEMENT_MEASURES


def dedupe_revisions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Deduplicate each report's revisions and flag which of its statements are present."""
    columns = []
    for feed, measures in STATEMENT_MEASURES.items():
        columns.append(F.col(feed).isNotNull().alias(f"has_{feed}"))
        columns += [f"{feed}.{name}" for name in measures]
    statements = Feeds(spark, feed_dir).usable("fin_statements")
    return financials.dedupe_revisions(statements).select(*REPORT_KEY, *columns)


def join_statements(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the actual result for each report that has all three statements."""
    return financials.join_statements(Feeds(spark, feed_dir).usable("fin_statements"))


def dedupe_express(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Deduplicate preliminary reports to one version per report."""
    return financials.dedupe_express(Feeds(spark, feed_dir).usable("express"))


def blank_measures(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Convert preliminary reports to results with null profit and cash-flow measures."""
    return financials.preliminary_results(Feeds(spark, feed_dir).usable("express"))


def restrict_to_universe(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the actual and preliminary results for known securities."""
    feeds = Feeds(spark, feed_dir)
    return financials.reported_results(feeds, current_listings(feeds))


def tag_constants(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the available statuses for each report of a known security."""
    return restrict_to_universe(spark, feed_dir).select(*REPORT_KEY, "status")


def filter_after_actual(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the preliminary results not superseded by an actual period."""
    is_preliminary = ~financials.is_actual()
    results = restrict_to_universe(spark, feed_dir)
    return financials.filter_after_actual(results, is_preliminary).filter(
        is_preliminary
    )


def upsert_by_period(
    spark: SparkSession, feed_dir: str, earlier: date = EARLIER_RUN
) -> DataFrame:
    """Upsert all landed reports into the quarterly results of an earlier run."""
    existing = financials.current_financials(Feeds(spark, feed_dir, landed_by=earlier))
    target_df = existing.withColumn("id", F.lit(None).cast("bigint"))
    return financials.upsert_by_period(
        target_df, restrict_to_universe(spark, feed_dir)
    ).drop("id")


def filter_equals(
    spark: SparkSession, feed_dir: str, status: str = financials.ACTUAL
) -> DataFrame:
    """Return the quarterly results with the given status."""
    return financials.current_financials(Feeds(spark, feed_dir)).filter(
        F.col("status") == status
    )


def last_actual_period(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the latest actual result for each security."""
    return financials.get_latest_actual_period(
        financials.current_financials(Feeds(spark, feed_dir))
    )


def dedupe_forecasts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the most recently announced forecast for each report."""
    return forecasts.dedupe_forecasts(Feeds(spark, feed_dir).usable("forecast"))


def project_schema(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Project all valid forecast versions onto the log schema."""
    return forecasts.to_log_entries(Feeds(spark, feed_dir).usable("forecast"))
