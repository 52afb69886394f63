"""Steps that write to tables. All output goes to scratch directories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.jobs.indices import current_indices
from equilake.jobs.securities import current_listings
from equilake.operators import constraints, upsert
from equilake.plans.replay_days import AS_OF, EARLIER_RUN
from equilake.plans.replays import Replay
from equilake.session import materialize, scratch_dir
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import FEEDS, TABLES, TYPED_QUOTES
from equilake.sources.tables import Table
from equilake.steps.reading import snapshot_as_of


def append_rows(
    spark: SparkSession, feed_dir: str, earlier: date = EARLIER_RUN
) -> DataFrame:
    """Append two batches of quotes without deduplicating and return the resulting table."""
    table = Table(spark, scratch_dir(spark, "appended"), TYPED_QUOTES)
    table.append(Feeds(spark, feed_dir, landed_by=earlier).usable("daily"))
    table.append(Feeds(spark, feed_dir, landed_after=earlier).usable("daily"))
    return table.read()


def assign_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Assign a unique ID to each valid quote and materialize the result."""
    quotes = Feeds(spark, feed_dir).usable("daily")
    return materialize(upsert.assign_ids(quotes, after=0), "numbered")


def replace_snapshot(
    spark: SparkSession, feed_dir: str, earlier: date = EARLIER_RUN, as_of: date = AS_OF
) -> DataFrame:
    """Overwrite an index weight snapshot with a newer one and return the resulting table."""
    table = Table(spark, scratch_dir(spark, "replaced"), FEEDS["index_weight"].schema)
    for run_date in (earlier, as_of):
        table.replace(snapshot_as_of(spark, feed_dir, run_date))
    return table.read()


def last_write_wins(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Deduplicate listings across statuses and redeliveries to one record per security."""
    return current_listings(Feeds(spark, feed_dir))


def match_existing(
    spark: SparkSession, feed_dir: str, earlier: date = EARLIER_RUN
) -> DataFrame:
    """Label each listing as an insert, update or no-op against an earlier run's security master."""
    existing, incoming = (
        current_listings(Feeds(spark, feed_dir, day)) for day in (earlier, None)
    )
    return upsert.label_changes(existing, incoming, ["security_id"])


def upsert_by_key(
    spark: SparkSession, feed_dir: str, earlier: date = EARLIER_RUN
) -> DataFrame:
    """Upsert newly landed records into the index catalogue of an earlier run."""
    spec = TABLES["indices"]
    table = Table(spark, scratch_dir(spark, "upserted"), spec.schema)
    table.upsert(current_indices(Feeds(spark, feed_dir, landed_by=earlier)), spec.key)
    table.upsert(
        current_indices(Feeds(spark, feed_dir, landed_after=earlier)), spec.key
    )
    return table.read()


def update_columns(
    spark: SparkSession, feed_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Update the valuation score columns and return the full security master."""
    return (
        Replay(spark, feed_dir)
        .run(as_of, "securities", "valuation_scores")
        .read("securities")
    )


def scan_table(spark: SparkSession, feed_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Read the security master columns used by downstream loads."""
    master = Replay(spark, feed_dir).run(as_of, "securities").read("securities")
    return master.select("security_id", "listed_on", "delisted_on")


def find_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report key and column-width constraint violations in each security's listing records."""
    spec = TABLES["securities"]
    listings = Feeds(spark, feed_dir).typed("stock_basic")
    listings = listings.withColumnRenamed("exchange", "exchange_id")
    width_errors = constraints.width_violations(listings, spec.key, spec.widths)
    problem = F.concat("column_name", F.lit("_too_long")).alias("problem")
    return (
        constraints.key_violations(listings, spec.key, "src_seq")
        .drop("delivery_count")
        .unionByName(
            width_errors.groupBy(*spec.key, problem).agg(
                F.count("*").alias("row_count")
            )
        )
    )
