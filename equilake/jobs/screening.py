"""Incrementally refresh a large feed's quarantine table without reading the feed in full."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.sources.feeds import Feeds
from equilake.sources.warehouse import Warehouse


def find_invalid_rows(feeds: Feeds, warehouse: Warehouse, feed: str) -> DataFrame:
    """Return all invalid rows for a feed's quarantine table, regardless of arrival time.

    Codes and dates are validated for every row. Other columns are read only from the lowest
    ``src_seq`` missing from the quarantine, which is in the newest file on most nightly runs.
    """
    quarantine = warehouse.quarantine(feed)
    rejected = feeds.rejected(feed)
    if not quarantine.last_write():
        return rejected
    existing = quarantine.read()
    missing_seqs = rejected.select("src_seq").exceptAll(existing.select("src_seq"))
    needs_refresh = F.col("src_seq") >= missing_seqs.agg(F.min("src_seq")).scalar()
    return existing.filter(~needs_refresh.eqNullSafe(True)).unionByName(
        rejected.filter(needs_refresh)
    )
