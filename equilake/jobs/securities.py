"""Load the security master."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.jobs.exchanges import seed_exchanges
from equilake.operators.constraints import find_orphan_keys, width_violations
from equilake.operators.revisions import last_write_wins, listed_order
from equilake.operators.upsert import upsert_by_key
from equilake.sources.feeds import Feeds, rejected_rows, usable_rows
from equilake.sources.scans import LISTING_STATUSES, scan_listings
from equilake.sources.schemas import TABLES
from equilake.sources.warehouse import Warehouse, run_label


def current_listings(feeds: Feeds) -> DataFrame:
    """Keep one row per security by status (delisted > paused > listed), then latest ``src_seq``."""
    entries = usable_rows(scan_listings(feeds), "stock_basic")
    status_priority = listed_order("list_status", LISTING_STATUSES)
    return last_write_wins(entries, ["security_id"], status_priority, "src_seq").select(
        "security_id",
        F.col("exchange").alias("exchange_id"),
        "symbol",
        "name",
        F.col("list_date").alias("listed_on"),
        F.col("delist_date").alias("delisted_on"),
    )


def run(feeds: Feeds, warehouse: Warehouse, as_of: date) -> None:
    """Upsert the listings, preserving the valuation scores of existing securities."""
    spec = TABLES["securities"]
    listings = current_listings(feeds)
    warehouse.store(
        "securities",
        upsert_by_key(warehouse.read("securities"), listings, spec.key),
        run_label("securities", as_of),
        quarantine={"stock_basic": rejected_rows(scan_listings(feeds), "stock_basic")},
        reports={
            "securities_orphans": find_orphan_keys(
                listings, seed_exchanges(feeds.spark), "exchange_id"
            ),
            "securities_widths": width_violations(listings, spec.key, spec.widths),
        },
    )
