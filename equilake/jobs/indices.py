"""Load the index catalogue."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.operators.constraints import width_violations
from equilake.operators.revisions import last_write_wins, listed_order
from equilake.operators.upsert import upsert_by_key
from equilake.sources.feeds import Feeds, usable_rows
from equilake.sources.scans import INDEX_MARKETS, scan_indices
from equilake.sources.schemas import TABLES
from equilake.sources.warehouse import Warehouse, run_label

# The ``kind`` value that identifies a catalogue row as a published index.
INDEX_KIND = "X"


def current_indices(feeds: Feeds) -> DataFrame:
    """Deduplicate indices, keeping the last row by ``INDEX_MARKETS`` order, then ``src_seq``."""
    entries = usable_rows(scan_indices(feeds), "index_basic")
    market_priority = listed_order("market", INDEX_MARKETS)
    deduped = last_write_wins(entries, ["index_id"], market_priority, "src_seq")
    return deduped.select("index_id", "name", F.lit(INDEX_KIND).alias("kind"))


def run(feeds: Feeds, warehouse: Warehouse, as_of: date) -> None:
    """Upsert the catalogue, retaining indices that are no longer in the feed."""
    spec = TABLES["indices"]
    indices = current_indices(feeds)
    warehouse.store(
        "indices",
        upsert_by_key(warehouse.read("indices"), indices, spec.key),
        run_label("indices", as_of),
        quarantine={"index_basic": feeds.rejected("index_basic")},
        reports={"indices_widths": width_violations(indices, spec.key, spec.widths)},
    )
