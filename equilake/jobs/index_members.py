"""Load a snapshot of index members and weights for the previous trading day."""

from datetime import date

from pyspark.sql import DataFrame

from equilake.jobs.trading_days import previous_trading_day
from equilake.operators.constraints import find_orphan_keys, width_violations
from equilake.sources.feeds import Feeds, rejected_rows, usable_rows
from equilake.sources.scans import scan_index_weights
from equilake.sources.schemas import MEMBER_KEY, TABLES
from equilake.sources.warehouse import Warehouse, run_label


def snapshot_as_of(feeds: Feeds, calendar: DataFrame, as_of: date) -> DataFrame:
    """Read raw weights for the last trading day before ``as_of``, with no fallback to older days."""
    trade_date = previous_trading_day(calendar, as_of).first().trade_date
    if trade_date is None:
        raise LookupError(f"The calendar has no trading day before {as_of}")
    return scan_index_weights(feeds, trade_date)


def run(feeds: Feeds, warehouse: Warehouse, as_of: date) -> None:
    """Overwrite the table with the snapshot's valid rows, including duplicates and corrections."""
    snapshot = snapshot_as_of(feeds, warehouse.read("trading_days"), as_of)
    members = usable_rows(snapshot, "index_weight").select(*MEMBER_KEY, "weight")
    unknown_indices = find_orphan_keys(members, warehouse.read("indices"), "index_id")
    unknown_securities = find_orphan_keys(
        members, warehouse.read("securities"), "security_id"
    )
    violations = width_violations(members, MEMBER_KEY, TABLES["index_members"].widths)
    warehouse.store(
        "index_members",
        members,
        run_label("index_members", as_of),
        quarantine={"index_weight": rejected_rows(snapshot, "index_weight")},
        reports={
            "index_members_orphans": unknown_indices.unionByName(unknown_securities),
            "index_members_widths": violations,
        },
    )
