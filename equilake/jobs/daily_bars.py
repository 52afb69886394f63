"""Daily bars: quotes, adjustment factors, share counts and money flow in one append-only table.

Each security loads incrementally from its own high-water mark. Late rows at or before that date
are skipped; ``equilake.jobs.corrected_bars`` maintains a table that includes them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.functions.units import scale_units
from equilake.jobs.screening import find_invalid_rows
from equilake.operators.incremental import (
    get_date_bounds,
    high_water_mark,
    join_load_window,
    load_windows,
)
from equilake.operators.revisions import union_feeds
from equilake.operators.skew import hash_bucket, max_group_rows, add_join_salt
from equilake.session import materialize
from equilake.sources.feeds import Feeds, usable_rows
from equilake.sources.scans import scan_daily_feed
from equilake.sources.schemas import DAILY_FEEDS, SECURITY_DAY
from equilake.sources.tables import REPLACE, PendingWrite, Write, write_tables
from equilake.sources.warehouse import Warehouse, run_label

OPTIONAL_FEED = "moneyflow"

# Input DataFrames for the bar join, keyed by feed name.
Parts = Mapping[str, DataFrame]


def to_bar_units(df: DataFrame, feed: str) -> DataFrame:
    """Project a daily feed's valid rows to the join key and its measures in bar units."""
    return df.select(*SECURITY_DAY, *scale_units(feed))


def join_daily_feeds(
    quotes: DataFrame,
    shares: DataFrame,
    factors: DataFrame,
    key: list[str] = SECURITY_DAY,
) -> DataFrame:
    """Inner join the three feeds. Inputs are not deduplicated, so duplicate keys fan out."""
    return quotes.join(shares, key).join(factors, key)


def join_money_flow(
    bars: DataFrame, flow: DataFrame, key: list[str] = SECURITY_DAY
) -> DataFrame:
    """Left join money flow onto the bars, leaving nulls where there is no match."""
    return bars.join(flow, key, "left")


def _join_parts(parts: Parts, key: list[str]) -> DataFrame:
    bars = join_daily_feeds(
        parts["daily"], parts["daily_basic"], parts["adj_factor"], key
    )
    return (
        join_money_flow(bars, parts[OPTIONAL_FEED], key)
        if OPTIONAL_FEED in parts
        else bars
    )


def _estimate_join_size(parts: Parts) -> DataFrame:
    """Return the output row count (``bars``) and skew flag (``is_crowded``) per security and day.

    Duplicate keys fan out, so a key with few input rows can still overload a task.
    """
    df = union_feeds(
        parts[feed].select(*SECURITY_DAY, F.lit(1).alias(feed)) for feed in parts
    )
    counts = {feed: F.count(feed).cast("double") for feed in parts}
    if OPTIONAL_FEED in counts:
        counts[OPTIONAL_FEED] = F.greatest(counts[OPTIONAL_FEED], F.lit(1))
    bar_count = math.prod(counts.values())
    is_skewed = F.greatest(bar_count, sum(counts.values())) > max_group_rows(
        df.sparkSession
    )
    return df.groupBy(*SECURITY_DAY).agg(
        bar_count.alias("bars"), is_skewed.alias("is_crowded")
    )


class JoinStats(NamedTuple):
    """The date range of the join output, and whether any join key is skewed."""

    start: date
    end: date
    any_crowded: bool


def collect_join_stats(parts: Parts) -> JoinStats:
    """Collect join statistics in one pass that reads only the code and date columns."""
    bar_date = F.when(F.col("bars") > 0, F.col("trade_date"))
    start, end, has_skew = (
        _estimate_join_size(parts)
        .agg(F.min(bar_date), F.max(bar_date), F.max("is_crowded"))
        .first()
    )
    return JoinStats(start or date.max, end or date.min, bool(has_skew))


def join_bars(parts: Parts, has_skew: bool) -> DataFrame:
    """Join the feeds into bars, keeping every matching combination and salting skewed keys."""
    if not has_skew:
        return _join_parts(parts, SECURITY_DAY)
    skewed_keys = materialize(
        _estimate_join_size(parts).filter("is_crowded"), "crowded-days"
    )
    unskewed, skewed = (
        {feed: df.join(skewed_keys, SECURITY_DAY, how) for feed, df in parts.items()}
        for how in ("left_anti", "left_semi")
    )
    salted = _join_parts(add_join_salt(skewed, SECURITY_DAY), [*SECURITY_DAY, "salt"])
    return _join_parts(unskewed, SECURITY_DAY).unionByName(salted.drop("salt"))


def get_pending_windows(
    warehouse: Warehouse, securities: DataFrame, as_of: date
) -> DataFrame:
    """Return the date range still to be loaded for each of the ``securities``."""
    high_water_marks = high_water_mark(
        warehouse.read("daily_bars"), "security_id", "trade_date"
    )
    return materialize(
        load_windows(securities, high_water_marks, as_of), "load-windows"
    )


def _read_parts_in_windows(
    feeds: Feeds, windows: DataFrame, start: date, end: date
) -> Parts:
    def read_part(feed: str) -> DataFrame:
        valid_df = usable_rows(scan_daily_feed(feeds, feed, start, end), feed)
        return join_load_window(to_bar_units(valid_df, feed), windows, "trade_date")

    return {feed: read_part(feed) for feed in DAILY_FEEDS}


def build_new_bars(feeds: Feeds, windows: DataFrame) -> DataFrame:
    """Build the bars in ``windows``, sorted within partitions by year, security and date.

    Each feed is filtered to the load windows before the join, so a nightly run shuffles one day
    of data. A suspended security's window can start far in the past, so measures are read only
    for the date range that produces bars.
    """
    start, end, has_skew = collect_join_stats(
        _read_parts_in_windows(feeds, windows, *get_date_bounds(windows))
    )
    bars = join_bars(_read_parts_in_windows(feeds, windows, start, end), has_skew)
    bars = bars.withColumn("year", F.year("trade_date"))
    # Duplicates compress so well that size-based rebalancing would put a skewed key in one task.
    output_df = bars if has_skew else bars.hint("rebalance", "year")
    return output_df.sortWithinPartitions("year", *SECURITY_DAY)


def run(feeds: Feeds, warehouse: Warehouse, as_of: date) -> None:
    """Append all missing bars in one commit."""
    warehouse.store(
        "daily_bars",
        build_new_bars(
            feeds, get_pending_windows(warehouse, warehouse.read("securities"), as_of)
        ),
        run_label("daily_bars", as_of),
        quarantine={
            feed: find_invalid_rows(feeds, warehouse, feed) for feed in DAILY_FEEDS
        },
    )


def _quarantine_once(feeds: Feeds, warehouse: Warehouse, label: str) -> None:
    pending_writes = [
        PendingWrite(
            warehouse.quarantine(feed),
            find_invalid_rows(feeds, warehouse, feed),
            REPLACE,
        )
        for feed in DAILY_FEEDS
        if not warehouse.quarantine(feed).has(label)
    ]
    write_tables(pending_writes, label)


def stage_backfill(
    feeds: Feeds, warehouse: Warehouse, as_of: date, batches: int
) -> Iterator[Write]:
    """Stage missing bars in ``batches`` bucketed by security, for the caller to commit in order.

    Quarantine tables are committed before the first batch. Writes committed by a previous
    attempt are skipped without reading the feeds.
    """
    _quarantine_once(feeds, warehouse, run_label("backfill", as_of))
    windows = get_pending_windows(warehouse, warehouse.read("securities"), as_of)
    for batch in range(batches):
        label = run_label(f"backfill-{batch + 1}-of-{batches}", as_of)
        if warehouse.table("daily_bars").has(label):
            continue
        bars = build_new_bars(
            feeds, windows.filter(hash_bucket("security_id", batches) == batch)
        )
        table, df, mode = warehouse.change("daily_bars", bars)
        yield table.stage(df, mode, label)


def backfill(feeds: Feeds, warehouse: Warehouse, as_of: date, batches: int) -> None:
    """Backfill history with one commit per batch, so an interruption loses at most one batch."""
    for staged in stage_backfill(feeds, warehouse, as_of, batches):
        warehouse.table("daily_bars").commit(staged)
