"""A bar table with one row per security and day, with upserts for late rows and corrections."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions.units import BAR_MEASURES, scale_units
from equilake.operators.revisions import arrival_column, latest_per_feed, stack_feeds
from equilake.operators.skew import (
    repartition_by_row_count,
    hash_bucket,
    find_oversized_groups,
    task_rows,
)
from equilake.operators.upsert import INSERTED, UNCHANGED, UPDATED, match_existing
from equilake.session import default_settings
from equilake.sources.schemas import SECURITY_DAY, double_columns_ddl
from equilake.sources.tables import Table

REQUIRED_FEEDS = ("daily", "daily_basic", "adj_factor")

# Day slices are hash-partitioned across tasks, so each task needs several to balance the load.
SLICES_PER_TASK = 4

# Allow joins to reuse inputs that are co-partitioned on a subset of the join keys.
COPARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def to_bar_parts(feed_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the valid rows of daily feeds into one batch or streaming DataFrame, in bar units."""
    return stack_feeds(
        {
            feed: feed_dfs[feed].select(*SECURITY_DAY, "src_seq", *scale_units(feed))
            for feed in feed_dfs
        }
    )


def _copartition_by_day_slice(stored: DataFrame, updates: DataFrame) -> list[DataFrame]:
    """Co-partition both DataFrames by date, splitting large dates by security hash ``slice``."""
    dates = stored.select("trade_date").union(updates.select("trade_date"))
    total_rows, max_day_rows = (
        dates.groupBy("trade_date").count().agg(F.sum("count"), F.max("count")).first()
    )
    num_slices = math.ceil(
        (max_day_rows or 1) * SLICES_PER_TASK / task_rows(stored.sparkSession)
    )
    slice_id = hash_bucket("security_id", num_slices)
    return [
        repartition_by_row_count(
            df.withColumn("slice", slice_id), ["trade_date", "slice"], total_rows or 0
        )
        for df in (stored, updates)
    ]


class CorrectedBars:
    """Incrementally merged bars that match a full rebuild, regardless of merge order.

    Each stored row tracks its arrival sequence number per feed, so a merge needs only the new
    rows and rewrites only the affected date partitions. Bars that are still missing a required
    feed are stored but excluded from ``read``.
    """

    def __init__(
        self, spark: SparkSession, path: str, feeds: Sequence[str] = REQUIRED_FEEDS
    ):
        self._measures = {feed: list(BAR_MEASURES[feed]) for feed in feeds}
        self._names = [name for names in self._measures.values() for name in names]
        arrival_ddl = ", ".join(f"{arrival_column(feed)} bigint" for feed in feeds)
        schema = (
            f"security_id string, trade_date date, {double_columns_ddl(self._names)}, {arrival_ddl}, "
            "inserted_in int, changed_in int"
        )
        self.table = Table(spark, path, schema, partition_by="trade_date")

    def merge(self, updates: DataFrame, label: str = "merge") -> None:
        """Upsert the output of ``to_bar_parts``. Replaying the same rows changes no measures.

        Rows are shuffled once, by date. The same task then selects each feed's latest record,
        joins it to the stored bar and writes the file for that date.
        """
        with default_settings(self.table.spark, COPARTITION_JOIN_CONF):
            self.table.merge(
                self._thinned(updates), self._combine, label, rebalance=False
            )

    def read(self) -> DataFrame:
        """Return the complete bars, each with its ``change_kind`` from the last merge."""
        last_merge = self.table.next_number() - 1
        change_kind = (
            F.when(F.col("inserted_in") == last_merge, INSERTED)
            .when(F.col("changed_in") == last_merge, UPDATED)
            .otherwise(UNCHANGED)
        )
        complete_bars = self.table.read().filter(F.col("inserted_in").isNotNull())
        return complete_bars.select(
            *SECURITY_DAY, *self._names, change_kind.alias("change_kind")
        )

    def _thinned(self, updates: DataFrame) -> DataFrame:
        """Deduplicate ``updates`` for skewed securities that have too many rows for one task."""
        _, skewed_keys = find_oversized_groups(updates, ["security_id"])
        if skewed_keys is None:
            return updates
        unskewed = updates.join(skewed_keys, "security_id", "left_anti")
        skewed = updates.join(skewed_keys, "security_id", "left_semi")
        latest = latest_per_feed(skewed, SECURITY_DAY, self._measures)
        return unskewed.select(*latest.columns).union(latest)

    def _combine(self, stored: DataFrame, updates: DataFrame) -> DataFrame:
        stored, updates = _copartition_by_day_slice(stored, updates)
        merge_key = [*SECURITY_DAY, "slice"]
        incoming = latest_per_feed(updates, merge_key, self._measures)
        latest_exprs = [expr for feed in self._measures for expr in self._newest(feed)]
        merged = match_existing(stored, incoming, merge_key).selectExpr(
            "*", *latest_exprs
        )

        is_complete = " AND ".join(
            f"{arrival_column(feed)} IS NOT NULL" for feed in REQUIRED_FEEDS
        )
        is_unchanged = " AND ".join(f"{name} <=> stored.{name}" for name in self._names)
        current_merge = self.table.next_number()
        return merged.selectExpr(
            "*",
            f"coalesce(stored.inserted_in, IF({is_complete}, {current_merge}, NULL)) AS inserted_in",
            f"IF({is_unchanged}, stored.changed_in, {current_merge}) AS changed_in",
        )

    def _newest(self, feed: str) -> list[str]:
        arrival_col = arrival_column(feed)
        is_newer = f"stored.{arrival_col} IS NULL OR incoming.{arrival_col} > stored.{arrival_col}"
        names = [arrival_col, *self._measures[feed]]
        return [
            f"IF({is_newer}, incoming.{name}, stored.{name}) AS {name}"
            for name in names
        ]
