"""Deduplication of records that a feed delivered more than once.

These operators discard superseded versions before the shuffle, so each map task emits one row
per key regardless of the number of duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_feeds(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def listed_order(col_name: str, values: Sequence[str]) -> Column:
    """Return the column value's position in ``values``, so later entries take precedence."""
    return F.array_position(F.lit(list(values)), F.col(col_name))


def flag_order(flag_col: str) -> Column:
    """Return report version precedence: null flag, then highest flag, then latest arrival."""
    return F.expr(f"struct({flag_col} IS NULL, {flag_col}, src_seq)")


def last_write_wins(
    df: DataFrame, key: Sequence[str], *precedence: Column | str
) -> DataFrame:
    """Keep the entire row with the highest ``precedence`` for each key, including its nulls."""
    window = Window.partitionBy(*key).orderBy(
        *[F.desc(order_col) for order_col in precedence]
    )
    ranked = df.withColumn("_place", F.row_number().over(window))
    return ranked.filter("_place = 1").drop("_place")


def _latest_by_arrival(col_names: Iterable[str], arrival_col: str) -> list[Column]:
    return [
        F.expr(f"max_by(`{name}`, {arrival_col}) AS `{name}`") for name in col_names
    ]


def deduplicate_by_arrival(
    df: DataFrame, key: Sequence[str], arrival_col: str = "src_seq"
) -> DataFrame:
    """Keep the last row to arrive for each key. Rows tied on ``arrival_col`` must be identical.

    For numeric feeds this is a hash aggregation, which is faster than ``last_write_wins``.
    """
    value_cols = [name for name in df.columns if name not in key]
    return df.groupBy(*key).agg(*_latest_by_arrival(value_cols, arrival_col))


def arrival_column(feed: str) -> str:
    """Return the name used for a feed's ``src_seq`` column when feeds are combined."""
    return f"{feed}_seq"


def stack_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming feeds, giving each its own arrival column."""
    return union_feeds(
        df.withColumnRenamed("src_seq", arrival_column(feed))
        for feed, df in feeds.items()
    )


def latest_per_feed(
    stacked: DataFrame, key: Sequence[str], measures: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Return one row per key with the ``measures`` from each feed's latest delivery.

    This deduplicates the feeds and outer-joins them in a single shuffle. A feed's arrival
    column is null if it has no row for the key.
    """
    aggregates = []
    for feed, col_names in measures.items():
        arrival_col = arrival_column(feed)
        aggregates += _latest_by_arrival([arrival_col, *col_names], arrival_col)
    return stacked.groupBy(*key).agg(*aggregates)
