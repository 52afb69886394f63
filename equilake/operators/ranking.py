"""Exact ranks and medians within groups of any size.

Groups that fit in one task are ranked with a window function. Larger groups are reduced to a
count per distinct value, and those counts are accumulated across range partitions (slices).
Nulls sort last and rank equally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from equilake.functions.numbers import lower_middle
from equilake.operators.skew import (
    transform_by_group_size,
    join_small_summary,
    assign_range_slices,
)


def value_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    position: Column | None = None,
) -> DataFrame:
    """Count rows per group and distinct sort value, without collecting a group in one task.

    ``ties`` counts the rows with that value, ``rows_below`` those that sort strictly before it
    and ``group_size`` all rows in the group. If ``position`` is given, only the value at that
    position is returned, and only its slice is sorted.
    """
    counts = df.groupBy(*group_cols, *order_cols).agg(F.count("*").alias("ties"))
    return accumulate_ties(counts, group_cols, order_cols, position)


def ties_before(window: WindowSpec) -> Column:
    """Return the cumulative sum of ``ties`` over an ordered window, excluding the current row."""
    return F.sum("ties").over(window) - F.col("ties")


def accumulate_ties(
    counts: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    position: Column | None = None,
) -> DataFrame:
    """Compute ``value_counts`` from pre-aggregated rows that already have a ``ties`` count."""
    sort_order = [F.asc_nulls_last(name) for name in order_cols]
    sliced = assign_range_slices(counts, *group_cols, *sort_order)
    position_filter = F.lit(True) if position is None else covers_position(position)
    group_window = Window.partitionBy(*group_cols)
    slice_offsets = (
        sliced.groupBy(*group_cols, "slice")
        .agg(F.sum("ties").alias("ties"))
        .withColumn("rows_below", ties_before(group_window.orderBy("slice")))
        .withColumn("group_size", F.sum("ties").over(group_window))
        .filter(position_filter)
        .drop("ties")
    )
    offset_in_slice = ties_before(
        Window.partitionBy(*group_cols, "slice").orderBy(*sort_order)
    )
    return (
        join_small_summary(sliced, slice_offsets, [*group_cols, "slice"])
        .withColumn("rows_below", F.col("rows_below") + offset_in_slice)
        .filter(position_filter)
        .drop("slice")
    )


def covers_position(position: Column) -> Column:
    """Check whether a ``value_counts`` row covers a 0-based position in its sorted group."""
    rows_below = F.col("rows_below")
    return (rows_below <= position) & (position < rows_below + F.col("ties"))


def rank_within(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``group_size`` and ``rows_below``, the count of group rows that sort strictly earlier."""

    def rank_by_window(subset: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*group_cols)
        rank_window = group_window.orderBy(
            *[F.asc_nulls_last(name) for name in order_cols]
        )
        return subset.withColumns(
            {
                "rows_below": F.rank().over(rank_window).cast("bigint") - 1,
                "group_size": F.count("*").over(group_window),
            }
        )

    def rank_by_slices(subset: DataFrame) -> DataFrame:
        # Wrap the sort columns in a struct to make the join null-safe.
        sort_key = F.struct(*order_cols).alias("_value")
        ranks = value_counts(subset, group_cols, order_cols).select(
            *group_cols, sort_key, "rows_below", "group_size"
        )
        return join_small_summary(
            subset.select("*", sort_key), ranks, [*group_cols, "_value"]
        ).drop("_value")

    return transform_by_group_size(df, group_cols, rank_by_window, rank_by_slices)


def lower_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact lower ``median`` of ``value_col`` for each group with a non-null value."""

    def median_by_sorting(subset: DataFrame) -> DataFrame:
        sorted_values = subset.groupBy(*group_cols).agg(
            F.sort_array(F.collect_list(value_col)).alias("ordered")
        )
        return sorted_values.select(
            *group_cols, lower_middle(F.col("ordered")).alias("median")
        )

    def median_by_slices(subset: DataFrame) -> DataFrame:
        median_index = F.shiftright(F.col("group_size") - 1, 1)
        counts = value_counts(subset, group_cols, [value_col], median_index)
        return counts.select(*group_cols, F.col(value_col).alias("median"))

    non_null_df = df.select(*group_cols, value_col).filter(F.col(value_col).isNotNull())
    return transform_by_group_size(
        non_null_df, group_cols, median_by_sorting, median_by_slices
    )
