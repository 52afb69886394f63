"""Valuation scores for a security relative to its own history.

Each ratio has two scores. The *rate* is the latest value divided by the lower median of the
positive values. The *rank* is the percent rank of the last row among all rows, nulls last.

A history is ordered by ``trade_date`` and then ``bar_id`` and retains duplicate dates, so the
number of rows per security is unbounded.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake.functions.numbers import (
    mask_rank_without_rate,
    percent_rank,
    ratio_to_median,
)
from equilake.operators.ranking import (
    accumulate_ties,
    covers_position,
    ties_before,
    value_counts,
)
from equilake.operators.skew import transform_by_group_size, join_small_summary
from equilake.sources.schemas import METRICS

# Ratios that fall back to their latest non-null value when null in the last row.
CARRY_FORWARD = ("pb",)


def recency_order() -> Column:
    """Return the chronological sort key for history rows."""
    return F.struct("trade_date", "bar_id")


def latest_row_value(metric: str) -> Column:
    """Aggregate to the last row's value, even if null. Spark finds the row once for all metrics."""
    return F.max_by(F.struct(*METRICS), recency_order())[metric]


def latest_non_null(metric: str) -> Column:
    """Aggregate to the latest non-null value of ``metric``."""
    return F.max_by(metric, F.when(F.col(metric).isNotNull(), recency_order()))


def count_aggregates() -> dict[str, Column]:
    """Return named aggregates counting rows and each ratio's positive and non-positive values."""
    counts = {"row_count": F.count("*")}
    for metric in METRICS:
        counts[f"{metric}_not_positive"] = F.count_if(F.col(metric) <= 0)
        counts[f"{metric}_positive"] = F.count_if(F.col(metric) > 0)
    return counts


def median_position(metric: str) -> Column:
    """Return the 0-based index, among all sorted values, of the median of the positive values.

    Requires the columns from ``count_aggregates``.
    """
    positive_count = F.col(f"{metric}_positive")
    return F.when(
        positive_count > 0,
        F.col(f"{metric}_not_positive") + F.shiftright(positive_count - 1, 1),
    )


def summary_aggregates(carry_forward: Collection[str] = CARRY_FORWARD) -> list[Column]:
    """Return ``count_aggregates`` plus ``_last`` values for ranks and ``_latest`` for rates."""
    aggregates = [count.alias(name) for name, count in count_aggregates().items()]
    for metric in METRICS:
        last = latest_row_value(metric)
        latest = latest_non_null(metric) if metric in carry_forward else last
        aggregates += [last.alias(f"{metric}_last"), latest.alias(f"{metric}_latest")]
    return aggregates


def metric_counts(history: DataFrame) -> DataFrame:
    """Compute ``value_counts`` for each security and ratio."""
    unpivoted = history.unpivot("security_id", list(METRICS), "metric", "value")
    return value_counts(unpivoted, ["security_id", "metric"], ["value"])


def _summary_columns() -> list[str]:
    metric_cols = [
        f"{metric}_{suffix}"
        for metric in METRICS
        for suffix in ("latest", "median", "below")
    ]
    return ["security_id", "row_count", *metric_cols]


def _summarise_sorted(history: DataFrame, carry_forward: Collection[str]) -> DataFrame:
    """Summarise history in one shuffle by sorting each security's values in memory."""
    sorted_values = [
        F.sort_array(F.collect_list(metric)).alias(metric) for metric in METRICS
    ]
    grouped = history.groupBy("security_id").agg(
        *summary_aggregates(carry_forward), *sorted_values
    )
    stat_cols = {}
    for metric in METRICS:
        position = F.array_position(metric, F.col(f"{metric}_last"))
        stat_cols[f"{metric}_below"] = F.coalesce(position - 1, F.size(metric))
        stat_cols[f"{metric}_median"] = F.get(
            metric, median_position(metric).cast("int")
        )
    return grouped.withColumns(stat_cols).select(*_summary_columns())


def summarise_counts(
    history: DataFrame,
    counts: DataFrame,
    carry_forward: Collection[str] = CARRY_FORWARD,
) -> DataFrame:
    """Compute ``summarise_history`` for histories of any size from their ``metric_counts``."""
    return _lookup_medians_and_ranks(
        history.groupBy("security_id").agg(*summary_aggregates(carry_forward)), counts
    )


def _lookup_medians_and_ranks(summary: DataFrame, counts: DataFrame) -> DataFrame:
    aggregates = [F.max("row_count").alias("row_count")]
    for metric in METRICS:
        is_metric = F.col("metric") == metric
        is_median = is_metric & covers_position(median_position(metric))
        is_last = is_metric & F.col("value").eqNullSafe(F.col(f"{metric}_last"))
        aggregates += [
            F.max(f"{metric}_latest").alias(f"{metric}_latest"),
            F.max(F.when(is_median, F.col("value"))).alias(f"{metric}_median"),
            F.max(F.when(is_last, F.col("rows_below"))).alias(f"{metric}_below"),
        ]
    joined = join_small_summary(counts, summary, ["security_id"])
    return joined.groupBy("security_id").agg(*aggregates)


def summarise_history(
    history: DataFrame, carry_forward: Collection[str] = CARRY_FORWARD
) -> DataFrame:
    """Return one row per security with its ``row_count`` and three columns for each ratio.

    ``_latest`` is the latest value, ``_median`` is the median of the positive values, and
    ``_below`` is the number of rows that rank below the last row.
    """
    return transform_by_group_size(
        history,
        ["security_id"],
        whole=lambda subset: _summarise_sorted(subset, carry_forward),
        sliced=lambda subset: summarise_counts(
            subset, metric_counts(subset), carry_forward
        ),
    )


def score_columns() -> list[Column]:
    """Build the eight score columns from the output of ``summarise_history``."""
    scores = []
    for metric in METRICS:
        rate = ratio_to_median(f"{metric}_latest", f"{metric}_median")
        rank = mask_rank_without_rate(
            percent_rank(f"{metric}_below", "row_count"), rate
        )
        scores += [rate.alias(f"{metric}_rate"), rank.alias(f"{metric}_rank")]
    return scores


def score_history(
    history: DataFrame, carry_forward: Collection[str] = CARRY_FORWARD
) -> DataFrame:
    """Return the ``row_count`` and eight scores for each security in ``history``."""
    summary = summarise_history(history, carry_forward)
    return summary.select("security_id", "row_count", *score_columns())


def add_to_histograms(histograms: DataFrame, history: DataFrame) -> DataFrame:
    """Merge new history rows into the histograms.

    A histogram has one row per security, ``metric`` and ``value``, with its count in ``ties``
    and the ``trade_date`` and ``bar_id`` of its latest occurrence.
    """
    new_values = history.unpivot(
        ["security_id", "trade_date", "bar_id"], METRICS, "metric", "value"
    )
    new_values = new_values.withColumn("ties", F.lit(1))
    return (
        histograms.select(*new_values.columns)
        .union(new_values)
        .groupBy("security_id", "metric", "value")
        .agg(F.sum("ties").alias("ties"), F.max(recency_order()).alias("last"))
        .select("security_id", "metric", "value", "ties", "last.*")
    )


def _histogram_aggregates(carry_forward: Collection[str]) -> list[Column]:
    value, ties = F.col("value"), F.col("ties")
    aggregates = {"row_count": F.sum(F.when(F.col("metric") == METRICS[0], ties))}
    for metric in METRICS:
        is_metric = F.col("metric") == metric
        is_rate_candidate = (
            is_metric & value.isNotNull() if metric in carry_forward else is_metric
        )
        aggregates[f"{metric}_not_positive"] = F.sum(
            F.when(is_metric & (value <= 0), ties).otherwise(0)
        )
        aggregates[f"{metric}_positive"] = F.sum(
            F.when(is_metric & (value > 0), ties).otherwise(0)
        )
        aggregates[f"{metric}_last"] = F.max_by(
            value, F.when(is_metric, recency_order())
        )
        aggregates[f"{metric}_latest"] = F.max_by(
            value, F.when(is_rate_candidate, recency_order())
        )
    return [column.alias(name) for name, column in aggregates.items()]


def score_histograms(
    histograms: DataFrame, carry_forward: Collection[str] = CARRY_FORWARD
) -> DataFrame:
    """Compute the same result as ``score_history`` from pre-aggregated histograms."""
    group_cols = ["security_id", "metric"]
    value_window = Window.partitionBy(*group_cols).orderBy(F.asc_nulls_last("value"))
    counts = transform_by_group_size(
        histograms.select(*group_cols, "value", "ties"),
        group_cols,
        whole=lambda subset: subset.withColumn("rows_below", ties_before(value_window)),
        sliced=lambda subset: accumulate_ties(subset, group_cols, ["value"]).drop(
            "group_size"
        ),
    )
    summary = histograms.groupBy("security_id").agg(
        *_histogram_aggregates(carry_forward)
    )
    return _lookup_medians_and_ranks(summary, counts).select(
        "security_id", "row_count", *score_columns()
    )
