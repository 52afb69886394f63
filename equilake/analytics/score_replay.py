"""Point-in-time valuation scores for every historical day, for backtests.

Spark has no incremental window function for a running median or rank; it re-evaluates the
expanding frame for every row. Spark therefore partitions and sorts the rows, and pandas computes
the running order statistics.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.analytics.series import expanding_window
from equilake.operators.batches import map_series
from equilake.operators.scoring import (
    CARRY_FORWARD,
    summary_aggregates,
    median_position,
    score_columns,
    count_aggregates,
)
from equilake.operators.skew import transform_by_group_size, assign_range_slices
from equilake.session import materialize
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import METRICS, SECURITY_DAY

_SUMMARY_SCHEMA = "security_id string, trade_date date, row_count bigint, " + ", ".join(
    f"{metric}_latest double, {metric}_median double, {metric}_below bigint"
    for metric in METRICS
)

_SERIES_KEY = ["security_id", "metric"]
_SLICE_KEY = [*_SERIES_KEY, "slice"]
_SLICE_RESULT_SCHEMA = (
    "security_id string, metric string, trade_date date, median double, below bigint"
)


def _replay_unsliced(history: pd.DataFrame) -> pd.DataFrame:
    """Compute end-of-day running summaries from complete histories sorted by time."""
    group_ids = pd.factorize(history["security_id"])[0]
    summary = history[SECURITY_DAY].assign(
        row_count=history.groupby(group_ids).cumcount() + 1
    )
    for metric in METRICS:
        values = history[metric]
        # Expanding statistics skip infinities and nulls, so encode values as ordinal codes first.
        uniques, codes = np.unique(values.to_numpy(), return_inverse=True)
        codes = pd.Series(codes, dtype=float)
        ranks = codes.groupby(group_ids).expanding().rank(method="min")
        positives = codes.where(values > 0).groupby(group_ids).expanding()
        median_codes = positives.quantile(0.5, interpolation="lower").fillna(
            len(uniques)
        )

        forward_fill = metric in CARRY_FORWARD
        summary[f"{metric}_latest"] = (
            values.groupby(group_ids).ffill() if forward_fill else values
        )
        summary[f"{metric}_median"] = np.append(uniques, np.nan)[
            median_codes.to_numpy(dtype=int)
        ]
        summary[f"{metric}_below"] = ranks.to_numpy(dtype=int) - 1
    return summary.drop_duplicates(SECURITY_DAY, keep="last")


def _summarise_unsliced(history: DataFrame) -> DataFrame:
    sort_cols = ["trade_date", "bar_id"]
    return map_series(
        history, "security_id", sort_cols, _replay_unsliced, _SUMMARY_SCHEMA
    )


def _compute_daily_stats(history: DataFrame) -> DataFrame:
    """Compute ``summary_aggregates`` over each security's history as of the end of each day."""
    running = {name: F.sum(name) for name in count_aggregates()}
    running |= {
        f"{m}_latest": F.last(f"{m}_latest", ignorenulls=True) for m in CARRY_FORWARD
    }
    daily_stats = history.groupBy(*SECURITY_DAY).agg(*summary_aggregates())
    return daily_stats.withColumns(
        {name: expr.over(expanding_window()) for name, expr in running.items()}
    )


def _build_slice_queries(daily_stats: DataFrame, slices: DataFrame) -> DataFrame:
    """Build a query per slice and day: the value to rank and the median's offset in the slice."""
    metric_queries = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(f"{metric}_last").alias("last"),
            median_position(metric).alias("middle"),
        )
        for metric in METRICS
    ]
    daily_counts = slices.groupBy(*_SLICE_KEY, "trade_date").count()
    date_window = Window.partitionBy(*_SLICE_KEY).orderBy("trade_date")
    slice_window = Window.partitionBy(*_SERIES_KEY, "trade_date").orderBy("slice")
    slice_offset = F.sum("held").over(slice_window) - F.col("held")
    return (
        daily_stats.select(*SECURITY_DAY, F.inline(F.array(*metric_queries)))
        .join(daily_counts.select(*_SLICE_KEY).distinct(), _SERIES_KEY)
        .join(daily_counts, [*_SLICE_KEY, "trade_date"], "left")
        .withColumn("held", F.sum(F.coalesce("count", F.lit(0))).over(date_window))
        .withColumn("middle", F.col("middle") - slice_offset)
        .select(*_SLICE_KEY, "trade_date", "held", "last", "middle")
        .where(F.col("held") > 0)
    )


def _evaluate_slice_queries(
    rows: pd.DataFrame, questions: pd.DataFrame
) -> pd.DataFrame:
    """Compute one slice's partial rank for each day, and the median if it falls in the slice."""
    values = rows.sort_values("trade_date")["value"].to_numpy()
    min_value = rows["value"].min()
    max_value = rows["value"].max()
    non_null_counts = np.cumsum(~np.isnan(values))

    def count_below(row_count: int, last_value: float) -> int:
        if np.isnan(last_value) or last_value > max_value:
            return non_null_counts[row_count - 1]
        return (
            np.count_nonzero(values[:row_count] < last_value)
            if last_value > min_value
            else 0
        )

    def select_median(row_count: int, median_offset: float) -> float:
        if not 0 <= median_offset < row_count:
            return np.nan
        return np.partition(values[:row_count], int(median_offset))[int(median_offset)]

    return questions[[*_SERIES_KEY, "trade_date"]].assign(
        median=list(map(select_median, questions["held"], questions["middle"])),
        below=list(map(count_below, questions["held"], questions["last"])),
    )


def _summarise_sliced(history: DataFrame) -> DataFrame:
    """Summarise histories too large for one task by merging results from value-range slices."""
    daily_stats = materialize(_compute_daily_stats(history), "daily-landmarks")
    values = history.unpivot(
        [*SECURITY_DAY, "bar_id"], list(METRICS), "metric", "value"
    )
    slices = assign_range_slices(
        values, *_SERIES_KEY, F.asc_nulls_last("value"), "bar_id"
    )
    queries = materialize(_build_slice_queries(daily_stats, slices), "slice-questions")
    order_stats = (
        slices.groupBy(*_SLICE_KEY)
        .cogroup(queries.groupBy(*_SLICE_KEY))
        .applyInPandas(_evaluate_slice_queries, _SLICE_RESULT_SCHEMA)
        .groupBy(*SECURITY_DAY)
        .pivot("metric", list(METRICS))
        .agg(F.max("median").alias("median"), F.sum("below").alias("below"))
    )
    return daily_stats.join(order_stats, SECURITY_DAY)


def replay_scores(history: DataFrame) -> DataFrame:
    """Compute the eight scores per security and day from rows dated on or before that day."""
    output_cols = [*SECURITY_DAY, *score_columns()]
    return transform_by_group_size(
        history,
        ["security_id"],
        whole=lambda df: _summarise_unsliced(df).select(*output_cols),
        sliced=lambda df: _summarise_sliced(df).select(*output_cols),
    )


def point_in_time_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reproduce the nightly scoring output for each historical day, without look-ahead."""
    return replay_scores(Feeds(spark, feed_dir).valuation_history())
