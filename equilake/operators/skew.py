"""Data skew mitigation: distribute very large groups across multiple tasks.

After deduplication, most groups in this library are bounded by the calendar: a security has one
price per day. These helpers handle unbounded groups, such as all securities on a date, the
members of an index, or a history that retains duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.operators.revisions import union_feeds
from equilake.session import SPLIT_SKEWED_JOINS, materialize, shuffle_partitions

MAX_GROUP_ROWS = "spark.equilake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000

TASK_ROWS = "spark.equilake.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Salts are hash-partitioned, so several per partition are needed to balance the load.
SALTS_PER_PARTITION = 8

Transform = Callable[[DataFrame], DataFrame]


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a task may hold."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def task_rows(spark: SparkSession) -> int:
    """Return the target average row count per sort or aggregation task, across all its groups."""
    return int(spark.conf.get(TASK_ROWS, str(DEFAULT_TASK_ROWS)))


def join_summary(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a summary with one row per key.

    Spark broadcasts the summary if it is small. Otherwise adaptive query execution (AQE) splits
    the hot keys, but only if both sides come directly from a shuffle. A summary just grouped by
    the join key would not, so it is repartitioned first. If an aggregation on the key follows,
    splitting also requires ``SPLIT_SKEWED_JOINS``, which is enabled unless already set.
    """
    conf = rows.sparkSession.conf
    conf.set(SPLIT_SKEWED_JOINS, conf.get(SPLIT_SKEWED_JOINS, None) or "true")
    return rows.join(summary.repartition(F.xxhash64(*key)), list(key), how)


def join_small_summary(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``join_summary``, for a summary that is much smaller than ``rows``.

    The summary is materialized first, so Spark knows its size when planning the join. If it can
    be broadcast, ``rows`` is not shuffled; otherwise hot keys are split as usual.
    """
    return rows.join(materialize(summary, "summary"), list(key), how)


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` into the full number of shuffle partitions.

    AQE sizes partitions by bytes, and would otherwise coalesce small but compute-heavy rows
    into one task.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *key)


def repartition_by_row_count(
    rows: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``key`` into one partition per ``task_rows`` rows, or more to use idle cores.

    AQE sizes partitions by compressed bytes, but each sort and hash table in a task needs several
    times that in memory. Sizing by row count makes more data add tasks instead of enlarging them.
    Windows and aggregations whose keys include ``key`` need no further shuffle.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(row_count / task_rows(spark))
    if num_partitions <= 1:
        return rows.repartition(*key)
    min_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return rows.repartition(max(num_partitions, min_partitions), *key)


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Return the deterministic, 0-based hash bucket for a key."""
    return F.pmod(F.xxhash64(key), num_buckets).cast("int")


def find_oversized_groups(
    rows: DataFrame, group_cols: Sequence[str]
) -> tuple[int, DataFrame | None]:
    """Return the total rows in groups that fit in one task, and the oversized keys or ``None``.

    Counting reads only the key columns, so pass a file-backed DataFrame.
    """
    group_sizes = rows.groupBy(*group_cols).count()
    fits_in_task = F.col("count") <= max_group_rows(rows.sparkSession)
    regular_row_count, oversized_count = group_sizes.agg(
        F.sum(F.when(fits_in_task, F.col("count"))), F.count_if(~fits_in_task)
    ).first()
    oversized_keys = group_sizes.filter(~fits_in_task).drop("count")
    return regular_row_count or 0, (
        materialize(oversized_keys, "oversized-groups") if oversized_count else None
    )


def transform_by_group_size(
    rows: DataFrame, group_cols: Sequence[str], whole: Transform, sliced: Transform
) -> DataFrame:
    """Apply ``whole`` to groups that fit in one task and ``sliced`` to oversized groups.

    Both transforms must give the same result, and group keys must not contain nulls. ``whole``
    receives its input from ``repartition_by_row_count``, already partitioned by ``group_cols``.
    """
    row_count, oversized_keys = find_oversized_groups(rows, group_cols)
    if oversized_keys is None:
        return whole(repartition_by_row_count(rows, group_cols, row_count))
    regular_rows = repartition_by_row_count(
        rows.join(oversized_keys, list(group_cols), "left_anti"), group_cols, row_count
    )
    return whole(regular_rows).unionByName(
        sliced(rows.join(oversized_keys, list(group_cols), "left_semi"))
    )


def add_join_salt(
    dfs: Mapping[str, DataFrame], key: Sequence[str]
) -> dict[str, DataFrame]:
    """Add a ``salt`` column to join on with ``key``, reducing skew without changing the result.

    For each key, the DataFrame with the most rows is distributed across many salts, and the rows
    of the other DataFrames are replicated to each of those salts.
    """
    salted_dfs, stats_dfs = {}, []
    for name, rows in dfs.items():
        salt_count = SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
        salt = F.monotonically_increasing_id() % salt_count
        # Exact duplicates can only be salted by position. Materialize, as a retry may reorder them.
        salted_dfs[name] = materialize(rows.withColumn("salt", salt), "salted")
        salts = F.collect_set("salt").alias("salts")
        key_stats = F.struct(F.count("*"), F.lit(name).alias("name"), salts)
        stats_dfs.append(salted_dfs[name].groupBy(*key).agg(key_stats.alias("tally")))
    largest_side = (
        union_feeds(stats_dfs).groupBy(*key).agg(F.max("tally").alias("largest"))
    )
    largest_side = materialize(largest_side, "salts")

    def replicate_across_salts(name: str) -> DataFrame:
        retained_salt = F.when(F.col("largest.name") == name, F.array("salt"))
        rows = salted_dfs[name].join(largest_side, list(key), "left")
        rows = rows.withColumn(
            "salt", F.explode(F.coalesce(retained_salt, "largest.salts"))
        ).drop("largest")
        # Force a sort-merge join: replicated rows compress so well that Spark would broadcast them.
        return spread(rows, *key, "salt").hint("merge")

    return {name: replicate_across_salts(name) for name in dfs}


def assign_range_slices(rows: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Range-partition rows to task size and add a ``slice`` id, non-decreasing in sort order.

    Rows that tie on ``order_cols`` share a slice, so use a unique sort key. Range boundaries are
    sampled, so the result is materialized before anything depends on them.
    """
    rows = materialize(rows, "unsliced")
    num_slices = max(1, math.ceil(rows.count() / max_group_rows(rows.sparkSession)))
    partitioned = rows.repartitionByRange(num_slices, *order_cols).withColumn(
        "slice", F.spark_partition_id()
    )
    return materialize(partitioned, "slices")
