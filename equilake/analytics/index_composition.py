"""Index membership, turnover, concentration and capped weights across snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.analytics.series import get_latest_weights, snapshot_days
from equilake.functions.numbers import is_positive, nan_to_null
from equilake.operators.skew import (
    transform_by_group_size,
    join_small_summary,
    join_summary,
)
from equilake.session import materialize
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import MEMBER_KEY, SNAPSHOT_KEY

TOP_MEMBER_COUNT = 10

# Maximum weight per member, and the number of capped members that add up to 100 percent.
CAP_PERCENT = 10
MAX_CAPPED_MEMBERS = 100 // CAP_PERCENT

# Squaring extreme weights would overflow or underflow, so the squares are summed at three scales
# in one pass and the snapshot's total weight determines which is used (Blue, 1978).
_SCALES = {"huge": 2.0**-600, "ordinary": 1.0, "tiny": 2.0**600}


def _get_valid_weights(rows: DataFrame) -> DataFrame:
    return get_latest_weights(rows).filter(is_positive("weight"))


def _get_top_members(weights: DataFrame, n: int) -> DataFrame:
    """Return each snapshot's top ``n`` members by weight.

    Spark applies the limit within each task before the shuffle.
    """
    rank_window = Window.partitionBy(*SNAPSHOT_KEY).orderBy(
        F.desc("weight"), "security_id"
    )
    ranked = weights.withColumn("place", F.row_number().over(rank_window))
    return ranked.filter(F.col("place") <= n)


def index_member_spells(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each security's index membership intervals. Absence from a snapshot ends one."""
    rows = Feeds(spark, feed_dir).usable("index_weight")
    by_date = Window.partitionBy("index_id").orderBy("trade_date")
    snapshots = snapshot_days(rows).withColumns(
        {
            "snapshot_no": F.row_number().over(by_date),
            "next_date": F.lead("trade_date").over(by_date),
        }
    )
    member_row_no = F.row_number().over(
        Window.partitionBy(*MEMBER_KEY).orderBy("trade_date")
    )
    return (
        join_summary(get_latest_weights(rows), snapshots, SNAPSHOT_KEY)
        .withColumn("times_missed", F.col("snapshot_no") - member_row_no)
        .groupBy(*MEMBER_KEY, "times_missed")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.max_by("next_date", "trade_date").alias("left_on"),
            F.count("*").cast("int").alias("snapshot_count"),
            F.max_by(nan_to_null("weight"), "trade_date").alias("last_weight"),
        )
        .drop("times_missed")
    )


def index_turnover(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute each snapshot's added and removed member counts and one-way turnover.

    Half the sum of absolute changes in normalised weight equals one minus the weight overlap
    between consecutive snapshots, so only members present in both need to be compared.
    """
    weights = _get_valid_weights(Feeds(spark, feed_dir).usable("index_weight"))
    by_date = Window.partitionBy("index_id").orderBy("trade_date")
    snapshots = (
        weights.groupBy(*SNAPSHOT_KEY)
        .agg(F.count("*").alias("size"), F.sum("weight").alias("total"))
        .withColumn("previous_date", F.lag("trade_date").over(by_date))
        .withColumn("previous_size", F.lag("size").over(by_date))
    )
    by_member = Window.partitionBy(*MEMBER_KEY).orderBy("trade_date")
    is_retained = F.lag("trade_date").over(by_member) == F.col("previous_date")
    return (
        join_summary(weights, snapshots, SNAPSHOT_KEY)
        .withColumn("share", F.col("weight") / F.col("total"))
        .withColumn(
            "kept",
            F.when(is_retained, F.least("share", F.lag("share").over(by_member))),
        )
        .filter(F.col("previous_date").isNotNull())
        .groupBy(*SNAPSHOT_KEY, "previous_date")
        .agg(
            (F.count("*") - F.count("kept")).alias("added_count"),
            (F.max("previous_size") - F.count("kept")).alias("removed_count"),
            F.greatest(1 - F.coalesce(F.sum("kept"), F.lit(0)), F.lit(0)).alias(
                "turnover"
            ),
        )
    )


def _effective_members(weight: Column) -> Column:
    return F.try_divide(F.sum(weight) * F.sum(weight), F.sum(weight * weight))


def index_concentration(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute each snapshot's member count, total weight and concentration in its top members.

    ``effective_members`` is the inverse Herfindahl index: the number of equally weighted members
    that would give the same concentration.
    """
    weights = _get_valid_weights(Feeds(spark, feed_dir).usable("index_weight"))
    weight = F.col("weight")
    total = F.col("weight_total")
    totals = weights.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("member_count"),
        F.sum(weight).alias("weight_total"),
        *[
            _effective_members(weight * scale).alias(name)
            for name, scale in _SCALES.items()
        ],
    )
    effective_count = F.when(total > 1e100, F.col("huge")).when(
        total < 1e-100, F.col("tiny")
    )
    top_member_stats = (
        _get_top_members(weights, TOP_MEMBER_COUNT)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.min_by("security_id", "place").alias("largest_id"),
            F.max(weight).alias("largest"),
            F.sum(weight).alias("ten_largest"),
        )
    )
    return totals.join(top_member_stats, SNAPSHOT_KEY).select(
        *SNAPSHOT_KEY,
        "member_count",
        "weight_total",
        "largest_id",
        (F.col("largest") / total).alias("largest_share"),
        F.least(F.col("ten_largest") / total, F.lit(1)).alias("ten_largest_share"),
        effective_count.otherwise(F.col("ordinary")).alias("effective_members"),
    )


def _apply_weight_cap(members: DataFrame) -> DataFrame:
    """Compute capped weights from the snapshot-level ``size``, ``total`` and ``scale`` columns."""
    weight, size = F.col("weight"), F.col("size")
    capped = F.least(weight * F.col("scale"), F.lit(CAP_PERCENT))
    return members.select(
        *SNAPSHOT_KEY,
        "security_id",
        (100 * weight / F.col("total")).alias("weight_pct"),
        F.when(size > MAX_CAPPED_MEMBERS, capped)
        .otherwise(100 / size)
        .alias("capped_pct"),
    )


def _with_scale(members: DataFrame, tail_weight: Column) -> DataFrame:
    """Add each snapshot's ``scale``, given its top members and the total weight of the rest.

    Each member yields a candidate scale that assumes all larger members are capped and allocates
    the remainder pro rata to itself and the smaller members. The scale is the maximum candidate.
    """
    by_snapshot = Window.partitionBy(*SNAPSHOT_KEY)
    running_window = by_snapshot.orderBy("weight").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    larger_count = F.count("*").over(by_snapshot) - F.count("*").over(running_window)
    candidate = (100 - larger_count * CAP_PERCENT) / (
        F.sum("weight").over(running_window) + tail_weight
    )
    return members.withColumn("trial", candidate).withColumn(
        "scale", F.max("trial").over(by_snapshot)
    )


def _cap_regular_snapshots(rows: DataFrame) -> DataFrame:
    by_snapshot = Window.partitionBy(*SNAPSHOT_KEY)
    totals = {
        "size": F.count("*").over(by_snapshot),
        "total": F.sum("weight").over(by_snapshot),
    }
    return _apply_weight_cap(
        _with_scale(_get_valid_weights(rows), F.lit(0)).withColumns(totals)
    )


def _cap_oversized_snapshots(rows: DataFrame) -> DataFrame:
    """Cap weights in large snapshots. Only top members can hit the cap, so the rest are summed."""
    weights = _get_valid_weights(rows)
    weight = F.col("weight")
    top_members = materialize(
        _get_top_members(weights, MAX_CAPPED_MEMBERS), "heaviest-members"
    )
    cutoffs = top_members.groupBy(*SNAPSHOT_KEY).agg(F.min(weight).alias("cutoff"))
    # Clip before summing so small weights are not lost to floating-point rounding by an outlier.
    clipped_top_weight = F.least(F.count("*"), F.lit(MAX_CAPPED_MEMBERS)) * F.min(
        "cutoff"
    )
    tail_weight = F.sum(F.least(weight, "cutoff")) - clipped_top_weight
    totals = (
        join_small_summary(weights, cutoffs, SNAPSHOT_KEY)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("size"),
            F.sum(weight).alias("total"),
            tail_weight.alias("light"),
        )
    )
    scales = _with_scale(top_members.join(totals, SNAPSHOT_KEY), F.col("light")).filter(
        "place = 1"
    )
    scales = scales.select(*SNAPSHOT_KEY, "size", "total", "scale")
    return _apply_weight_cap(join_small_summary(weights, scales, SNAPSHOT_KEY))


def capped_index_weights(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cap member weights at 10 percent. Snapshots with ten or fewer members are equally weighted.

    Iteratively redistributing excess weight until no member exceeds the cap is equivalent to
    applying one scale factor per snapshot, which is solved for directly.
    """
    rows = Feeds(spark, feed_dir).usable("index_weight")
    return transform_by_group_size(
        rows, SNAPSHOT_KEY, _cap_regular_snapshots, _cap_oversized_snapshots
    )
