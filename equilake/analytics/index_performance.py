"""Member returns, valuations and money flow, aggregated to the index level."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.analytics.series import (
    get_latest_weights,
    daily_returns,
    daily_valuations,
    daily_values,
    snapshot_days,
)
from equilake.functions.numbers import (
    finite_or_null,
    is_positive,
    positive_or_null,
    ratio_to_median,
)
from equilake.functions.units import SHARES_PER_LOT
from equilake.operators.snapshots import join_members_as_of
from equilake.session import materialize, run_concurrently
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import METRICS, SECURITY_DAY, SNAPSHOT_KEY

BASE_LEVEL = 1000


def _join_index_weights(
    feeds: Feeds, daily: DataFrame, weight_filter: Column, delay_days: int = 0
) -> DataFrame:
    """As-of join ``daily`` rows to the index weights in effect that satisfy ``weight_filter``.

    Both inputs are used twice, so they are materialized after deduplication.
    """
    inputs = daily, get_latest_weights(feeds.usable("index_weight"))
    daily, weights = run_concurrently(
        feeds.spark, [partial(materialize, df, "series") for df in inputs]
    )
    snapshots = snapshot_days(weights)
    return join_members_as_of(
        daily, weights.filter(weight_filter), snapshots, daily, delay_days
    )


def index_returns(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute daily index returns and levels using the latest weights published before each day."""
    feeds = Feeds(spark, feed_dir)
    contributions = _join_index_weights(
        feeds, daily_returns(feeds), is_positive("weight"), delay_days=1
    )
    weighted_mean = F.sum(F.col("weight") * F.col("daily_return")) / F.sum("weight")
    running_window = Window.partitionBy("index_id").orderBy("trade_date")
    return (
        contributions.groupBy("index_id", "trade_date")
        .agg(F.count("*").alias("member_count"), weighted_mean.alias("index_return"))
        .withColumn(
            "index_level",
            BASE_LEVEL * F.product(1 + F.col("index_return")).over(running_window),
        )
    )


def index_money_flow(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sum daily net inflow from large and extra-large orders over each index's members, in yuan."""
    feeds = Feeds(spark, feed_dir)
    buy_lots = finite_or_null("buy_lg_vol") + finite_or_null("buy_elg_vol")
    net_lots = buy_lots - finite_or_null("sell_lg_vol") - finite_or_null("sell_elg_vol")
    flows = daily_values(feeds, "moneyflow", "daily").select(
        *SECURITY_DAY,
        (net_lots * SHARES_PER_LOT * positive_or_null("close")).alias("net_amount")
    )
    contributions = _join_index_weights(
        feeds, flows.filter(F.col("net_amount").isNotNull()), F.lit(True)
    )
    return contributions.groupBy("index_id", "trade_date").agg(
        F.count("*").alias("member_count"),
        F.count_if(F.col("net_amount") > 0).alias("inflow_count"),
        F.sum("net_amount").alias("net_amount"),
    )


def index_valuation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the weighted harmonic mean of each valuation ratio per snapshot.

    ``rate`` compares that mean with the index's own median across all snapshots.
    """
    feeds = Feeds(spark, feed_dir)
    weight = F.col("weight")
    metric_structs = []
    for metric in METRICS:
        covered_weight = F.sum(F.when(is_positive(metric), weight))
        metric_structs.append(
            F.struct(
                F.lit(metric).alias("metric"),
                F.count(positive_or_null(metric)).alias("member_count"),
                F.try_divide(
                    covered_weight, F.sum(weight / positive_or_null(metric))
                ).alias("index_ratio"),
                (covered_weight / F.sum(weight)).alias("weight_covered"),
            )
        )
    history_window = Window.partitionBy("index_id", "metric")
    rank_window = history_window.orderBy("index_ratio")
    is_median = F.row_number().over(rank_window) == F.ceil(
        F.count("*").over(history_window) / 2
    )
    return (
        get_latest_weights(feeds.usable("index_weight"))
        .filter(is_positive(weight))
        .join(daily_valuations(feeds), SECURITY_DAY, "left")
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.array(*metric_structs).alias("figures"))
        .select(*SNAPSHOT_KEY, F.inline("figures"))
        .filter(F.col("member_count") > 0)
        .withColumn("middle", F.when(is_median, F.col("index_ratio")))
        .withColumn(
            "rate", ratio_to_median("index_ratio", F.max("middle").over(history_window))
        )
        .drop("middle")
    )
