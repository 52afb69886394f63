"""Valuation ratios relative to a security's own history, financials and industry peers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.analytics.fundamentals import with_trailing_figures
from equilake.analytics.series import (
    daily_valuations,
    daily_values,
    industry_weights,
    snapshot_days,
)
from equilake.functions.numbers import is_positive, percent_rank, ratio_to_median
from equilake.functions.units import market_value
from equilake.jobs.financials import (
    current_financials,
    is_actual,
    get_latest_actual_period,
)
from equilake.jobs.securities import current_listings
from equilake.operators.ranking import rank_within
from equilake.operators.scoring import (
    median_position,
    metric_counts,
    score_history,
    summarise_counts,
    count_aggregates,
)
from equilake.operators.skew import (
    transform_by_group_size,
    join_small_summary,
    join_summary,
)
from equilake.operators.snapshots import join_versions_as_of, join_members_as_of
from equilake.session import materialize
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import METRICS, SECURITY_DAY, SNAPSHOT_KEY

# Denominator column for each ratio; the numerator is always market value.
RATIO_DENOMINATORS = {
    "pb": "net_assets",
    "ps": "ttm_revenue",
    "pe": "ttm_profit",
    "pcf": "ttm_cash_flow",
}

SCREEN_LIMIT = 100


def _select_scores(history: DataFrame) -> DataFrame:
    scores = []
    for metric in METRICS:
        scores.append(
            ratio_to_median(metric, f"{metric}_median").alias(f"{metric}_rate")
        )
        scores.append(
            percent_rank(f"{metric}_below", "row_count").alias(f"{metric}_rank")
        )
    return history.select("bar_id", *SECURITY_DAY, *scores)


def _rank_by_windows(history: DataFrame) -> DataFrame:
    security_window = Window.partitionBy("security_id")
    counts = {
        name: count.over(security_window) for name, count in count_aggregates().items()
    }
    positions, medians = {}, {}
    for metric in METRICS:
        metric_window = security_window.orderBy(F.asc_nulls_last(metric))
        positions[f"{metric}_below"] = F.rank().over(metric_window) - 1
        positions[f"{metric}_position"] = F.row_number().over(metric_window) - 1
        is_median = F.col(f"{metric}_position") == median_position(metric)
        medians[f"{metric}_median"] = F.max(F.when(is_median, F.col(metric))).over(
            security_window
        )
    # Add the counts after the four sorts, so the sorts don't carry those columns on every row.
    return _select_scores(
        history.withColumns(positions).withColumns(counts).withColumns(medians)
    )


def _rank_by_slices(history: DataFrame) -> DataFrame:
    counts = materialize(metric_counts(history), "metric-counts")
    median_cols = [f"{metric}_median" for metric in METRICS]
    summary = summarise_counts(history, counts).select(
        "security_id", "row_count", *median_cols
    )
    df = join_small_summary(history, summary, ["security_id"])
    for metric in METRICS:
        # Wrap the join key in an array to make the join null-safe.
        ranks = counts.filter(F.col("metric") == metric).select(
            "security_id",
            F.array("value").alias("value"),
            F.col("rows_below").alias(f"{metric}_below"),
        )
        keyed = df.withColumn("value", F.array(metric))
        df = join_small_summary(keyed, ranks, ["security_id", "value"])
    return _select_scores(df)


def history_percent_rank(history: DataFrame) -> DataFrame:
    """Compute each row's percent rank (nulls last) and ratio to the median of positive values."""
    return transform_by_group_size(
        history, ["security_id"], _rank_by_windows, _rank_by_slices
    )


def valuation_rank_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rank daily PB, PS, PE and PCF within each security's full history, including later dates."""
    return history_percent_rank(Feeds(spark, feed_dir).valuation_history())


def derive_multiples(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute daily market value and multiples from the latest report published before each day.

    Sales, earnings and cash flow are trailing twelve month (TTM) figures.
    """
    feeds = Feeds(spark, feed_dir)
    market_cap = market_value(F.col("close"), F.col("total_share")).alias(
        "market_value"
    )
    daily = (
        daily_values(feeds, "daily", "daily_basic")
        .filter(is_positive("close") & is_positive("total_share"))
        .select(*SECURITY_DAY, market_cap)
    )
    reports = with_trailing_figures(
        current_financials(feeds).filter(is_actual())
    ).select(
        "security_id",
        F.col("published_on").alias("announced_on"),
        F.struct("fiscal_year", "fiscal_period", *RATIO_DENOMINATORS.values()).alias(
            "report"
        ),
    )
    return join_versions_as_of(daily, reports).select(
        *daily.columns,
        "report.fiscal_year",
        "report.fiscal_period",
        *[
            F.try_divide("market_value", f"report.{denominator}").alias(metric)
            for metric, denominator in RATIO_DENOMINATORS.items()
        ],
    )


def cheapest_profitable(
    securities: DataFrame, financials: DataFrame, as_of: date, limit: int
) -> DataFrame:
    """Return up to ``limit`` listed, profitable ``securities`` with the lowest PB rank."""
    is_listed = F.col("delisted_on").isNull() | (F.col("delisted_on") > F.lit(as_of))
    profitable = get_latest_actual_period(financials).filter(F.col("net_profit") > 0)
    candidates = securities.filter(is_listed & (F.col("pb_rate") > 0))

    sort_cols = ["pb_rank", "pb_rate", "security_id"]
    eligible = candidates.join(profitable, "security_id")
    return (
        eligible.orderBy(*sort_cols)
        .limit(limit)
        .select(
            F.row_number().over(Window.orderBy(*sort_cols)).alias("place"),
            *("security_id", "name", "pb_rank", "pb_rate"),
            *("fiscal_year", "fiscal_period", "net_profit"),
        )
    )


def value_screen(
    spark: SparkSession, feed_dir: str, as_of: date, limit: int = SCREEN_LIMIT
) -> DataFrame:
    """Screen for listed, profitable securities with the lowest PB relative to their own history."""
    feeds = Feeds(spark, feed_dir)
    scored = current_listings(feeds).join(
        score_history(feeds.valuation_history()), "security_id"
    )
    return cheapest_profitable(scored, current_financials(feeds), as_of, limit)


def _in_lower_half() -> Column:
    """Return true for rows ranked at or below the lower median, so their max is that median."""
    return F.col("rows_below") * 2 < F.col("group_size")


def industry_relative_valuation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare each security's daily PB with its point-in-time industry peers."""
    feeds = Feeds(spark, feed_dir)
    members = industry_weights(feeds).select(*SNAPSHOT_KEY, "security_id")
    peers = join_members_as_of(
        daily=daily_valuations(feeds)
        .filter(is_positive("pb"))
        .select(*SECURITY_DAY, "pb"),
        members=members.distinct(),
        snapshots=snapshot_days(members),
        calendar=feeds.valuation_history(),
    )
    ranked = rank_within(materialize(peers, "industry-peers"), SNAPSHOT_KEY, ["pb"])
    medians = ranked.groupBy(*SNAPSHOT_KEY).agg(
        F.max(F.when(_in_lower_half(), F.col("pb"))).alias("industry_pb")
    )
    return join_summary(ranked, medians, SNAPSHOT_KEY).select(
        *SNAPSHOT_KEY,
        "security_id",
        "pb",
        "industry_pb",
        ratio_to_median("pb", "industry_pb").alias("relative_pb"),
        percent_rank("rows_below", "group_size").alias("peer_rank"),
        F.col("group_size").cast("int").alias("peer_count"),
    )
