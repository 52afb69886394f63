"""Intermediate steps of the valuation score calculation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.analytics import valuation
from equilake.functions.numbers import percent_rank
from equilake.operators import scoring
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import METRICS, SECURITY_DAY


def _per_metric(build_expr: Callable[[str], Column]) -> list[Column]:
    return [build_expr(metric).alias(metric) for metric in METRICS]


def _metric_columns(suffix: str) -> list[Column]:
    return _per_metric(lambda metric: F.col(f"{metric}_{suffix}"))


def filter_positive(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Unpivot the ratios and keep the positive values used to compute medians."""
    history = Feeds(spark, feed_dir).valuation_history()
    ratios = history.unpivot(
        ["bar_id", *SECURITY_DAY], list(METRICS), "metric", "value"
    )
    return ratios.filter(F.col("value") > 0)


def positive_median(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the exact lower median of each ratio's positive values per security."""
    summary = scoring.summarise_history(Feeds(spark, feed_dir).valuation_history())
    return summary.select("security_id", *_metric_columns("median"))


def latest_row_value(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the ratios from each security's latest row."""
    history = Feeds(spark, feed_dir).valuation_history()
    return history.groupBy("security_id").agg(*_per_metric(scoring.latest_row_value))


def latest_non_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the latest non-null value of each ratio per security."""
    history = Feeds(spark, feed_dir).valuation_history()
    return history.groupBy("security_id").agg(*_per_metric(scoring.latest_non_null))


def history_percent_rank(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the percent rank of each ratio within its security's full history."""
    ranked = valuation.history_percent_rank(Feeds(spark, feed_dir).valuation_history())
    return ranked.select("bar_id", *_metric_columns("rank"))


def latest_row_rank(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the percent ranks of each security's latest row, even where its rates are null."""
    summary = scoring.summarise_history(Feeds(spark, feed_dir).valuation_history())
    ranks = _per_metric(lambda metric: percent_rank(f"{metric}_below", "row_count"))
    return summary.select("security_id", *ranks)


def ratio_to_median(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the four rates for each security with history, even if not in the security master."""
    scores = scoring.score_history(Feeds(spark, feed_dir).valuation_history())
    return scores.select("security_id", *_metric_columns("rate"))


def gate_rank(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the four ranks for each security with history, null where the rate is null."""
    scores = scoring.score_history(Feeds(spark, feed_dir).valuation_history())
    return scores.select("security_id", *_metric_columns("rank"))
