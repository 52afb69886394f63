"""Approximate aggregations using fixed-size, mergeable sketches built in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions.numbers import positive_or_null
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import METRICS

BANDS = (10, 30, 50, 70, 90)
QUARTILES = (25, 50, 75)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500

# KLL sketch size, giving a rank error of at most about 0.25%.
KLL_SIZE = 1024

# A theta sketch is exact up to 2**THETA_BITS distinct values, and within about 1% beyond that.
THETA_BITS = 13

ALL_TIME = "all"


def approx_valuation_bands(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate percentile bands of each security's positive valuation ratios."""
    probs = [percent / 100 for percent in BANDS]
    summaries = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(positive_or_null(metric)).alias("value_count"),
            F.percentile_approx(
                positive_or_null(metric), probs, QUANTILE_ACCURACY
            ).alias("bands"),
        )
        for metric in METRICS
    ]
    return (
        Feeds(spark, feed_dir)
        .valuation_history()
        .groupBy("security_id")
        .agg(F.array(*summaries).alias("summaries"))
        .select("security_id", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .select("*", *_quantile_columns(F.col("bands"), BANDS))
        .drop("bands")
    )


def approx_market_valuation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate market-wide quartiles of positive ratios by day, by month and over all time.

    Only daily sketches are built from rows. Monthly and all-time results merge the daily sketches.
    """
    sketches = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(positive_or_null(metric)).alias("value_count"),
            F.kll_sketch_agg_double(positive_or_null(metric), KLL_SIZE).alias("sketch"),
        )
        for metric in METRICS
    ]
    day = F.col("trade_date").cast("string")
    periods = F.array(day, F.substring_index(day, "-", 2), F.lit(ALL_TIME))
    quartiles = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch", KLL_SIZE),
        F.lit([percent / 100 for percent in QUARTILES]),
    )
    return (
        Feeds(spark, feed_dir)
        .valuation_history()
        .groupBy("trade_date")
        .agg(F.array(*sketches).alias("sketches"))
        .select("trade_date", F.inline("sketches"))
        .filter(F.col("value_count") > 0)
        .withColumn("period_label", F.explode(periods))
        .groupBy("period_label", "metric")
        .agg(F.sum("value_count").alias("value_count"), quartiles.alias("quartiles"))
        .select("*", *_quantile_columns(F.col("quartiles"), QUARTILES))
        .drop("quartiles")
    )


def approx_distinct_members(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate the distinct member count of each index, per year and over all time."""
    # Hash the ids first, because the sketch would skip an empty string.
    member_sketch = F.theta_sketch_agg(F.xxhash64("security_id"), THETA_BITS)
    periods = F.array(F.lpad(F.col("year").cast("string"), 4, "0"), F.lit(ALL_TIME))
    estimate = F.theta_sketch_estimate(F.theta_union_agg("members", THETA_BITS))
    return (
        Feeds(spark, feed_dir)
        .usable("index_weight")
        .groupBy("index_id", F.year("trade_date").alias("year"))
        .agg(F.count("*").alias("row_count"), member_sketch.alias("members"))
        .withColumn("period_label", F.explode(periods))
        .groupBy("index_id", "period_label")
        .agg(F.sum("row_count").alias("row_count"), estimate.alias("distinct_members"))
    )


def _quantile_columns(quantiles: Column, percents: Sequence[int]) -> list[Column]:
    return [quantiles[i].alias(f"q{percent}") for i, percent in enumerate(percents)]
