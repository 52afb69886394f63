"""Cluster securities by investment style."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.analytics.comovement import MIN_RETURNS
from equilake.analytics.series import priced_days, with_returns
from equilake.functions.numbers import finite_or_null, positive_or_null
from equilake.models.training import feature_vector
from equilake.session import materialize
from equilake.sources.feeds import Feeds

STYLE_FEATURES = ("mean_return", "volatility", "liquidity")


def compute_style_features(prices: DataFrame) -> DataFrame:
    """Compute each security's mean return, volatility and liquidity (mean log traded amount)."""
    return (
        with_returns(prices)
        .groupBy("security_id")
        .agg(
            F.count("daily_return").alias("return_count"),
            finite_or_null(F.avg("daily_return")).alias("mean_return"),
            finite_or_null(F.stddev_samp("daily_return")).alias("volatility"),
            F.avg(F.ln(positive_or_null("amount"))).alias("liquidity"),
        )
        .filter(F.col("return_count") >= MIN_RETURNS)
        .select("security_id", *STYLE_FEATURES)
        .dropna()
    )


def assign_styles(features: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_no`` by running k-means on the standardised features."""
    stats = features.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in STYLE_FEATURES]
    ).first()
    z_scores = [
        (F.col(name) - mean) / std
        for name, (mean, std) in zip(STYLE_FEATURES, stats)
        if std
    ]
    if not z_scores:
        return features.withColumn("cluster_no", F.lit(0))
    vectors = features.select("*", feature_vector(z_scores))
    model = KMeans(
        k=num_clusters, seed=1, maxIter=50, tol=0.01, predictionCol="cluster_no"
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def cluster_securities(
    spark: SparkSession, feed_dir: str, num_clusters: int = 8
) -> DataFrame:
    """Cluster securities by return, volatility and liquidity."""
    features = compute_style_features(priced_days(Feeds(spark, feed_dir)))
    return assign_styles(materialize(features, "traits"), num_clusters)
