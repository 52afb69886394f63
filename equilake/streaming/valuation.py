"""Streaming job for valuation ratios."""

from pyspark.sql import DataFrame, SparkSession

from equilake.operators.scoring import add_to_histograms, score_histograms
from equilake.operators.skew import hash_bucket
from equilake.sources.feeds import usable_history
from equilake.sources.schemas import SCORES, VALUATION_HISTORY, double_columns_ddl
from equilake.sources.tables import REPLACE_PARTITIONS, Table
from equilake.streaming.job import BUCKETS, StreamJob


class ValuationScores(StreamJob):
    """Maintains the eight valuation scores for each security with valuation history.

    An exact median requires only the frequency of each value. These histograms are hash-bucketed
    by security, and each batch reads, rewrites and rescores only the affected buckets.
    """

    feeds = (VALUATION_HISTORY,)

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        super().__init__(spark, folder)
        self.buckets = buckets
        self.histograms = Table(
            spark,
            f"{folder}/histograms",
            "security_id string, metric string, value double, ties bigint, trade_date date, "
            "bar_id bigint, bucket int",
            partition_by="bucket",
        )
        self.scores = Table(
            spark,
            f"{folder}/scores",
            f"security_id string, row_count bigint, {double_columns_ddl(SCORES)}, bucket int",
            partition_by="bucket",
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return self._with_bucket(usable_history(raw_df))

    def store(self, batch: DataFrame, label: str) -> None:
        last_write = self.histograms.last_write()
        if not last_write or last_write.label != label:
            self.histograms.merge(
                batch,
                lambda old, new: self._with_bucket(add_to_histograms(old, new)),
                label,
            )
        scores = self._with_bucket(
            score_histograms(self.histograms.read_partitions_of(batch))
        )
        rebalanced_scores = scores.hint("rebalance", "bucket")
        self.scores.commit(
            self.scores.stage(rebalanced_scores, REPLACE_PARTITIONS, label)
        )

    def read(self) -> DataFrame:
        return self.scores.read().drop("bucket")

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", hash_bucket("security_id", self.buckets))
