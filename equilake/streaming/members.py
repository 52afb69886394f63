"""Streaming job for index weights."""

from pyspark.sql import DataFrame, SparkSession

from equilake.operators.revisions import deduplicate_by_arrival
from equilake.operators.skew import hash_bucket
from equilake.operators.snapshots import latest_snapshots
from equilake.sources.feeds import usable_rows
from equilake.sources.schemas import MEMBER_KEY
from equilake.sources.tables import Table
from equilake.streaming.job import BUCKETS, StreamJob


class IndexMembers(StreamJob):
    """Maintains the latest snapshot of each index, which may span several micro-batches.

    A newer snapshot fully replaces the previous one, removing former members. An index that stops
    publishing keeps its last snapshot. Each batch rewrites only the buckets containing its indices.
    """

    feeds = ("index_weight",)

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        super().__init__(spark, folder)
        self.buckets = buckets
        self.members = Table(
            spark,
            f"{folder}/members",
            "index_id string, security_id string, trade_date date, weight double, src_seq bigint, "
            "bucket int",
            partition_by="bucket",
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        weights = usable_rows(raw_df, "index_weight").drop("landed_on")
        return weights.withColumn("bucket", hash_bucket("index_id", self.buckets))

    def store(self, batch: DataFrame, label: str) -> None:
        def merge_snapshots(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return deduplicate_by_arrival(
                latest_snapshots(existing.unionByName(incoming)), MEMBER_KEY
            )

        self.members.merge(batch, merge_snapshots, label)

    def read(self) -> DataFrame:
        members = self.members.read().drop("src_seq", "bucket")
        return members.withColumnRenamed("trade_date", "snapshot_date")
