"""Base class and shared settings for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from equilake.session import default_settings, scratch_scope
from equilake.sources.schemas import INPUT_SCHEMAS
from equilake.sources.tables import Table

# Keep aggregation state on executor disks instead of on the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Default number of hash buckets for tables keyed by index or security. The bucket count must not
# change for as long as a job's folder is in use.
BUCKETS = 32


class StreamJob(ABC):
    """Base class that streams Parquet files from ``<landing_dir>/<feed>.parquet/`` into a table.

    Tables and the checkpoint are both stored in ``folder``; a new job on the same folder resumes
    from that checkpoint. No job sets a watermark, because corrections must be applied however
    late they arrive. Results are independent of batch boundaries and arrival order, and
    replaying a batch after a failure is idempotent.
    """

    feeds: tuple[str, ...]

    # Whether ``transform`` aggregates, in which case each micro-batch contains the updated groups.
    stateful = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *raw_dfs: DataFrame) -> DataFrame:
        """Build the output stream from one raw input stream per feed."""

    @abstractmethod
    def store(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self,
        landing_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or run it once."""
        streams = [
            self.spark.readStream.schema(INPUT_SCHEMAS[feed])
            .options(
                **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {})
            )
            .parquet(f"{landing_dir}/{feed}.parquet")
            for feed in self.feeds
        ]
        writer = (
            self.transform(*streams)
            .writeStream.foreachBatch(self._store_batch)
            .outputMode("update" if self.stateful else "append")
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        with default_settings(self.spark, ROCKSDB_STATE_SETTINGS):
            return writer.start()

    def catch_up(self, landing_dir: str, files_per_batch: int | None = None) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(landing_dir, files_per_batch=files_per_batch).awaitTermination()

    def compact(self) -> None:
        """Compact each table to keep reads fast. The job must be stopped first."""
        for table in self._tables():
            table.compact()

    def _tables(self) -> list[Table]:
        return [attr for attr in vars(self).values() if isinstance(attr, Table)]

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Persist stateful batches, or every further action would reload and recommit the state.
        if self.stateful:
            batch.persist()
        try:
            with scratch_scope():
                self.store(batch, f"batch-{batch_id}")
        finally:
            batch.unpersist()
