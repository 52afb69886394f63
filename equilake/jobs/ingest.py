"""Ingest raw text files into typed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.operators.revisions import union_feeds
from equilake.sources.feeds import BAD_NUMBER, OK, rejection_reason, typed_rows
from equilake.sources.files import (
    CSV_DIALECT,
    READERS,
    CORRUPT_RECORD_COLUMN,
    read_csv_feed,
)
from equilake.sources.schemas import FEEDS, TYPED_QUOTES
from equilake.sources.tables import APPEND, PendingWrite, Table, write_tables


class QuoteFiles:
    """A typed quotes table partitioned by year, plus a quarantine table for invalid records."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.quotes = Table(
            spark, f"{base_dir}/quotes", f"{TYPED_QUOTES}, year int", "year"
        )
        self.quarantine = Table(
            spark,
            f"{base_dir}/quarantine",
            "src_seq bigint, reason string, record_text string",
        )

    def ingest(
        self, csv_dir: str, label: str = "ingest", multiline: bool = False
    ) -> None:
        """Append valid records to the quotes table and quarantine the rest without failing.

        Ingestion is idempotent per ``label``, so an interrupted run is safe to retry. Set
        ``multiline`` only if quoted fields contain line breaks, as it makes files unsplittable.
        """
        records = read_csv_feed(
            self.spark, csv_dir, "daily", strict=False, multiline=multiline
        )
        fields = F.struct(*records.drop(CORRUPT_RECORD_COLUMN).columns)
        parse_error = F.when(F.col(CORRUPT_RECORD_COLUMN).isNotNull(), BAD_NUMBER)
        validated = records.withColumn(
            "reason", F.coalesce(parse_error, rejection_reason("daily"))
        )

        valid_df = typed_rows(validated.filter(F.col("reason").isNull()), "daily")
        invalid_df = validated.filter(F.col("reason").isNotNull())
        record_text = F.coalesce(CORRUPT_RECORD_COLUMN, F.to_csv(fields, CSV_DIALECT))
        writes = [
            PendingWrite(
                self.quarantine,
                invalid_df.withColumn("record_text", record_text),
                APPEND,
            ),
            PendingWrite(
                self.quotes, valid_df.withColumn("year", F.year("trade_date")), APPEND
            ),
        ]
        # Cache to parse each record once and in full; column pruning would skip unwritten fields.
        validated.persist()
        try:
            write_tables(
                [write for write in writes if not write.table.has(label)], label
            )
        finally:
            validated.unpersist()

    def read(self) -> DataFrame:
        """Return all ingested records with a ``verdict``. Quote columns are null if invalid."""
        valid_df = self.quotes.read().drop("landed_on", "year")
        invalid_df = self.quarantine.read().select(
            "src_seq", F.col("reason").alias("verdict")
        )
        return union_feeds([invalid_df, valid_df.withColumn("verdict", F.lit(OK))])


def ingest_text_files(
    spark: SparkSession,
    feed: str,
    dirs_by_format: Mapping[str, str],
    table_dir: str,
    label: str = "ingest",
) -> Table:
    """Append a feed's files to one table without changing values. Idempotent per ``label``.

    ``dirs_by_format`` maps ``"csv"`` or ``"json"`` to the input directory for that format.
    """
    table = Table(spark, table_dir, f"file_format string, {FEEDS[feed].schema}")
    if not table.has(label):
        df = union_feeds(
            READERS[file_format](spark, path, feed).withColumn(
                "file_format", F.lit(file_format)
            )
            for file_format, path in dirs_by_format.items()
        )
        table.append(df, label)
    return table
