"""Access to the eight warehouse tables, quarantined rows and data quality reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.functions.dates import to_feed_date_string
from equilake.operators.upsert import assign_ids
from equilake.sources.schemas import TABLES
from equilake.sources.tables import APPEND, REPLACE, PendingWrite, Table, write_tables


def run_label(job: str, as_of: date) -> str:
    """Return the commit label for a job and run date."""
    return f"{job}-{to_feed_date_string(as_of)}"


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under ``folder``. A table that was never written reads as empty."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> Table:
        spec = TABLES[name]
        return Table(
            self.spark, f"{self.folder}/{name}", spec.schema, spec.partition_by
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def quarantine(self, feed: str) -> Table:
        """Return the table of a feed's rejected rows. Read it by ``run_label`` for a past run."""
        return Table(self.spark, f"{self.folder}/quarantine/{feed}")

    def report(self, name: str) -> Table:
        """Return a table of data quality warnings for loaded rows, retained for every run."""
        return Table(self.spark, f"{self.folder}/reports/{name}")

    def change(self, name: str, df: DataFrame) -> PendingWrite:
        """Prepare an append for an append-only table, or a full replacement for any other.

        Missing surrogate ids are assigned, and appended rows get the write number as ``run_no``.
        """
        table, spec = self.table(name), TABLES[name]
        write_number = table.next_number()
        if spec.has_ids:
            df = assign_ids(df, after=table.highest("id") or 0)
        if spec.append_only:
            return PendingWrite(
                table, df.withColumn("run_no", F.lit(write_number)), APPEND
            )
        return PendingWrite(table, df, REPLACE)

    def store(
        self,
        name: str,
        df: DataFrame,
        label: str,
        quarantine: Mapping[str, DataFrame] | None = None,
        reports: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Write all job outputs. The target table commits last, marking the job as complete."""
        side_outputs = [
            (self.quarantine(feed), rejected_df)
            for feed, rejected_df in (quarantine or {}).items()
        ]
        side_outputs += [
            (self.report(report), report_df)
            for report, report_df in (reports or {}).items()
        ]
        pending_writes = [
            PendingWrite(table, output_df, REPLACE) for table, output_df in side_outputs
        ]
        write_tables([*pending_writes, self.change(name, df)], label)
