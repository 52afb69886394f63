"""Parquet tables with atomic commits.

Each write goes to its own directory and becomes visible once its empty commit marker exists::

    securities/write=000001.replace.securities-20240318.3f2a9c1e/part-....parquet
    securities/_committed/000001.replace.securities-20240318.3f2a9c1e

Nothing is overwritten, renamed or deleted, so a job may read the table it is writing, a failed
job leaves the previous snapshot readable, and object stores work as well as HDFS. Concurrent
writers are not supported. Markers are paged into numbered subdirectories after the first thousand,
which bounds the size of a writer's directory listings.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from equilake.operators.upsert import upsert_by_key
from equilake.session import run_concurrently
from equilake.sources.folders import Folder

APPEND = "append"
REPLACE = "replace"
REPLACE_PARTITIONS = "partitions"

MARKERS_PER_PAGE = 1000


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


class Write(NamedTuple):
    """Metadata for one table write. The ``label`` lets a restarted job detect completed work."""

    number: int
    mode: str
    label: str
    token: str

    @classmethod
    def parse(cls, name: str) -> Write:
        number, mode, label, token = name.split(".")
        return cls(int(number), mode, label, token)

    @property
    def name(self) -> str:
        return f"{self.number:06d}.{self.mode}.{self.label}.{self.token}"


class Table:
    """A Parquet table stored under ``path``. If ``schema`` is omitted, any columns are accepted."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self._root = Folder(spark, path)
        self._markers = self._root / "_committed"
        self._partitions_written: dict[Write, set[str]] = {}

    def writes(self) -> list[Write]:
        """Return the committed writes, oldest first."""
        return sorted(self._newest_first())

    def last_write(self) -> Write | None:
        """Return the latest committed write, if any."""
        return next(self._newest_first(), None)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(write.label == label for write in self._newest_first())

    def next_number(self) -> int:
        """Return the sequence number of the next write, starting at 1."""
        last_write = self.last_write()
        return last_write.number + 1 if last_write else 1

    def read(self, label: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of the latest write with ``label``.

        Later writes do not affect the returned DataFrame.
        """
        return self._read(self.live_folders(label))

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read committed rows from the partitions present in ``df``, pruning all others.

        Partitions are calendar periods, hash buckets or wide ranges, so there are few enough
        values to collect to the driver.
        """
        live_paths = self.live_folders()
        if not live_paths:
            return self._read([])
        partition_values = (
            df.select(F.col(self.partition_by).cast("string")).distinct().collect()
        )
        partitions = {f"{self.partition_by}={value}" for (value,) in partition_values}
        return self._read(
            [path for path in live_paths if path.rpartition("/")[2] in partitions]
        )

    def highest(self, column: str) -> int | None:
        """Return the maximum of a column that is non-decreasing across writes, such as an id.

        For a partitioned table, only the latest non-empty write is read.
        """
        live_paths = self.live_folders()
        if live_paths and self.partition_by:
            live_paths = [live_paths[0].rpartition("/")[0]]
        return (
            self._read(live_paths).agg(F.max(column)).first()[0] if live_paths else None
        )

    def live_folders(self, label: str | None = None) -> list[str]:
        """Return the data directories that ``read`` scans. All others may be archived."""
        if label and not self.has(label):
            raise LookupError(f"{self._root.path} has no write labelled {label}")
        live_paths, replaced_partitions = [], set()
        for write in dropwhile(
            lambda w: label not in (None, w.label), self._newest_first()
        ):
            folder = self._folder(write)
            if self.partition_by:
                partitions = self._partitions(write)
                live_paths += [
                    (folder / name).path
                    for name in sorted(partitions - replaced_partitions)
                ]
                if write.mode == REPLACE_PARTITIONS:
                    replaced_partitions |= partitions
            else:
                live_paths.append(folder.path)
            if write.mode == REPLACE:
                break
        return live_paths

    def stage(self, df: DataFrame, mode: str, label: str) -> Write:
        """Write ``df`` to a new directory that is not visible to readers until ``commit``."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"A label holds only letters, digits, '_' and '-': {label!r}"
            )
        write = Write(self.next_number(), mode, label, uuid.uuid4().hex[:8])
        writer = df.selectExpr(*self._columns).write
        writer.parquet(self._folder(write).path, partitionBy=self.partition_by)
        return write

    def commit(self, write: Write) -> None:
        """Atomically make a staged write visible."""
        if write.number != self.next_number():
            raise RuntimeError(
                f"{self._root.path} has changed since {write.name} was staged"
            )
        self._page(write.number // MARKERS_PER_PAGE).touch(write.name)

    def append(self, df: DataFrame, label: str = APPEND) -> None:
        """Append ``df`` without checking for duplicates."""
        self.commit(self.stage(df, APPEND, label))

    def replace(self, df: DataFrame, label: str = REPLACE) -> None:
        """Replace the table's contents with ``df``."""
        self.commit(self.stage(df, REPLACE, label))

    def compact(self) -> None:
        """Compact the table into one write under its latest label, so reads skip older writes."""
        if last_write := self.last_write():
            self.replace(self._in_large_files(self.read()), last_write.label)

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str = "merge",
        rebalance: bool = True,
    ) -> DataFrame:
        """Commit ``merge_fn(existing_df, incoming_df)`` and return the rows that were written.

        For a partitioned table, only the partitions in ``incoming_df`` are read and rewritten.
        If ``merge_fn`` already clusters each into a few tasks, ``rebalance=False`` saves a shuffle.
        """
        if self.partition_by:
            merged_df = merge_fn(self.read_partitions_of(incoming_df), incoming_df)
            merged_df = self._in_large_files(merged_df) if rebalance else merged_df
            write = self.stage(merged_df, REPLACE_PARTITIONS, label)
        else:
            write = self.stage(merge_fn(self.read(), incoming_df), REPLACE, label)
        self.commit(write)
        return self._read([self._folder(write).path])

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        label: str = "upsert",
        version: str | None = None,
    ) -> None:
        """Merge ``df`` using ``upsert_by_key``. A key must always map to the same partition."""
        self.merge(df, partial(upsert_by_key, key=key, version=version), label)

    def _in_large_files(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *filter(None, [self.partition_by]))

    def _page(self, page_number: int) -> Folder:
        return self._markers / str(page_number) if page_number else self._markers

    def _newest_first(self) -> Iterator[Write]:
        root_names = self._markers.names()
        for page in sorted(
            [0, *(int(name) for name in root_names if name.isdigit())], reverse=True
        ):
            names = self._page(page).names() if page else root_names
            yield from sorted(
                (Write.parse(name) for name in names if "." in name), reverse=True
            )

    def _partitions(self, write: Write) -> set[str]:
        """Return a write's partition names, cached because committed writes are immutable."""
        if write not in self._partitions_written:
            names = self._folder(write).names()
            self._partitions_written[write] = {
                n for n in names if n.startswith(self.partition_by)
            }
        return self._partitions_written[write]

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths and not self.schema:
            raise FileNotFoundError(f"Nothing has been written to {self._root.path}")
        if not paths:
            return empty_frame(self.spark, self.schema)
        df = self.spark.read.load(
            paths, "parquet", self.schema, basePath=self._root.path
        )
        return df.drop("write").selectExpr(*self._columns)

    def _folder(self, write: Write) -> Folder:
        return self._root / f"write={write.name}"

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names if self.schema else ["*"]


class PendingWrite(NamedTuple):
    """The target table, rows and mode of a write that has not been staged yet."""

    table: Table
    rows: DataFrame
    mode: str


def write_tables(pending_writes: Sequence[PendingWrite], label: str) -> None:
    """Stage writes to several tables concurrently, then commit them in the given order.

    If any staging fails, nothing is committed. Once the last table has the label, all tables do.
    """
    if not pending_writes:
        return
    stage_actions = [
        partial(table.stage, df, mode, label) for table, df, mode in pending_writes
    ]
    for pending, write in zip(
        pending_writes, run_concurrently(pending_writes[0].table.spark, stage_actions)
    ):
        pending.table.commit(write)
