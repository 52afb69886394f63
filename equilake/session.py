"""Spark session settings and shared scratch storage for multi-pass jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from equilake.sources.folders import Folder

Result = TypeVar("Result")

CHECKPOINT_DIR = "spark.checkpoint.dir"
SPLIT_SKEWED_JOINS = "spark.sql.adaptive.forceOptimizeSkewedJoin"

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    SPLIT_SKEWED_JOINS: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` override them."""
    builder = SparkSession.builder.appName("equilake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="equilake-", ignore_cleanup_errors=True)


def scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory in local mode only."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    return _local_scratch().name


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory accessible to all executors.

    It is deleted when the enclosing ``scratch_scope`` exits, or at shutdown if there is none.
    """
    name = f"equilake-{purpose}-{uuid.uuid4().hex}"
    return Folder(spark, scratch_root(spark)).make_temporary(name, _scope.get()).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in the block on exit.

    DataFrames backed by those directories must not be used afterwards.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    The result is computed once, survives executor loss, and has size statistics that Spark can
    use to decide whether to broadcast it.
    """
    spark = rows.sparkSession
    path = f"{scratch_dir(spark, purpose)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete its intermediate scratch data."""
    path = f"{scratch_dir(spark, purpose)}/rows"
    with scratch_scope():
        df = build_fn()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def submit(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable, *args
) -> Future:
    """Submit a Spark action to ``pool``, inheriting the caller's job group and scheduler pool."""
    return pool.submit(
        copy_context().run, inheritable_thread_target(spark)(action), *args
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently. If one fails, the others still finish."""
    with ThreadPoolExecutor() as pool:
        futures = [submit(pool, spark, action) for action in actions]
    return [future.result() for future in futures]
