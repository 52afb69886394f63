"""Entry point for the nightly pipeline."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.jobs import (
    daily_bars,
    exchanges,
    financials,
    forecasts,
    index_members,
    indices,
    securities,
    trading_days,
    valuation_scores,
)
from equilake.operators.revisions import union_feeds
from equilake.session import submit
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import TABLES
from equilake.sources.warehouse import Warehouse, run_label

log = logging.getLogger(__name__)


class Job(NamedTuple):
    """A load function, its target table and its upstream job dependencies."""

    run: Callable[[Feeds, Warehouse, date], None]
    table: str
    needs: tuple[str, ...] = ()


JOBS = {
    "exchanges": Job(exchanges.run, "exchanges"),
    "indices": Job(indices.run, "indices"),
    "trading_days": Job(trading_days.run, "trading_days", ("exchanges",)),
    "securities": Job(securities.run, "securities", ("exchanges",)),
    "index_members": Job(
        index_members.run, "index_members", ("trading_days", "securities", "indices")
    ),
    "daily_bars": Job(daily_bars.run, "daily_bars", ("securities",)),
    "financials": Job(financials.run, "financials", ("securities",)),
    "forecasts": Job(forecasts.run, "forecasts", ("securities",)),
    "valuation_scores": Job(valuation_scores.run, "securities", ("securities",)),
}


class RefreshError(RuntimeError):
    """Raised when some jobs failed or could not start. All other jobs have committed."""

    def __init__(self, unfinished: list[str]):
        super().__init__(f"Jobs that did not finish: {', '.join(unfinished)}")
        self.unfinished = unfinished


def run_jobs(
    job_names: Collection[str],
    feeds: Feeds,
    warehouse: Warehouse,
    as_of: date,
    rerun: bool = False,
) -> None:
    """Run the jobs concurrently, starting each once its dependencies in ``job_names`` finish.

    A failed job blocks only its downstream jobs. Jobs that have already committed for ``as_of``
    are skipped, unless ``rerun`` is set.
    """
    futures: dict[str, Future] = {}

    def run_job(name: str, upstream_futures: list[Future]) -> None:
        for future in upstream_futures:
            future.result()
        if not rerun and warehouse.table(JOBS[name].table).has(run_label(name, as_of)):
            log.info("%s has already run for %s", name, as_of)
            return
        try:
            JOBS[name].run(feeds, warehouse, as_of)
        except Exception:
            log.exception("%s failed for %s", name, as_of)
            raise
        log.info("%s committed for %s", name, as_of)

    with ThreadPoolExecutor(len(JOBS)) as pool:
        for name in sorted(job_names, key=list(JOBS).index):
            upstream_futures = [
                futures[dep] for dep in JOBS[name].needs if dep in futures
            ]
            futures[name] = submit(pool, feeds.spark, run_job, name, upstream_futures)

    unfinished = [name for name, future in futures.items() if future.exception()]
    if unfinished:
        raise RefreshError(unfinished) from futures[unfinished[0]].exception()


def refresh(
    spark: SparkSession,
    feed_dir: str,
    table_dir: str,
    as_of: date,
    landed_by: date | None = None,
    rerun: bool = False,
) -> None:
    """Refresh all eight tables up to ``as_of``. Repeat the same call to resume an interrupted run.

    ``landed_by`` excludes rows that arrived after that date, for catch-up runs. ``rerun`` repeats
    jobs that have already run for ``as_of``, to ingest rows that have landed since.
    """
    run_jobs(
        JOBS,
        Feeds(spark, feed_dir, landed_by),
        Warehouse(spark, table_dir),
        as_of,
        rerun,
    )


def collect_table_stats(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, security count, latest date and scored security count.

    A metric is null if the table lacks its source column.
    """

    def compute_stats(table_name: str) -> DataFrame:
        df = warehouse.read(table_name)
        metrics_by_column = {
            "security_id": F.count_distinct("security_id").alias("security_count"),
            "trade_date": F.max("trade_date").alias("last_date"),
            "published_on": F.max("published_on").alias("last_date"),
            "pb_rate": F.count("pb_rate").alias("scored"),
        }
        agg_exprs = [
            metric
            for column, metric in metrics_by_column.items()
            if column in df.columns
        ]
        return df.agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            *agg_exprs,
        )

    return union_feeds(compute_stats(table_name) for table_name in TABLES).select(
        "table_name", "row_count", "security_count", "last_date", "scored"
    )
