"""Replay loads against an empty scratch warehouse.

A replay runs the production jobs, including quarantines and reports, and returns the stored data.
It previews the effect of a feed directory without modifying the live tables. In a two-run replay,
the first run reads only the rows that had landed by ``first_as_of``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equilake.analytics.stored import overview
from equilake.functions.numbers import finite_or_null
from equilake.jobs import daily_bars
from equilake.jobs.corrected_bars import REQUIRED_FEEDS, CorrectedBars, to_bar_parts
from equilake.operators.revisions import union_feeds
from equilake.operators.upsert import label_changes
from equilake.plans import watchlist
from equilake.plans.nightly import refresh, run_jobs, collect_table_stats
from equilake.plans.replay_days import AS_OF, EARLIER_RUN
from equilake.session import scratch_dir
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import PERIOD_KEY, SCORES
from equilake.sources.warehouse import Warehouse


class Replay:
    """Loads a feed directory into an empty scratch warehouse."""

    def __init__(self, spark: SparkSession, feed_dir: str):
        self.feeds = Feeds(spark, feed_dir)
        self.warehouse = Warehouse(spark, scratch_dir(spark, "replay"))

    def run(self, as_of: date, *job_names: str) -> Warehouse:
        """Run the given jobs on all landed rows."""
        run_jobs(job_names, self.feeds, self.warehouse, as_of, rerun=True)
        return self.warehouse

    def run_back_then(self, as_of: date, *job_names: str) -> Warehouse:
        """Run the given jobs on the rows that had landed by ``as_of``."""
        run_jobs(
            job_names,
            replace(self.feeds, landed_by=as_of),
            self.warehouse,
            as_of,
            rerun=True,
        )
        return self.warehouse


def load_calendar(
    spark: SparkSession,
    feed_dir: str,
    first_as_of: date = EARLIER_RUN,
    as_of: date = AS_OF,
) -> DataFrame:
    """Load the trading calendar in two runs, each resuming after an exchange's last stored day."""
    replay = Replay(spark, feed_dir)
    replay.run_back_then(first_as_of, "trading_days")
    return replay.run(as_of, "trading_days").read("trading_days")


def load_securities(
    spark: SparkSession, feed_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the security master after an initial load."""
    return (
        Replay(spark, feed_dir)
        .run(as_of, "securities")
        .read("securities")
        .drop(*SCORES)
    )


def load_indices(spark: SparkSession, feed_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the index catalogue after an initial load."""
    return Replay(spark, feed_dir).run(as_of, "indices").read("indices")


def load_index_members(
    spark: SparkSession,
    feed_dir: str,
    first_as_of: date = EARLIER_RUN,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return index membership after the ``as_of`` snapshot overwrites the ``first_as_of`` one."""
    replay = Replay(spark, feed_dir)
    replay.run(first_as_of, "trading_days", "securities", "indices", "index_members")
    return replay.run(as_of, "index_members").read("index_members")


def load_daily_bars(
    spark: SparkSession, feed_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the daily bars after an initial load, in units of shares and yuan."""
    warehouse = Replay(spark, feed_dir).run(as_of, "securities", "daily_bars")
    return warehouse.read("daily_bars").drop("run_no", "year")


def load_financials(
    spark: SparkSession, feed_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the actual and preliminary quarterly results after an initial load."""
    return (
        Replay(spark, feed_dir)
        .run(as_of, "securities", "financials")
        .read("financials")
    )


def load_forecasts(
    spark: SparkSession, feed_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the forecast log after an initial load, with the latest forecast for each report."""
    warehouse = Replay(spark, feed_dir).run(as_of, "securities", "forecasts")
    return warehouse.read("forecasts").drop("run_no")


def score_valuations(
    spark: SparkSession, feed_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score each security's PB, PS, PE and PCF against its own history."""
    warehouse = Replay(spark, feed_dir).run(as_of, "securities", "valuation_scores")
    return warehouse.read("securities").select("security_id", *SCORES)


def resume_daily_bars(
    spark: SparkSession,
    feed_dir: str,
    first_as_of: date = EARLIER_RUN,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the daily bars after two runs; ``run_no`` identifies the run that wrote each row."""
    replay = Replay(spark, feed_dir)
    replay.run_back_then(first_as_of, "securities", "daily_bars")
    return replay.run(as_of, "securities", "daily_bars").read("daily_bars").drop("year")


def resume_forecasts(
    spark: SparkSession,
    feed_dir: str,
    first_as_of: date = EARLIER_RUN,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the forecast log after two runs, with both earlier forecasts and their revisions."""
    replay = Replay(spark, feed_dir)
    replay.run_back_then(first_as_of, "securities", "forecasts")
    return replay.run(as_of, "securities", "forecasts").read("forecasts")


def refresh_financials(
    spark: SparkSession,
    feed_dir: str,
    first_as_of: date = EARLIER_RUN,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the quarterly results after two runs, with each row's first-run id and status."""
    replay = Replay(spark, feed_dir)
    before = replay.run_back_then(first_as_of, "securities", "financials").read(
        "financials"
    )
    after = replay.run(as_of, "securities", "financials").read("financials")
    first_run_state = before.select(
        *PERIOD_KEY,
        F.col("id").alias("first_id"),
        F.col("status").alias("first_status"),
    )
    return after.join(first_run_state, PERIOD_KEY, "left").select(
        *after.columns, "first_id", "first_status"
    )


def refresh_securities(
    spark: SparkSession,
    feed_dir: str,
    first_as_of: date = EARLIER_RUN,
    as_of: date = AS_OF,
) -> DataFrame:
    """Reload listings into a scored security master and label each row with its change kind."""
    replay = Replay(spark, feed_dir)
    before = replay.run_back_then(first_as_of, "securities", "valuation_scores").read(
        "securities"
    )
    after = replay.run(as_of, "securities").read("securities")
    return label_changes(before, after, ["security_id"])


def restart_daily_bars(
    spark: SparkSession, feed_dir: str, as_of: date = AS_OF, num_batches: int = 2
) -> DataFrame:
    """Simulate recovery from an interrupted backfill and return bar statistics per security.

    The first attempt commits one batch and stops with the next one written but not committed.
    """
    replay = Replay(spark, feed_dir)
    warehouse = replay.run(as_of, "securities")

    staged_batches = daily_bars.stage_backfill(
        replay.feeds, warehouse, as_of, num_batches
    )
    warehouse.table("daily_bars").commit(next(staged_batches))
    next(staged_batches, None)

    daily_bars.backfill(replay.feeds, warehouse, as_of, num_batches)
    return (
        warehouse.read("daily_bars")
        .groupBy("security_id")
        .agg(
            F.count("*").alias("bar_count"),
            F.count_distinct("id").alias("id_count"),
            F.count_distinct("trade_date").alias("day_count"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.sum(finite_or_null("volume")).alias("total_volume"),
        )
    )


def merge_bar_corrections(
    spark: SparkSession, feed_dir: str, first_as_of: date = EARLIER_RUN
) -> DataFrame:
    """Return the corrected bars after merging in the rows that landed after ``first_as_of``."""
    bars = CorrectedBars(spark, scratch_dir(spark, "corrected-bars"))
    for feeds in Feeds(spark, feed_dir, first_as_of), Feeds(
        spark, feed_dir, landed_after=first_as_of
    ):
        bars.merge(to_bar_parts({feed: feeds.usable(feed) for feed in REQUIRED_FEEDS}))
    return bars.read()


def nightly_refresh(
    spark: SparkSession,
    feed_dir: str,
    first_as_of: date = EARLIER_RUN,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return statistics for all eight tables after each of two nightly runs."""
    warehouse = Replay(spark, feed_dir).warehouse
    run_stats = []
    for run_no, (run_date, landed_by) in enumerate(
        [(first_as_of, first_as_of), (as_of, None)], start=1
    ):
        refresh(spark, feed_dir, warehouse.folder, run_date, landed_by)
        run_stats.append(
            collect_table_stats(warehouse).select(F.lit(run_no).alias("run_no"), "*")
        )
    return union_feeds(run_stats)


def refresh_watchlist(
    spark: SparkSession,
    feed_dir: str,
    first_as_of: date = EARLIER_RUN,
    as_of: date = AS_OF,
) -> DataFrame:
    """Refresh securities with a preliminary report this year; return stats for every security."""
    job_names = (
        "securities",
        "daily_bars",
        "financials",
        "forecasts",
        "valuation_scores",
    )
    warehouse = Replay(spark, feed_dir).run_back_then(first_as_of, *job_names)
    prior_year_end = date(as_of.year, 1, 1) - timedelta(days=1)
    codes = (
        Feeds(spark, feed_dir, landed_after=prior_year_end)
        .landed("express")
        .select("ts_code")
    )
    watchlist.refresh_by_codes(spark, codes, feed_dir, warehouse.folder, as_of)

    stats = watchlist.collect_security_stats(warehouse)
    selected_securities = watchlist.filter_securities_by_code(
        warehouse.read("securities"), codes
    )
    watchlist_flags = selected_securities.selectExpr("security_id", "TRUE AS mark")
    return stats.join(watchlist_flags, "security_id", "left").select(
        "security_id", F.col("mark").isNotNull().alias("is_named"), *stats.columns[1:]
    )


def security_overview(
    spark: SparkSession, feed_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the overview of every security from the stored tables after an initial nightly run."""
    warehouse = Replay(spark, feed_dir).warehouse
    refresh(spark, feed_dir, warehouse.folder, as_of)
    return overview(warehouse, as_of)
