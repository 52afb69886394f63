"""Test that streaming results match batch results regardless of arrival order or batching."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from equilake import cli
from equilake.session import default_settings, scratch_root
from equilake.sources.tables import Table
from equilake.specs import sql_for
from equilake.streaming.members import IndexMembers
from equilake.streaming.quotes import LatestQuotes
from equilake.streaming.reports import Financials
from equilake.streaming.valuation import ValuationScores
from tests.builders import day, build_feed_table, statement_feeds, values, weight, ymd
from tests.compare import assert_same_rows, run_sql

NUM_BATCHES = 3


@pytest.fixture(autouse=True)
def parallel_writes(spark):
    """Limit AQE coalescing, or one task would write every date partition of the small test data."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"}
    ):
        yield


def land_file(landing_dir: Path, feed: str, table) -> None:
    """Write a feed file atomically, staging it under a '_' prefix that Spark ignores."""
    folder = landing_dir / f"{feed}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    name = f"{len(list(folder.iterdir()))}.parquet"
    pq.write_table(table, folder / f"_{name}")
    (folder / f"_{name}").rename(folder / name)


def get_shuffled_batch(feed_dir: str, feed: str, batch_index: int):
    table = pq.read_table(Path(feed_dir, f"{feed}.parquet"))
    shuffled_indices = random.Random(feed).sample(range(len(table)), len(table))
    return table.take(shuffled_indices[batch_index::NUM_BATCHES])


def test_period_is_emitted_only_after_all_statements_arrive(spark, tmp_path):
    job = Financials(spark, f"{tmp_path}/job")
    rows = statement_feeds("20200331")
    for batch, expected in ((rows[:2], []), (rows[2:], [1])):
        land_file(tmp_path, "fin_statements", build_feed_table("fin_statements", batch))
        job.catch_up(str(tmp_path))
        assert values(job.read(), "fiscal_period") == expected


def test_latest_quote_is_updated_by_corrections_but_not_older_dates(spark, tmp_path):
    def land_quote(src_seq, trade_date):
        row = {"src_seq": src_seq, "trade_date": trade_date, "close": float(src_seq)}
        land_file(tmp_path, "daily", build_feed_table("daily", [row]))

    job = LatestQuotes(spark, f"{tmp_path}/job")
    land_quote(1, "20200107")
    query = job.start(str(tmp_path), every="100 milliseconds")
    try:
        for quote in ((2, "20200107"), (3, "20200106")):
            land_quote(*quote)
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.read(), "first_date", "resume_from", "close") == [
        (day(5), day(7), 2.0)
    ]


def test_index_members_exclude_removed_members_and_stale_rows(spark, tmp_path):
    for rows in (
        [weight("1.IX", "left", "20200102"), weight("2.IX", "idle", "20200102")],
        [weight("1.IX", "joined", "20200103")],
        [],
        [weight("1.IX", "late", "20200102"), weight("1.IX", "slow", "20200103")],
    ):
        land_file(tmp_path, "index_weight", build_feed_table("index_weight", rows))
    cli_args = ["--feeds", str(tmp_path), "--tables", str(tmp_path)]
    cli.main(["stream", "index_members", *cli_args, "--files-per-batch", "1"])

    job = IndexMembers(spark, f"{tmp_path}/streams/index_members")
    assert values(job.read(), "security_id") == ["idle", "joined", "slow"]
    assert len(job.members.writes()) == 4


def rows_with_distinct_keys(feed: str, row_ids) -> list[dict]:
    """Build rows that each have a distinct security, index, week and year."""
    return [
        {
            **dict.fromkeys(("src_seq", "bar_id"), row_id),
            "landed_on": day(400 * row_id),
            **dict.fromkeys(
                ("ts_code", "security_id", "index_code", "con_code"), f"{row_id}.SZ"
            ),
            "trade_date": (day if feed == "valuation_history" else ymd)(400 * row_id),
        }
        for row_id in row_ids
    ]


@pytest.mark.parametrize(
    "name",
    [
        "daily_bars",
        "dedupe_quotes",
        "weekly_market_totals",
        "index_members",
        "valuation_scores",
    ],
)
def test_single_row_batch_reads_and_writes_only_affected_partitions(
    spark, tmp_path, monkeypatch, name
):
    job = cli.STREAMS[name](spark, f"{tmp_path}/job")
    read_paths = set()
    original_read = Table._read

    def process_batch(*row_ids) -> set[Path]:
        for feed in job.feeds:
            land_file(
                tmp_path,
                feed,
                build_feed_table(feed, rows_with_distinct_keys(feed, row_ids)),
            )
        job.catch_up(str(tmp_path))
        return {file.parent for file in tmp_path.glob("job/*/write=*/*/*.parquet")}

    initial_dirs = process_batch(*range(8))
    monkeypatch.setattr(
        Table, "_read", lambda *args: read_paths.update(args[1]) or original_read(*args)
    )
    written_dirs = process_batch(3) - initial_dirs

    reread_dirs = {
        folder
        for folder in initial_dirs
        if read_paths & {str(folder), str(folder.parent)}
    }
    accessed_partitions = {
        (folder.parts[-3], folder.name) for folder in written_dirs | reread_dirs
    }
    assert (
        reread_dirs
        and len(initial_dirs) >= 6
        and len(accessed_partitions) == len(dict(accessed_partitions))
    )
    rows = values(job.read())
    job.compact()
    assert values(job.read()) == rows


def test_scratch_space_does_not_grow_across_batches(spark, tmp_path):
    for row in rows_with_distinct_keys("index_weight", range(20)):
        land_file(tmp_path, "index_weight", build_feed_table("index_weight", [row]))
    initial_paths = set(Path(scratch_root(spark)).iterdir())
    job = IndexMembers(spark, f"{tmp_path}/job")
    job.catch_up(str(tmp_path), files_per_batch=1)
    assert len(job.members.writes()) == job.read().count() == 20
    assert set(Path(scratch_root(spark)).iterdir()) == initial_paths


def test_scores_match_reference_sql_with_oversized_histograms(
    spark, damaged_dir, tmp_path, group_limit
):
    (feed,) = ValuationScores.feeds
    land_file(tmp_path, feed, pq.read_table(f"{damaged_dir}/{feed}.parquet"))
    job = ValuationScores(spark, f"{tmp_path}/job", buckets=2)
    with group_limit(450):
        job.catch_up(str(tmp_path))
    assert_same_rows(
        job.read().toArrow(), run_sql(sql_for("stream_valuation_scores"), damaged_dir)
    )
