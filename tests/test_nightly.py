"""Tests for the nightly refresh and its CLI."""

from datetime import date

import pytest

from equilake import cli
from equilake.catalog import discover_reports
from equilake.jobs.ingest import QuoteFiles
from equilake.plans import nightly
from equilake.plans.publish import publish_table
from equilake.sources.feeds import Feeds
from equilake.sources.files import CSV_DIALECT
from equilake.sources.schemas import TABLES
from tests.builders import (
    CODE,
    bar_feeds,
    day,
    listing_row,
    trading_day_row,
    statement_feeds,
    values,
    weight,
)

AS_OF = date(2020, 1, 6)


@pytest.fixture
def feed_dir(land):
    return land(
        trade_cal=[trading_day_row("20200103"), trading_day_row("20200106")],
        stock_basic=[listing_row()],
        index_basic=[{"ts_code": "1.IX", "market": "SW"}],
        index_weight=[weight("1.IX", CODE)],
        fin_statements=statement_feeds("20190930"),
        forecast=[{"ann_date": "20200102", "end_date": "20191231"}],
        valuation_history=[{"trade_date": day(2), "pb": 2.0}],
        **bar_feeds("20200103", "20200107"),
    ).folder


def row_counts(warehouse):
    return dict(
        values(nightly.collect_table_stats(warehouse), "table_name", "row_count")
    )


def test_jobs_are_listed_in_dependency_order():
    job_names = list(nightly.JOBS)
    for position, job in enumerate(nightly.JOBS.values()):
        assert set(job.needs) <= set(job_names[:position])


def test_failure_skips_downstream_jobs_and_restart_completes_them(
    spark, feed_dir, warehouse, monkeypatch
):
    def fail(*_):
        raise OSError("feed unreachable")

    with monkeypatch.context() as patch, pytest.raises(
        nightly.RefreshError
    ) as exc_info:
        patch.setitem(
            nightly.JOBS, "securities", nightly.JOBS["securities"]._replace(run=fail)
        )
        nightly.refresh(spark, feed_dir, warehouse.folder, AS_OF)

    completed_jobs = {"exchanges", "indices", "trading_days"}
    assert set(exc_info.value.unfinished) == nightly.JOBS.keys() - completed_jobs
    assert isinstance(exc_info.value.__cause__, OSError)
    assert {name for name in TABLES if warehouse.table(name).writes()} == completed_jobs

    nightly.refresh(spark, feed_dir, warehouse.folder, AS_OF)
    expected = dict.fromkeys(TABLES, 1) | {"exchanges": 2, "trading_days": 2}
    assert row_counts(warehouse) == expected
    assert all(len(warehouse.table(name).writes()) == 1 for name in completed_jobs)

    nightly.refresh(spark, feed_dir, warehouse.folder, AS_OF, rerun=True)
    assert row_counts(warehouse) == expected
    assert all(len(warehouse.table(name).writes()) == 2 for name in completed_jobs)


def test_cli_loads_and_exports_tables(spark, feed_dir, warehouse, tmp_path):
    cli_args = [
        "--feeds",
        feed_dir,
        "--tables",
        warehouse.folder,
        "--as-of",
        str(AS_OF),
    ]
    cli.main(["load", "securities", *cli_args])
    cli.main(["backfill", *cli_args, "--batches", "1"])
    cli.main(
        [
            "show",
            "daily_bars",
            "--tables",
            warehouse.folder,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/out"), "trade_date") == [
        date(2020, 1, 3)
    ]


def test_cli_ingests_csv_files(spark, feed_dir, tmp_path):
    Feeds(spark, feed_dir).landed("daily").write.options(**CSV_DIALECT).csv(
        f"{tmp_path}/csv"
    )
    cli.main(
        ["ingest", f"{tmp_path}/csv", "--tables", str(tmp_path), "--label", "monday"]
    )
    assert values(QuoteFiles(spark, f"{tmp_path}/ingested").read(), "verdict") == [
        "ok",
        "ok",
    ]


def test_cli_runs_report_for_as_of_date(feed_dir, capsys):
    cli.main(
        ["report", "plan_backfill_ranges", "--feeds", feed_dir, "--as-of", "2019-02-03"]
    )
    assert "20190203" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["report", "no_such_report", "--feeds", "feeds"],
        ["report", "check_quotes", "--feeds", "feeds", "--as-of", "2020-01-01"],
        ["report", "value_screen", "--feeds", "feeds"],
        ["report", "load_daily_bars", "--feeds", "feeds"],
        ["report", "resume_daily_bars", "--feeds", "feeds", "--as-of", "2020-01-01"],
        ["publish", "financials", "--tables", "tables"],
    ],
)
def test_cli_exits_with_message_on_invalid_arguments(spark, arguments):
    with pytest.raises(SystemExit, match=r"\w+ \w+"):
        cli.main(arguments)


def test_cli_lists_every_report_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_reports())
    assert all(line.endswith(".") for line in lines)
