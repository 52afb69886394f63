"""Tests for watchlist refreshes and reports built from stored tables."""

from datetime import date

import pytest

from equilake import cli
from equilake.analytics import stored, valuation
from equilake.plans import nightly, watchlist
from equilake.sources.feeds import Feeds
from equilake.sources.schemas import TABLES
from tests.builders import (
    day,
    listing_row,
    trading_day_row,
    statement_feeds,
    values,
    weight,
    ymd,
)
from tests.compare import assert_same_rows

CODES = ("1.SZ", "2.SZ", "3-B.SZ")


def market(num_days: int) -> dict[str, list[dict]]:
    """Build feed rows for three securities with `num_days` days of data each."""
    keys = [(code, offset) for code in CODES for offset in range(num_days)]
    bars = [
        dict(ts_code=c, trade_date=ymd(n), close=2.0 + n, total_share=1.0)
        for c, n in keys
    ]
    return {
        **dict.fromkeys(("daily", "adj_factor", "daily_basic"), bars),
        "trade_cal": [
            trading_day_row(ymd(offset), "SZSE") for offset in (-1, 0, 1, 1, 2, 5, 6, 7)
        ],
        "stock_basic": [listing_row(ts_code=code) for code in CODES],
        "fin_statements": [
            row for c, n in keys for row in statement_feeds(f"201{n}1231", ts_code=c)
        ],
        "forecast": [
            dict(ts_code=c, ann_date=ymd(n), end_date=f"201{n}1231") for c, n in keys
        ],
        "valuation_history": [
            dict(security_id=c.replace(".", "-"), trade_date=day(n), pb=1.0 + n)
            for c, n in keys
        ],
    }


def collect_table_rows(warehouse, security_pattern: str = "%") -> dict:
    tables = {name: warehouse.read(name) for name in TABLES}
    return {
        name: values(df.filter(df.security_id.like(security_pattern)))
        for name, df in tables.items()
        if "security_id" in df.columns
    }


@pytest.mark.parametrize("pushed_codes", [watchlist.MAX_PUSHED_CODES, 1])
def test_watchlist_refresh_updates_only_requested_securities(
    spark, land, warehouse, monkeypatch, pushed_codes
):
    monkeypatch.setattr(watchlist, "MAX_PUSHED_CODES", pushed_codes)
    nightly.refresh(spark, land(**market(1)).folder, warehouse.folder, day(0))
    unselected_rows = collect_table_rows(warehouse, "2-SZ")
    updated_feed_dir = land(**market(2)).folder

    codes = ["1.SZ", "1-SZ", "3.B.SZ", "2.sz", "unknown", None]
    watchlist.refresh_by_codes(spark, codes, updated_feed_dir, warehouse.folder, day(1))
    columns = "security_id", "bar_count", "actual_count", "forecast_count", "pb_rate"
    assert values(watchlist.collect_security_stats(warehouse), *columns) == [
        ("1-SZ", 2, 2, 2, 2.0),
        ("2-SZ", 1, 1, 1, 1.0),
        ("3-B-SZ", 2, 2, 2, 2.0),
    ]
    assert collect_table_rows(warehouse, "2-SZ") == unselected_rows

    snapshot = collect_table_rows(warehouse)
    watchlist.refresh_by_codes(spark, [], updated_feed_dir, warehouse.folder, day(1))
    cli_args = [
        "--feeds",
        updated_feed_dir,
        "--tables",
        warehouse.folder,
        "--as-of",
        str(day(1)),
    ]
    cli.main(["watchlist", "1.SZ", *cli_args])
    assert collect_table_rows(warehouse) == snapshot
    assert not warehouse.table("daily_bars").has(f"daily_bars-{ymd(1)}")


def test_overview_counts_missed_trading_days_and_known_indices(
    spark, land, warehouse, tmp_path
):
    feeds = market(1) | {
        "index_basic": [{"ts_code": "1.IX", "market": "SW"}],
        "index_weight": [
            weight(index, "1.SZ", ymd(5)) for index in ("1.IX", "1.IX", "2.IX")
        ],
        "stock_basic": [
            listing_row(ts_code="1.SZ"),
            listing_row(ts_code="2.SZ", delist_date=ymd(2)),
            listing_row(ts_code="3-B.SZ", exchange="BSE"),
            listing_row(ts_code="4.SZ"),
        ],
    }
    nightly.refresh(spark, land(**feeds).folder, warehouse.folder, day(6))
    cli_args = [
        "--tables",
        warehouse.folder,
        "--as-of",
        str(day(6)),
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(["overview", *cli_args])
    columns = "security_id", "market_value", "days_behind", "fiscal_year", "index_count"
    assert values(spark.read.parquet(f"{tmp_path}/out"), *columns) == [
        ("1-SZ", 20_000.0, 4, 2010, 1),
        ("2-SZ", 20_000.0, 1, 2010, 0),
        ("3-B-SZ", 20_000.0, None, 2010, 0),
        ("4-SZ", None, None, None, 0),
    ]


def test_value_screen_matches_between_tables_and_feeds(spark, sample_dir, warehouse):
    as_of = date(2024, 6, 3)
    jobs = ["securities", "financials", "valuation_scores"]
    nightly.run_jobs(jobs, Feeds(spark, sample_dir), warehouse, as_of)
    from_tables = stored.screen_securities(warehouse, as_of).toArrow()
    assert_same_rows(
        from_tables, valuation.value_screen(spark, sample_dir, as_of).toArrow()
    )
    assert from_tables.num_rows
