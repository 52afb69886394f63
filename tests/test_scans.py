"""Test that scans read the whole feed by default and push filters down to the files."""

import re
from datetime import date

import pytest

from equilake.catalog import discover_reports
from equilake.jobs import daily_bars, forecasts, securities
from equilake.jobs.screening import find_invalid_rows
from equilake.session import default_settings
from equilake.sources.feeds import Feeds
from tests.builders import (
    AS_OF,
    bar_feeds,
    day,
    listing_row,
    price_feeds,
    values,
    weight,
    ymd,
)

DATED_SCANS = {
    "scan_quotes": "daily",
    "scan_adj_factors": "adj_factor",
    "scan_share_counts": "daily_basic",
    "scan_money_flow": "moneyflow",
    "scan_forecasts": "forecast",
}


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def find_file_scans(feed: str, df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(rf"FileScan .*/{feed}\.parquet.*", plan)


@pytest.mark.parametrize("name", DATED_SCANS)
def test_scan_is_unbounded_by_default_and_pushes_down_filters(spark, land, name):
    rows = [
        {
            "ts_code": code,
            **dict.fromkeys(("trade_date", "ann_date", "end_date"), date_str),
        }
        for code in ("1.SZ", "1-SZ", "2.SZ")
        for date_str in ("20200101", "20200102", "20990101")
    ]
    scan = discover_reports()[name]
    feed_dir = land(**{DATED_SCANS[name]: rows}).folder
    assert scan(spark, feed_dir).count() == 9

    filtered_df = scan(spark, feed_dir, codes=["1.SZ"], start=day(1), as_of=day(5))
    (plan,) = find_file_scans(DATED_SCANS[name], filtered_df)
    assert "In(ts_code, [1-SZ,1.SZ])" in plan and re.search(
        r"OrEqual\(\w+,20200102\)", plan
    )
    assert values(filtered_df, "src_seq") == [2, 5]


def test_code_filter_handles_many_hyphens_and_null_codes(spark, land):
    feed_dir = land(daily=[{"ts_code": "a.b-c.d-e.f.g"}, {"ts_code": "a"}]).folder
    assert values(
        Feeds(spark, feed_dir, codes=["a-b-c-d-e-f.g"]).landed("daily"), "src_seq"
    ) == [1]
    assert Feeds(spark, feed_dir, codes=[None]).landed("daily").isEmpty()


def test_shift_days_includes_future_dates_and_shifts_both_directions(spark, land):
    feed_dir = land(
        daily=[{"trade_date": "20990301", "landed_on": date(2099, 3, 2)}]
    ).folder
    shifted = values(discover_reports()["shift_days"](spark, feed_dir, days=2))
    assert [row[1:] for row in shifted] == [
        (date(2099, 3, 1), date(2099, 2, 27), date(2099, 3, 3))
    ]


def test_incremental_run_scans_each_feed_once_for_new_dates_only(land, warehouse):
    def build_feeds(*day_offsets):
        forecast_rows = [{"ann_date": ymd(n), "end_date": ymd(n)} for n in day_offsets]
        return land(
            stock_basic=[listing_row()],
            forecast=forecast_rows,
            **bar_feeds(*map(ymd, day_offsets)),
        )

    for job in (securities, daily_bars, forecasts):
        job.run(build_feeds(0), warehouse, AS_OF)
    updated_feeds = build_feeds(0, 7)
    securities_df = warehouse.read("securities")

    forecasts_df = forecasts.new_forecasts(
        updated_feeds, securities_df, warehouse.read("forecasts"), AS_OF
    )
    (plan,) = find_file_scans("forecast", forecasts_df)
    assert "GreaterThanOrEqual(ann_date,20200102)" in plan
    validation_scans = find_file_scans(
        "forecast", find_invalid_rows(updated_feeds, warehouse, "forecast")
    )
    (text_column_scan,) = [plan for plan in validation_scans if "change_reason" in plan]
    assert re.search(r"src_seq#\w+ >= (Reused)?Subquery", text_column_scan)

    bars_df = daily_bars.build_new_bars(
        updated_feeds, daily_bars.get_pending_windows(warehouse, securities_df, AS_OF)
    )
    for feed in ("daily", "adj_factor", "daily_basic", "moneyflow"):
        (plan,) = find_file_scans(feed, bars_df)
        assert "GreaterThanOrEqual(trade_date,20200108)" in plan


@pytest.mark.parametrize("name", ["index_returns", "index_money_flow"])
def test_index_reports_read_each_feed_once(spark, land, monkeypatch, name):
    feed_dir = land(
        index_weight=[weight("1.IX", "a")], **price_feeds({"a": [1.0] * 5})
    ).folder
    feeds_read, original_landed = [], Feeds.landed
    monkeypatch.setattr(
        Feeds,
        "landed",
        lambda *args: feeds_read.append(args[1]) or original_landed(*args),
    )
    result_df = discover_reports()[name](spark, feed_dir)
    assert len(feeds_read) == len(set(feeds_read)) == 3 and not find_file_scans(
        r"\w+", result_df
    )
