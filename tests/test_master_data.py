"""Tests for the exchange, calendar, security, index and membership load jobs."""

from datetime import date

import pytest

from equilake.jobs import (
    exchanges,
    index_members,
    indices,
    securities,
    trading_days,
    valuation_scores,
)
from tests.builders import (
    AS_OF,
    CODE,
    SECURITY,
    day,
    listing_row,
    trading_day_row,
    values,
    weight,
)


def test_upserts_known_exchanges_and_preserves_other_rows(spark, land, warehouse):
    stored_df = spark.createDataFrame(
        [("SSE", "old"), ("sse", "old")], ["exchange_id", "name"]
    )
    warehouse.table("exchanges").replace(stored_df)
    for _ in range(2):
        exchanges.run(land(), warehouse, AS_OF)
    assert values(warehouse.read("exchanges")) == [
        ("SSE", "上交所"),
        ("SZSE", "深交所"),
        ("sse", "old"),
    ]


def test_calendar_load_resumes_from_per_exchange_watermark(land, warehouse):
    initial_rows = [
        trading_day_row("20200103"),
        trading_day_row("20200103"),
        trading_day_row("19891229"),
    ]
    trading_days.run(land(trade_cal=initial_rows), warehouse, AS_OF)
    before = values(warehouse.read("trading_days"))

    new_rows = [
        trading_day_row("20200102"),
        trading_day_row("20200102", "SZSE"),
        trading_day_row("20990101"),
    ]
    ignored_rows = [
        trading_day_row("20200103", is_open="0"),
        trading_day_row("20200106", "BSE"),
        trading_day_row("20200230"),
    ]
    trading_days.run(
        land(trade_cal=initial_rows + new_rows + ignored_rows), warehouse, AS_OF
    )

    stored_df = warehouse.read("trading_days")
    assert values(stored_df.filter("run_no = 1")) == before and len(before) == 2
    assert values(stored_df.filter("run_no = 2"), "exchange_id", "trade_date") == [
        ("SSE", date(2099, 1, 1)),
        ("SZSE", date(2020, 1, 2)),
    ]
    assert len(set(values(stored_df, "id"))) == 4
    assert values(warehouse.quarantine("trade_cal").read(), "cal_date") == ["20200230"]


def test_valid_delisting_takes_precedence_over_later_listing(land, warehouse):
    rows = [
        listing_row(list_status="D", name="gone", delist_date="20200601"),
        listing_row(name="back"),
        listing_row(list_status="D", name="broken", delist_date="20200230"),
        listing_row(ts_code=None),
        listing_row(ts_code="2.BJ", exchange="BSE", name="𠮷" * 17),
        listing_row(ts_code="3.SZ", list_status="X"),
    ]
    securities.run(land(stock_basic=rows), warehouse, AS_OF)

    stored_rows = values(warehouse.read("securities"), "security_id", "name")
    assert stored_rows == [(SECURITY, "gone"), ("2-BJ", "𠮷" * 17)]
    quarantined = values(
        warehouse.quarantine("stock_basic").read(), "src_seq", "reason"
    )
    assert quarantined == [(3, "bad_date"), (4, "no_code")]
    assert values(warehouse.report("securities_orphans").read()) == [
        ("exchange_id", "BSE", 1)
    ]
    width_violations = values(warehouse.report("securities_widths").read())
    assert width_violations == [("2-BJ", "name", 17, 16, "𠮷" * 17)]


def test_refresh_clears_removed_delist_date_and_preserves_scores_and_unmatched_rows(
    land, warehouse
):
    initial_feeds = land(
        stock_basic=[listing_row(delist_date="20200601"), listing_row(ts_code="2.SZ")],
        valuation_history=[{"trade_date": day(0), "pb": 3.0}],
    )
    securities.run(initial_feeds, warehouse, AS_OF)
    valuation_scores.run(initial_feeds, warehouse, AS_OF)
    securities.run(land(stock_basic=[listing_row()]), warehouse, AS_OF)

    stored_rows = values(
        warehouse.read("securities"), "security_id", "delisted_on", "pb_rate"
    )
    assert stored_rows == [(SECURITY, None, 1.0), ("2-SZ", None, None)]


def test_deduplicates_indices_by_publisher_precedence(land, warehouse):
    rows = [
        {"ts_code": "1.IX", "market": "SW", "name": None},
        {"ts_code": "1-IX", "market": "CSI", "name": "earlier publisher"},
        {"ts_code": "2.IX", "market": "csi", "name": "unknown publisher"},
        {"ts_code": "3.IX", "market": "OTH", "name": "x" * 65},
        {"ts_code": None, "market": "SW"},
    ]
    indices.run(land(index_basic=rows), warehouse, AS_OF)

    assert values(warehouse.read("indices")) == [
        ("1-IX", None, "X"),
        ("3-IX", "x" * 65, "X"),
    ]
    assert values(warehouse.report("indices_widths").read(), "index_id") == ["3-IX"]
    assert values(warehouse.quarantine("index_basic").read(), "src_seq") == [5]


def test_membership_uses_only_previous_trading_day_snapshot(land, warehouse):
    long_code = "L" * 14 + ".IX"
    feeds = land(
        trade_cal=[trading_day_row("20200103", "SZSE"), trading_day_row("20200106")],
        stock_basic=[listing_row()],
        index_weight=[
            *[weight("1.IX", CODE), weight("1.IX", CODE), weight(long_code, "9.SZ")],
            *[weight("1.IX", None), weight("1.IX", "8.SZ", "20200102")],
        ],
    )
    trading_days.run(feeds, warehouse, AS_OF)
    securities.run(feeds, warehouse, AS_OF)
    index_members.run(feeds, warehouse, date(2020, 1, 6))

    long_id = long_code.replace(".", "-")
    assert values(warehouse.read("index_members"), "security_id") == [
        SECURITY,
        SECURITY,
        "9-SZ",
    ]
    orphans = values(
        warehouse.report("index_members_orphans").read(), "missing_id", "row_count"
    )
    assert orphans == [("1-IX", 2), ("9-SZ", 1), (long_id, 1)]
    assert values(warehouse.report("index_members_widths").read(), "full_text") == [
        long_id
    ]
    assert values(warehouse.quarantine("index_weight").read(), "src_seq") == [4]

    with pytest.raises(LookupError):
        index_members.run(feeds, warehouse, date(2020, 1, 3))
    assert warehouse.read("index_members").count() == 3

    index_members.run(feeds, warehouse, date(2020, 1, 7))
    assert warehouse.read("index_members").isEmpty()
