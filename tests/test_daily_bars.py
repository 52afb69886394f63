import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from equilake.catalog import discover_reports
from equilake.jobs import daily_bars, securities
from equilake.jobs.corrected_bars import REQUIRED_FEEDS, CorrectedBars, to_bar_parts
from equilake.session import materialize
from tests.builders import AS_OF, SECURITY, bar_feeds, day, listing_row, values


def load(feeds, warehouse, as_of=AS_OF):
    securities.run(feeds, warehouse, as_of)
    daily_bars.run(feeds, warehouse, as_of)
    return warehouse.read("daily_bars")


def concat_deliveries(*deliveries):
    return {
        feed: [row for delivery in deliveries for row in delivery[feed]]
        for feed in deliveries[0]
    }


def test_scales_units_and_converts_nan_to_null_only_for_money_flow(land, warehouse):
    rows = bar_feeds("20200106", "20200107", vol=12.5, amount=math.nan, total_share=2.0)
    flow = {"trade_date": "20200106", "buy_sm_vol": 3.0, "sell_sm_vol": math.nan}
    bars = load(land(stock_basic=[listing_row()], moneyflow=[flow], **rows), warehouse)

    assert values(
        bars, "volume", "total_shares", "float_shares", "buy_small", "sell_small"
    ) == [
        (1250.0, 20000.0, None, 300.0, None),
        (1250.0, 20000.0, None, None, None),
    ]
    assert all(map(math.isnan, values(bars, "amount")))


def test_duplicate_join_keys_fan_out_and_invalid_dates_are_quarantined(land, warehouse):
    rows = bar_feeds("20200106", "20200106", "2020016")
    bars = load(land(stock_basic=[listing_row()], **rows), warehouse)
    assert len(set(values(bars, "id"))) == bars.count() == 8
    assert values(warehouse.quarantine("adj_factor").read(), "trade_date") == [
        "2020016"
    ]


def test_quarantines_each_invalid_row_exactly_once(land, warehouse):
    deliveries = []
    for label, landing_day in (
        ("first", 0),
        ("second", 1),
        ("same", 1),
        ("later", 3),
        ("delayed", 2),
    ):
        deliveries.append(bar_feeds(label, landed_on=day(landing_day)))
        if landing_day:
            load(land(**concat_deliveries(*deliveries)), warehouse)
    quarantined = values(warehouse.quarantine("daily").read(), "trade_date")
    assert quarantined == ["delayed", "first", "later", "same", "second"]


def test_quarantines_late_invalid_rows_with_older_sequence_numbers(land, warehouse):
    on_time = bar_feeds("on time", src_seq=9)
    delayed = bar_feeds("delayed", src_seq=3)
    for rows in (
        on_time,
        concat_deliveries(on_time, delayed),
        concat_deliveries(on_time, delayed),
    ):
        load(land(**rows), warehouse)
    assert values(warehouse.quarantine("daily").read(), "src_seq") == [3, 9]


@pytest.mark.parametrize("step", [None, "join_daily_feeds", "join_money_flow"])
def test_join_fan_out_is_distributed_across_tasks(spark, land, warehouse, step):
    feeds = land(
        stock_basic=[listing_row()], **bar_feeds(*["20200106"] * 120, src_seq=1)
    )
    if step:
        bars = materialize(discover_reports()[step](spark, feeds.folder), step)
    else:
        bars = load(feeds, warehouse)
    rows_per_file = values(bars.groupBy(F.input_file_name()).count(), "count")
    assert (
        sum(rows_per_file) == 120**3
        and len(rows_per_file) >= 6
        and max(rows_per_file) < 120**3 / 3
    )


def test_skewed_keys_in_any_feed_are_distributed_without_data_loss(
    land, warehouse, group_limit
):
    rows = bar_feeds("20200106", "20200107", "20200108", "20200109")
    rows["daily"] += [{**rows["daily"][0], "src_seq": 1}] * 99
    rows["adj_factor"] += [{**rows["adj_factor"][1], "src_seq": 2}] * 59 + [
        rows["adj_factor"][0]
    ]
    rows["moneyflow"] = [
        {"trade_date": "20200108", "src_seq": 1, "buy_sm_vol": 1.0}
    ] * 3
    with group_limit(50):
        bars = load(land(stock_basic=[listing_row()], **rows), warehouse)

    daily_counts = bars.groupBy("trade_date").agg(F.count("*"), F.count("buy_small"))
    assert [row[1:] for row in values(daily_counts)] == [
        (200, 0),
        (60, 0),
        (3, 3),
        (1, 0),
    ]
    skewed_df = bars.filter("trade_date = '2020-01-06'").withColumn(
        "file", F.input_file_name()
    )
    assert len(set(values(skewed_df, "file"))) >= 4


def test_load_window_includes_listing_date_and_excludes_delisting_date(land, warehouse):
    listings = [
        listing_row(ts_code="delisted", list_date="20200107", delist_date="20200108"),
        listing_row(ts_code="leaving", delist_date="20300101"),
        listing_row(ts_code="listed"),
        listing_row(ts_code="undated", list_date=None),
    ]
    days = "20200106", "20200107", "20200108"
    rows = concat_deliveries(
        *[bar_feeds(*days, ts_code=listing["ts_code"]) for listing in listings]
    )
    bars = load(land(stock_basic=listings, **rows), warehouse, date(2020, 1, 6))

    loaded = [
        (code, trade_date.day)
        for code, trade_date in values(bars, "security_id", "trade_date")
    ]
    assert loaded == [
        ("delisted", 7),
        *[("leaving", n) for n in (6, 7, 8)],
        ("listed", 6),
    ]


def test_incremental_load_skips_late_rows_and_backfills_new_securities(land, warehouse):
    complete = bar_feeds("20200106", "20200107", "20200108")
    incomplete = {**complete, "adj_factor": complete["adj_factor"][::2]}
    initial_rows = values(
        load(land(stock_basic=[listing_row()], **incomplete), warehouse)
    )

    rows = concat_deliveries(
        complete, bar_feeds("20200109"), bar_feeds("20190601", ts_code="new")
    )
    updated_feeds = land(
        stock_basic=[listing_row(), listing_row(ts_code="new")], **rows
    )
    bars = load(updated_feeds, warehouse)

    assert values(bars.filter("run_no = 1")) == initial_rows and len(initial_rows) == 2
    inserted_rows = values(bars.filter("run_no = 2"), "security_id", "trade_date")
    assert inserted_rows == [(SECURITY, date(2020, 1, 9)), ("new", date(2019, 6, 1))]
    assert values(load(updated_feeds, warehouse)) == values(bars)


def test_interrupted_backfill_is_atomic_per_security_and_resumes(land, warehouse):
    codes = [f"{i}.SZ" for i in range(12)]
    rows = concat_deliveries(
        *[bar_feeds("20191231", "20200102", "bad", ts_code=code) for code in codes]
    )
    feeds = land(stock_basic=[listing_row(ts_code=code) for code in codes], **rows)
    securities.run(feeds, warehouse, AS_OF)
    table = warehouse.table("daily_bars")

    staged_batches = daily_bars.stage_backfill(feeds, warehouse, AS_OF, batches=3)
    table.commit(next(staged_batches))
    committed = values(table.read())
    next(staged_batches)
    assert values(table.read()) == committed and 0 < len(committed) < 24
    assert set(values(table.read().groupBy("security_id").count(), "count")) == {2}

    daily_bars.backfill(feeds, warehouse, AS_OF, batches=3)
    assert len(table.writes()) == 3 and set(committed) < set(values(table.read()))
    assert len(set(values(table.read(), "security_id", "trade_date"))) == 24
    assert len(set(values(table.read(), "id"))) == table.read().count() == 24
    assert [
        len(warehouse.quarantine(feed).writes()) for feed in (*rows, "moneyflow")
    ] == [1] * 4
    assert values(warehouse.quarantine("daily").read(), "trade_date") == ["bad"] * 12


def test_merges_out_of_order_corrections(spark, land, tmp_path):
    bars = CorrectedBars(spark, str(tmp_path))

    def merge(**rows):
        feeds = land(**rows)
        bars.merge(to_bar_parts({feed: feeds.usable(feed) for feed in REQUIRED_FEEDS}))
        return [
            row[1:] for row in values(bars.read(), "trade_date", "close", "change_kind")
        ]

    rows = bar_feeds("20191231", "20200106", "20200107", "20200108", open=math.nan)
    late_factor = rows["adj_factor"].pop()
    assert merge(**rows) == [(1.0, "inserted")] * 3

    quote = {"open": math.nan, "close": None}
    corrections = {
        "daily": [
            {**quote, "trade_date": "20200106", "src_seq": 9},
            {**quote, "trade_date": "20200107", "src_seq": 0},
        ],
        "adj_factor": [late_factor],
    }
    closes = [1.0, None, 1.0, 1.0]
    assert merge(**corrections) == list(
        zip(closes, ["unchanged", "updated", "unchanged", "inserted"])
    )
    assert merge(**corrections) == [(close, "unchanged") for close in closes]
