"""Test each report on a small input against hand-calculated expected results.

Dates are given as day offsets. Day 0 is Wednesday, 1 January 2020.
"""

import math
from datetime import date

import pytest

from equilake.catalog import discover_reports
from tests.builders import (
    CODE,
    SECURITY,
    day,
    listing_row,
    trading_day_row,
    price_feeds,
    statement_feeds,
    values,
    weight,
    ymd,
)

REPORTS = discover_reports()
NAN = math.nan


@pytest.fixture
def report(spark, land):
    """Run a report on the given feeds and return the selected columns of its sorted rows."""

    def run(
        name: str,
        columns: str = "",
        where: str = "TRUE",
        as_of: date | None = None,
        **feeds,
    ):
        result = REPORTS[name](
            spark, land(**feeds).folder, **({"as_of": as_of} if as_of else {})
        )
        rows = values(result.filter(where).select(*columns.split() or "*"))
        return [tuple(map(roughly, row)) for row in rows]

    return run


def roughly(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def on(offset: int, **fields) -> dict:
    return {"trade_date": ymd(offset), **fields}


def ratio_row(offset: int, pb: float | None, security_id: str = SECURITY) -> dict:
    return {"trade_date": day(offset), "pb": pb, "security_id": security_id}


def priced(**closes_by_code: dict[int, float]) -> dict[str, list[dict]]:
    rows = [
        on(offset, ts_code=code, close=close, adj_factor=1.0)
        for code, closes in closes_by_code.items()
        for offset, close in closes.items()
    ]
    return {"daily": rows, "adj_factor": rows}


def index_snapshot_rows(
    offset: int, index: str = "I", **members: float | None
) -> list[dict]:
    return [weight(index, code, ymd(offset), value) for code, value in members.items()]


def test_find_orphans(report):
    assert report(
        "find_orphans",
        stock_basic=[listing_row(), listing_row(ts_code="2.SZ", exchange="BSE")],
        trade_cal=[trading_day_row("20200101", None)],
        daily=[
            {},
            {"ts_code": "000001.sz"},
            {"ts_code": "000001.sz"},
            {"ts_code": None},
        ],
        index_weight=[weight("1.IX", CODE)],
    ) == [
        ("daily", "ts_code", "000001-sz", 2),
        ("index_weight", "index_code", "1-IX", 1),
        ("stock_basic", "exchange", "BSE", 1),
    ]


def test_key_violations(report):
    assert report(
        "find_key_violations",
        daily=[{"trade_date": "x", "src_seq": 1}] * 2 + [{"trade_date": "y"}, {}],
        valuation_history=[ratio_row(0, 1), ratio_row(0, 1), ratio_row(1, 1)],
    ) == [
        ("daily", None, CODE, "x", "repeated_key", 2, 1),
        ("daily", None, CODE, None, "null_key", 1, 1),
        ("valuation_history", None, SECURITY, "20200101", "repeated_key", 2, 2),
    ]


def test_width_violations(report):
    assert report(
        "find_width_violations",
        stock_basic=[listing_row(name="𠮷" * 16, symbol="123456 ")],
        index_weight=[{**weight("I" * 17, CODE), "src_seq": 4}] * 2,
    ) == [
        ("index_weight", 4, "index_code", 17, 16, "I" * 17),
        ("stock_basic", 1, "symbol", 7, 6, "123456 "),
    ]


def test_audit_feed_dates(report):
    raw_dates = [
        "20200229",
        "20200229",
        "00010101",
        "20210229",
        "00000101",
        " 20200101",
        "",
        None,
    ]
    assert report(
        "audit_feed_dates",
        where="table_name IN ('daily', 'trade_cal')",
        daily=[{"trade_date": raw_date} for raw_date in raw_dates],
    ) == [
        ("daily", "trade_date", 3, 4, 1, date(1, 1, 1), date(2020, 2, 29)),
        ("trade_cal", "cal_date", 0, 0, 0, None, None),
    ]


def test_revision_ordering(report):
    flags = [None, "2", "10", "2"]
    versions = [
        {"feed": "income", "end_date": "20200630", "update_flag": flag}
        for flag in flags
    ]
    prior_quarter = {"feed": "income", "end_date": "20200331"}
    assert report(
        "order_revisions",
        "src_seq sort_position version_no version_count is_winner",
        fin_statements=[*versions, prior_quarter, {**prior_quarter, "ann_date": "bad"}],
        forecast=[{"end_date": "20200630"}],
    ) == [
        (1, 5, 4, 4, True),
        (2, 3, 2, 4, False),
        (3, 2, 1, 4, False),
        (4, 4, 3, 4, False),
        (5, 1, 1, 1, True),
    ]


def test_late_arriving_rows(report):
    arrivals = [(5, 5), (4, 5), (5, 6), (3, 7), (6, 7)]
    rows = [
        on(trade_day, landed_on=day(landing_day)) for trade_day, landing_day in arrivals
    ]
    assert report(
        "report_late_rows",
        "src_seq mark_date kind days_late",
        daily=[
            *rows,
            {**rows[3], "src_seq": 4},
            on(0, ts_code="other", landed_on=day(9)),
        ],
    ) == [(3, day(5), "resent", 1), (4, day(5), "late", 4)]


def test_feed_coverage(report):
    assert report(
        "reconcile_daily_feeds",
        daily=[on(0), on(0), on(1), on(2)],
        adj_factor=[on(0), on(1), on(3)],
        daily_basic=[on(0), on(3)],
        moneyflow=[on(4), on(0, ts_code="other")],
    ) == [
        (SECURITY, 3, 1, 1, 2, 3, 2, day(2), day(0)),
        ("other", 0, 0, 0, 0, 0, 1, None, None),
    ]


def test_quote_validation(report):
    valid = {
        "open": 10.0,
        "close": 10.0,
        "high": 10.0,
        "low": 10.0,
        "vol": 1.0,
        "amount": 1.0,
    }
    overrides = [
        {"amount": 2.0},
        {"amount": 0.5},
        {"amount": 2.1},
        {"vol": NAN, "low": 0.0},
    ]
    overrides += [{"open": 0.0, "vol": -1.0}, {"high": 9.0}]
    quotes = [
        on(offset, **valid | override) for offset, override in enumerate(overrides)
    ]
    assert report(
        "check_quotes", "trade_date problem", daily=[*quotes, on(5, **valid)]
    ) == [
        (day(2), "amount_mismatch"),
        (day(3), "missing_value"),
        (day(4), "negative_size"),
        (day(4), "outside_range"),
        (day(4), "price_not_positive"),
    ]


def test_trading_gaps(report):
    calendar = [trading_day_row(ymd(offset), "SZSE") for offset in range(10)]
    assert report(
        "find_trading_gaps",
        as_of=day(7),
        trade_cal=[*calendar, trading_day_row(ymd(3), "SZSE", is_open="0")],
        stock_basic=[
            listing_row(),
            listing_row(ts_code="gone", delist_date=ymd(3)),
            listing_row(ts_code="no"),
        ],
        daily=[on(1), on(5), on(9), on(0, ts_code="gone")],
    ) == [
        (SECURITY, day(2), day(4), 2, False),
        (SECURITY, day(6), day(7), 2, True),
        ("gone", day(1), day(2), 2, True),
    ]


def test_adjusted_prices(report):
    assert report(
        "adjusted_prices",
        "trade_date back_close forward_open forward_close daily_return",
        daily=[
            on(0, open=8.0, close=10.0),
            on(1, close=0.0),
            on(2, open=-1.0, close=6.0),
        ],
        adj_factor=[
            on(n, adj_factor=f) for n, f in ((0, 1), (1, 1), (2, 9), (2, 2), (3, 4))
        ],
    ) == [(day(0), 10, 4, 5, None), (day(2), 12, None, 6, 0.2)]


def test_period_bars(report):
    def make_quote(offset, price, vol):
        return on(
            offset, open=price, close=price + 1, high=price + 2, low=price - 1, vol=vol
        )

    assert report(
        "period_bars",
        "period_kind period_start day_count open high low close volume",
        daily=[
            make_quote(-1, 5, 1.0),
            make_quote(1, 3, 2.0),
            make_quote(2, 1, 9.0),
            make_quote(5, 8, NAN),
        ],
    ) == [
        ("month", date(2019, 12, 1), 1, 5, 7, 4, 6, 100),
        ("month", day(0), 2, 3, 10, 2, 9, 200),
        ("week", day(-2), 2, 5, 7, 2, 4, 300),
        ("week", day(5), 1, 8, 10, 7, 9, None),
    ]


def test_moving_statistics(report):
    date_literals = ", ".join(
        f"'{day(offset)}'" for offset in (3, 4, 18, 19, 20, 58, 59)
    )
    expected_volatility = 0.75 * math.sqrt(20 / 19)
    assert report(
        "moving_statistics",
        "trade_date avg_5 avg_20 avg_60 volatility_20",
        where=f"trade_date IN ({date_literals})",
        **price_feeds({"a": [1.0, 2.0] * 30}),
    ) == [
        (day(3), None, None, None, None),
        (day(4), 1.4, None, None, None),
        (day(18), 1.4, None, None, None),
        (day(19), 1.6, 1.5, None, None),
        (day(20), 1.4, 1.5, None, expected_volatility),
        (day(58), 1.4, 1.5, None, expected_volatility),
        (day(59), 1.6, 1.5, 1.5, expected_volatility),
    ]
    peak_feeds = price_feeds({"a": [9.0] + [1.0] * 250})
    assert report(
        "moving_statistics", "high_250", f"trade_date >= '{day(249)}'", **peak_feeds
    ) == [
        (1,),
        (9,),
    ]


def test_max_drawdown(report):
    closes = {"back": [4, 4, 2, 2, 4, 3], "down": [5, 1], "up": [1, 1, 2]}
    assert report("max_drawdown", **price_feeds(closes)) == [
        ("back", 0.5, day(0), day(2), day(4), 0.25),
        ("down", 0.8, day(0), day(1), None, 0.8),
        ("up", 0, None, None, None, 0),
    ]


def test_capital_history(report):
    factors = {0: 1.0, 1: 0.0, 4: 1.0, 6: 2.0, 9: 1.0}
    assert report(
        "capital_history",
        "valid_from valid_to new_value old_value day_count",
        adj_factor=[
            on(offset, adj_factor=factor) for offset, factor in factors.items()
        ],
    ) == [
        (day(0), day(5), 1, None, 2),
        (day(6), day(8), 2, 1, 1),
        (day(9), None, 1, 2, 1),
    ]


def test_net_money_flow(report):
    other_volumes = dict.fromkeys(("sell_lg_vol", "buy_elg_vol", "sell_elg_vol"), 1.0)
    buy_lots = [11.0, NAN, 2.0, 1.0, *[2.0] * 17]
    assert report(
        "net_money_flow",
        "trade_date net_main net_main_20 buying_streak",
        where=f"trade_date NOT BETWEEN '{day(8)}' AND '{day(36)}'",
        moneyflow=[
            on(2 * n, buy_lg_vol=lots, **other_volumes)
            for n, lots in enumerate(buy_lots)
        ],
    ) == [
        (day(0), 1000, 1000, 1),
        (day(2), None, 1000, 0),
        (day(4), 100, 1100, 1),
        (day(6), 0, 1100, 0),
        (day(38), 100, 2700, 16),
        (day(40), 100, 1800, 17),
    ]


def test_exponential_indicators(report):
    closes = {"flat": [3, 3], "jump": [1, 352], "turn": [1, 2, 1]}
    actual = report("exponential_indicators", **price_feeds(closes))
    assert [row[2:] for row in actual[:4]] == [
        (3, 3, 0, 0, None),
        (3, 3, 0, 0, None),
        (1, 1, 0, 0, None),
        (55, 27, 28, 5.6, 100),
    ]
    assert actual[-1][-1] == 100 * 13 / 14


def test_market_breadth(report):
    closes = {"a": [1, 2], "b": [2, 3], "c": [2, 2], "d": [2, 1], "new": [None, 7]}
    shares = [on(1, ts_code="b", total_share=2.0)]
    assert report("market_breadth", daily_basic=shares, **price_feeds(closes)) == [
        (day(0), 4, 0, 0, 0, None, 20_000, None),
        (day(1), 5, 2, 1, 1, 0, 25_000, 60_000),
    ]


def test_top_turnover(report):
    rows = [on(0, ts_code=f"{i:02}", vol=4.0, float_share=2.0) for i in range(25)]
    rows += [
        on(0, ts_code=c, vol=9.0, float_share=f)
        for c, f in (("busy", 3.0), ("no", 0.0))
    ]
    assert report(
        "top_turnover", where="place NOT BETWEEN 3 AND 19", daily=rows, daily_basic=rows
    ) == [
        (day(0), 1, "busy", 3, 900, 30_000),
        (day(0), 2, "00", 2, 400, 20_000),
        (day(0), 20, "18", 2, 400, 20_000),
    ]


def test_market_beta(report):
    volatile = {offset: 1.0 + offset % 2 for offset in range(21)}
    short_history = {offset: 1.0 + offset % 2 for offset in range(30, 50)}
    assert report(
        "market_beta",
        **priced(a=volatile, b=dict.fromkeys(volatile, 5.0), c=short_history),
    ) == [
        ("a", 20, 2, 0, 1),
        ("b", 20, 0, 0, None),
        ("c", 19, None, None, None),
    ]


def results(amounts: dict[str, float]) -> dict[str, list[dict]]:
    rows = [
        row
        for end_date, amount in amounts.items()
        for row in statement_feeds(end_date, amount)
    ]
    return {"stock_basic": [listing_row()], "fin_statements": rows}


def test_trailing_financials(report):
    ytd_amounts = {
        "20190331": 1,
        "20190630": 3,
        "20191231": 10,
        "20200331": 4,
        "20200930": 9,
    }
    assert report(
        "trailing_financials",
        "fiscal_year fiscal_period quarter_revenue ttm_profit",
        **results(ytd_amounts),
    ) == [
        (2019, 1, 1, None),
        (2019, 2, 2, None),
        (2019, 4, None, 10),
        (2020, 1, 4, 13),
        (2020, 3, None, None),
    ]


def test_fundamental_ratios(report):
    assert report(
        "fundamental_ratios",
        "fiscal_year status revenue_growth profit_growth net_margin cash_conversion",
        express=[{"end_date": "20201231", "revenue": 3.0}],
        **results({"20171231": 0, "20181231": -4, "20191231": 2}),
    ) == [
        (2017, "A", None, None, None, None),
        (2018, "A", None, None, None, None),
        (2019, "A", 1.5, 1.5, 1, 1),
        (2020, "F", 0.5, None, None, None),
    ]


def test_reporting_status(report):
    feeds = results({"20190331": 1, "20191031": 1}) | {
        "stock_basic": [listing_row(), listing_row(ts_code="silent")],
        "express": [{"end_date": "20190630"}, {"end_date": "20191231"}],
    }
    assert report("reporting_status", **feeds) == [
        (SECURITY, 2019, 3, date(2019, 9, 30), date(2019, 10, 31), 1, 2, 1),
        ("silent", None, None, None, None, None, 0, 0),
    ]


def income(end_date: str, ann_offset: int, amount: float, **fields) -> dict:
    return statement_feeds(
        end_date, amount, ["income"], ann_date=ymd(ann_offset), **fields
    )[0]


def test_point_in_time_fundamentals(report):
    q3_end, q4_end = "20190930", "20191231"
    assert report(
        "point_in_time_fundamentals",
        "trade_date income_end revenue net_assets",
        daily=[on(offset) for offset in (0, 1, 1, 2, 3, 4)],
        fin_statements=[
            income(*version)
            for version in (
                (q3_end, 0, 1),
                (q4_end, 1, 2),
                (q3_end, 2, 3),
                (q4_end, 3, NAN),
            )
        ],
    ) == [
        (day(0), None, None, None),
        (day(1), date(2019, 9, 30), 1, None),
        (day(2), day(-1), 2, None),
        (day(3), day(-1), 2, None),
        (day(4), day(-1), None, None),
    ]


def test_restatements(report):
    restated = [
        income("20191231", n, amount)
        for n, amount in ((2, -1), (0, -4), (0, 7), (3, NAN))
    ]
    reverted = [
        income("20190930", offset, amount) for offset, amount in enumerate((1, 2, 1))
    ]
    assert report(
        "find_restatements",
        where="measure = 'revenue'",
        fin_statements=restated + reverted,
    ) == [(SECURITY, day(-1), "revenue", day(0), day(2), -4, -1, 0.75, 3)]


def test_express_vs_actual(report):
    versions = [
        {"end_date": "20191231", "ann_date": ymd(1), "revenue": 5.0, "is_audit": None},
        {"end_date": "20191231", "ann_date": ymd(2), "revenue": 9.0, "is_audit": 1},
        {"end_date": "20200331"},
    ]
    assert report(
        "express_vs_actual",
        stock_basic=[listing_row()],
        fin_statements=statement_feeds("20191231", 4.0, ann_date=ymd(31)),
        express=versions,
    ) == [(SECURITY, 2019, 4, None, 30, 0.25, None)]


def test_forecast_accuracy(report):
    profits = {2015: -4, 2016: -2, 2017: 2, 2018: 1}
    bounds = {"ann_date": ymd(0), "p_change_min": 60.0, "p_change_max": 50.0}
    assert report(
        "forecast_accuracy",
        "end_date low_pct high_pct actual_pct outcome",
        fin_statements=[
            income(f"{year}1231", 0, profit) for year, profit in profits.items()
        ],
        forecast=[{"end_date": f"{year}1231", **bounds} for year in profits],
    ) == [
        (date(2015, 12, 31), 50, 60, None, "unknown"),
        (date(2016, 12, 31), 50, 60, 50, "within"),
        (date(2017, 12, 31), 50, 60, 200, "above"),
        (date(2018, 12, 31), 50, 60, -50, "below"),
    ]


def test_forecast_event_returns(report):
    closes = {0: 4.0, 11: 5.0, 12: 4.0, 13: 4.0, 14: 4.0, 15: 2.0}
    events = {10: "in time", 11: "too late", 12: None, 13: None}
    assert report(
        "forecast_event_returns",
        forecast=[
            {"ts_code": "a", "ann_date": ymd(n), "type": kind}
            for n, kind in events.items()
        ],
        **priced(a=closes),
    ) == [
        ("None", 1, 2, -0.1, 0),
        ("in time", 1, 1, 0.25, 1),
        ("in time", 5, 1, -0.5, 0),
    ]


def test_valuation_rank_history(report):
    history = [ratio_row(i // 2, pb) for i, pb in enumerate([2, 8, -1, 2, NAN, 4])]
    assert report(
        "valuation_rank_history",
        "bar_id pb_rate pb_rank ps_rank",
        valuation_history=[*history, ratio_row(0, 0, "alone")],
    ) == [
        (1, 1, 0.2, 0),
        (2, 4, 0.8, 0),
        (3, -0.5, 0, 0),
        (4, 1, 0.2, 0),
        (5, None, 1, 0),
        (6, 2, 0.6, 0),
        (7, None, 0, 0),
    ]


def test_derived_multiples(report):
    quotes = [on(offset, close=2.0, total_share=3.0) for offset in (0, 1, 121)]
    annual_rows = statement_feeds("20191231", -30_000.0, ann_date=ymd(0))
    assert report(
        "derive_multiples",
        "trade_date market_value fiscal_period pb pe",
        stock_basic=[listing_row()],
        daily=quotes,
        daily_basic=quotes,
        fin_statements=annual_rows
        + statement_feeds("20200331", 20_000.0, ann_date=ymd(120)),
    ) == [
        (day(0), 60_000, None, None, None),
        (day(1), 60_000, 4, -2, -2),
        (day(121), 60_000, 1, 3, None),
    ]


def test_value_screen(report):
    last_pb = {
        "dear": 3,
        "half": 1,
        "tie": 1,
        "flat": 2,
        "loss": 1,
        "gone": 1,
        "negative": -1,
    }
    delist_dates = {"gone": ymd(9), "tie": ymd(10)}
    profits = {code: -1.0 if code == "loss" else 1.0 for code in last_pb}
    assert report(
        "value_screen",
        "place security_id pb_rank pb_rate",
        as_of=day(9),
        stock_basic=[
            listing_row(ts_code=code, delist_date=delist_dates.get(code))
            for code in last_pb
        ],
        fin_statements=[
            r
            for c in last_pb
            for r in statement_feeds("20191231", profits[c], ts_code=c)
        ],
        valuation_history=[
            ratio_row(0, pb, code) for code in last_pb for pb in (2, 2, last_pb[code])
        ],
    ) == [
        (1, "half", 0, 0.5),
        (2, "tie", 0, 0.5),
        (3, "flat", 0, 1),
        (4, "dear", 1, 1.5),
    ]


def test_industry_relative_valuation(report):
    pbs = {"a": 1, "b": 2, "c": 2, "d": 6, "e": -1}
    assert report(
        "industry_relative_valuation",
        "trade_date security_id relative_pb peer_rank peer_count",
        index_basic=[
            {"ts_code": "I", "market": "SW"},
            {"ts_code": "J", "market": "CSI"},
        ],
        index_weight=index_snapshot_rows(1, **dict.fromkeys(pbs))
        + index_snapshot_rows(2, d=0)
        + index_snapshot_rows(1, "J", a=1),
        valuation_history=[
            ratio_row(n, pb, code) for code, pb in pbs.items() for n in (0, 1, 40)
        ],
    ) == [
        (day(1), "a", 0.5, 0, 4),
        (day(1), "b", 1, 1 / 3, 4),
        (day(1), "c", 1, 1 / 3, 4),
        (day(1), "d", 3, 1, 4),
        (day(40), "d", 1, 0, 1),
    ]


def test_quintile_returns(report):
    assert report(
        "valuation_quintile_returns",
        valuation_history=[
            ratio_row(0, 1, "a"),
            ratio_row(0, 1, "b"),
            ratio_row(0, 3, "c"),
            ratio_row(1, -1, "c"),
        ],
        **priced(
            a={0: 9.0, 30: 2.0, 31: 9.0, 59: 3.0},
            b={0: 2.0, 60: 4.0},
            c={0: 2.0, 31: 1.0},
        ),
    ) == [
        (day(0), 1, 1, 1, 1, 0.5),
        (day(0), 2, 1, 1, 0, None),
        (day(0), 4, 1, 3, 1, -0.5),
    ]


def test_factor_regression(report):
    """Ten securities fit the two-factor model exactly. Only nine have a return the next month."""
    exposures = {f"s{i}": (i, i % 3) for i in range(10)}
    closes = {
        code: {
            0: 1.0,
            31: 1.5 + 0.1 * size - 0.2 * value,
            **({60: 1.0} if size else {}),
        }
        for code, (size, value) in exposures.items()
    }
    observations = [
        (offset, code, *exposures[code]) for code in exposures for offset in (0, 31)
    ]
    assert report(
        "factor_regression",
        daily_basic=[
            on(n, ts_code=c, total_share=math.exp(size) / 1e4)
            for n, c, size, _ in observations
        ],
        valuation_history=[
            ratio_row(n, math.exp(-value), code) for n, code, _, value in observations
        ],
        **priced(**closes),
    ) == [(day(0), 10, 0.5, 0.1, -0.2, 1), (day(31), 9, None, None, None, None)]


def test_index_membership_periods(report):
    assert report(
        "index_member_spells",
        index_weight=index_snapshot_rows(0, a=1, b=1)
        + index_snapshot_rows(7, a=2)
        + index_snapshot_rows(9, a=NAN, b=0),
    ) == [
        ("I", "a", day(0), day(9), None, 3, None),
        ("I", "b", day(0), day(0), day(7), 1, 1),
        ("I", "b", day(9), day(9), None, 1, 0),
    ]


def test_index_turnover(report):
    weights = index_snapshot_rows(0, a=1, b=1) + index_snapshot_rows(1, a=0)
    weights += index_snapshot_rows(2, a=1, c=3) + index_snapshot_rows(3, a=2, c=6)
    assert report("index_turnover", index_weight=weights) == [
        ("I", day(2), day(0), 1, 1, 0.75),
        ("I", day(3), day(2), 0, 0, 0),
    ]


def test_index_concentration(report):
    typical_weights = index_snapshot_rows(
        0, y=5, z=5, zero=0, **dict.fromkeys("abcdefghij", 1)
    )
    extreme_weights = index_snapshot_rows(1, a=1e200, b=1e200) + index_snapshot_rows(
        2, a=1e-200, b=1e-200
    )
    assert report(
        "index_concentration",
        "trade_date member_count largest_id largest_share ten_largest_share effective_members",
        index_weight=typical_weights + extreme_weights,
    ) == [
        (day(0), 12, "y", 0.25, 0.9, 400 / 60),
        (day(1), 2, "a", 0.5, 1, 2),
        (day(2), 2, "a", 0.5, 1, 2),
    ]


def test_capped_weights(report):
    """Redistributing the excess weight of x pushes y over the cap as well."""
    weights = index_snapshot_rows(0, x=51, y=9, **dict.fromkeys("abcdefghij", 4))
    assert report(
        "capped_index_weights",
        "trade_date security_id weight_pct capped_pct",
        where="security_id IN ('a', 'x', 'y')",
        index_weight=weights
        + index_snapshot_rows(1, x=91, y=0, **dict.fromkeys("abcdefghi", 1)),
    ) == [
        (day(0), "a", 4, 8),
        (day(0), "x", 51, 10),
        (day(0), "y", 9, 10),
        (day(1), "a", 1, 10),
        (day(1), "x", 91, 10),
    ]


def test_index_returns(report):
    """Weights apply from the next day. A snapshot with no valid weights still supersedes the previous one."""
    assert report(
        "index_returns",
        index_weight=index_snapshot_rows(1, a=3, b=1)
        + index_snapshot_rows(2, b=1)
        + index_snapshot_rows(3, b=0),
        **price_feeds({"a": [1, 1, 2, 4, 8], "b": [1, 2, 1, 2, 4]}),
    ) == [("I", day(2), 2, 0.625, 1625), ("I", day(3), 1, 1, 3250)]


def test_index_money_flow(report):
    other_volumes = dict.fromkeys(("sell_lg_vol", "buy_elg_vol", "sell_elg_vol"), 1.0)
    flows = [
        on(offset, ts_code=code, buy_lg_vol=lots, close=2.0, **other_volumes)
        for code, lots in {"a": 4.0, "b": 0.0, "c": NAN}.items()
        for offset in (0, 1)
    ]
    assert report(
        "index_money_flow",
        index_weight=index_snapshot_rows(1, a=0, b=None, c=1),
        daily=flows,
        moneyflow=flows,
    ) == [("I", day(1), 2, 1, 400)]


def test_index_valuation(report):
    assert report(
        "index_valuation",
        index_weight=index_snapshot_rows(0, a=1, b=1, c=2)
        + index_snapshot_rows(1, a=1)
        + index_snapshot_rows(2, a=1),
        valuation_history=[
            ratio_row(0, 1, "a"),
            ratio_row(0, 3, "b"),
            ratio_row(0, -2, "c"),
            ratio_row(1, 6, "a"),
        ],
    ) == [("I", day(0), "pb", 2, 1.5, 0.5, 1), ("I", day(1), "pb", 1, 6, 1, 4)]


def test_backtest_value_portfolio(report):
    """The portfolio holds cash in January, a and b in February, only a in March (b has no price), then cash."""
    history = [ratio_row(n, 1, code) for code in "ab" for n in (30, 59)] + [
        ratio_row(60, 9, "a")
    ]
    closes_a = {30: 1.0, 31: 2.0, 40: 4.0, 59: 4.0, 60: 6.0, 91: 3.0}
    assert report(
        "backtest_value_portfolio",
        valuation_history=history,
        **priced(a=closes_a, b={31: 4.0, 40: 2.0}),
    ) == [
        (day(30), 0, 1, 0, 1),
        (day(31), 2, 1, 1, 2),
        (day(40), 2, 1.25, 0, 2.5),
        (day(59), 2, 1.25, 0, 2.5),
        (day(60), 1, 1.75, 2 / 7, 3.5),
        (day(91), 0, 0.875, 1, 1.75),
    ]
