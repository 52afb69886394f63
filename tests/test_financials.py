"""Tests for the quarterly financials and forecast load jobs."""

import math
from datetime import date

import pytest

from equilake.jobs import financials, forecasts, securities
from tests.builders import AS_OF, listing_row, statement_feeds, values

FINANCIAL_COLUMNS = ("fiscal_year", "fiscal_period", "status", "revenue", "net_profit")


@pytest.fixture
def load(land, warehouse):
    securities.run(land(stock_basic=[listing_row()]), warehouse, AS_OF)

    def run(job=financials, as_of=AS_OF, **rows):
        job.run(land(**rows), warehouse, as_of)
        return warehouse.read("financials" if job is financials else "forecasts")

    return run


def express(end_date, revenue=5.0, **overrides):
    return {"end_date": end_date, "revenue": revenue, "is_audit": 0, **overrides}


@pytest.mark.parametrize(
    ("flags", "winner"), [(["1", None, "0"], 1), (["1", "1"], 1), (["2", "10", "1"], 0)]
)
def test_statement_version_precedence(land, flags, winner):
    rows = [
        row
        for n, f in enumerate(flags)
        for row in statement_feeds("20200331", n, update_flag=f)
    ]
    result_df = financials.join_statements(
        land(fin_statements=rows).usable("fin_statements")
    )
    assert values(result_df, "revenue") == [winner]


def test_actual_replaces_preliminary_row_and_preserves_id(load):
    preliminary = [express("20191231"), express("20200331")]
    initial_df = load(express=preliminary)
    assert values(initial_df, *FINANCIAL_COLUMNS) == [
        (2019, 4, "F", 5.0, None),
        (2020, 1, "F", 5.0, None),
    ]

    updates = {
        "fin_statements": statement_feeds("20200331")
        + statement_feeds("20200630", feeds=["income"]),
        "express": [*preliminary, express("20191231", 6.0), express("20200630", 7.0)],
    }
    updated_df = load(**updates)
    assert values(updated_df, *FINANCIAL_COLUMNS) == [
        (2019, 4, "F", 5.0, None),
        (2020, 1, "A", 1.0, 1.0),
        (2020, 2, "F", 7.0, None),
    ]
    assert set(values(initial_df, "id", "fiscal_period")) < set(
        values(updated_df, "id", "fiscal_period")
    )
    assert len(set(values(updated_df, "id"))) == 3
    assert values(load(**updates)) == values(updated_df)


def test_skips_preliminary_reports_up_to_latest_stored_actual(load):
    load(fin_statements=statement_feeds("20200331"))
    assert values(
        load(express=[express("20191231"), express("20200331")]), "status"
    ) == ["A"]


def test_deduplicates_off_quarter_reports_by_fiscal_period(load):
    rows = statement_feeds("20200731", 20.0) + statement_feeds("20200630", 10.0)
    assert values(load(fin_statements=rows), *FINANCIAL_COLUMNS) == [
        (2020, 2, "A", 20.0, 20.0)
    ]
    updated_df = load(fin_statements=rows, express=[express("20200731")])
    assert values(updated_df, *FINANCIAL_COLUMNS) == [(2020, 2, "F", 5.0, None)]


def test_nan_overwrites_value_with_null_and_invalid_rows_are_skipped(load, warehouse):
    load(fin_statements=statement_feeds("20200331", 10.0))
    rows = statement_feeds("20200331", math.nan) + statement_feeds(
        "20200331", ann_date="soon"
    )
    stored_df = load(
        fin_statements=rows + statement_feeds("20200331", ts_code="unknown")
    )

    assert values(stored_df, "revenue", "published_on") == [(None, date(2020, 3, 31))]
    assert values(warehouse.quarantine("fin_statements").read(), "src_seq") == [4, 5, 6]


REVISION_ROWS = [
    {"ann_date": "20200110", "end_date": "20191231", "change_reason": "first"},
    {"ann_date": "20200120", "end_date": "20191231", "change_reason": "长" * 1025},
]


def test_single_run_loads_only_latest_forecast_without_truncation(load, warehouse):
    assert values(load(forecasts, forecast=REVISION_ROWS), "content") == ["长" * 1025]
    assert values(warehouse.report("forecasts_widths").read(), "char_count") == [1025]


def test_later_run_appends_revision_and_retains_original_forecast(load):
    load(forecasts, date(2020, 1, 15), forecast=REVISION_ROWS)
    late_row = {"ann_date": "20200110", "end_date": "20200331"}
    for _ in range(2):
        stored_df = load(forecasts, forecast=[*REVISION_ROWS, late_row])
        assert values(stored_df, "run_no", "fiscal_period", "seq") == [
            (1, 4, 0),
            (2, 4, 0),
        ]
