import math

import pytest

from equilake.analytics.score_replay import replay_scores
from equilake.jobs import securities, valuation_scores
from equilake.operators.scoring import score_history
from equilake.sources.schemas import SCORES
from tests.builders import AS_OF, SECURITY, day, listing_row, values

# Case name -> (input series, oldest first; expected PB rate, PB rank, PS rate and PS rank).
CASES = {
    "lower median": ([1, 2, 3, 4], (2, 1, 2, 1)),
    "last value null": ([4, 2, 1, None], (0.5, 1, None, None)),
    "last value NaN": ([4, 2, 1, math.nan], (0.5, 1, None, None)),
    "nulls rank last": ([None, 4, None, 1, 2], (1, 0.25, 1, 0.25)),
    "nulls tie": ([1, None, 2, 4, None], (2, 0.75, None, None)),
    "negative latest": ([2, 4, -1], (-0.5, 0, -0.5, 0)),
    "nothing positive": ([-2, 0, -1], (None, None, None, None)),
    "nothing at all": ([None, None], (None, None, None, None)),
    "ties": ([1, 2, 3, 2, 2], (1, 0.25, 1, 0.25)),
    "one row": ([5], (1, 0, 1, 0)),
    "zero latest": ([-1, 2, 0], (0, 0.5, 0, 0.5)),
    "signed zeros tie": ([-0.0, 2, 0.0], (0, 0, 0, 0)),
    "infinity is a value": (
        [math.inf, 1, None, 2, math.inf],
        (math.inf, 0.5, math.inf, 0.5),
    ),
}
OUTPUT_COLUMNS = ("security_id", "pb_rate", "pb_rank", "ps_rate", "ps_rank")
EXPECTED = sorted((name, *scores) for name, (_, scores) in CASES.items())


@pytest.fixture
def history(land):
    rows = [
        {"security_id": name, "trade_date": day(-days_ago), "pb": value, "ps": value}
        for name, (series, _) in CASES.items()
        for days_ago, value in enumerate(reversed(series))
    ]
    return land(valuation_history=rows).valuation_history()


@pytest.mark.parametrize("limit", [3, 1000])
def test_score_history_returns_expected_scores(history, group_limit, limit):
    with group_limit(limit):
        assert values(score_history(history), *OUTPUT_COLUMNS) == EXPECTED


@pytest.mark.parametrize("limit", [3, 1000])
def test_replay_matches_current_scores_on_latest_date(history, group_limit, limit):
    with group_limit(limit):
        replayed_df = replay_scores(history)
        assert (
            values(
                replayed_df.filter(replayed_df.trade_date == day(0)), *OUTPUT_COLUMNS
            )
            == EXPECTED
        )


def test_any_ratio_can_be_forward_filled(history):
    scores_df = score_history(history, carry_forward=["ps"]).filter(
        "security_id = 'last value null'"
    )
    assert values(scores_df, "pb_rate", "ps_rate") == [(None, 0.5)]


def test_scoring_uses_single_shuffle(history, capsys):
    score_history(history).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_job_updates_and_clears_scores_without_inserting_rows(land, warehouse):
    duplicate_date_rows = [
        {"trade_date": day(0), "pb": 4.0},
        {"trade_date": day(0), "pb": 2.0, "bar_id": -1},
    ]
    unmatched_row = {"security_id": "unknown", "trade_date": day(0), "pb": 1.0}
    feeds = land(
        stock_basic=[listing_row(name="kept")],
        valuation_history=[*duplicate_date_rows, unmatched_row],
    )
    securities.run(feeds, warehouse, AS_OF)

    valuation_scores.run(feeds, warehouse, AS_OF)
    assert values(warehouse.read("securities"), "name", "pb_rate") == [("kept", 2.0)]
    assert values(warehouse.report("valuation_repeated_days").read()) == [
        (SECURITY, 1, day(0))
    ]

    valuation_scores.run(land(), warehouse, AS_OF)
    assert values(warehouse.read("securities"), *SCORES) == [(None,) * 8]
