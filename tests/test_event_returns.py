"""Tests for post-announcement returns across many securities. All data is synthetic."""

import pytest

from equilake.analytics.earnings import event_returns
from equilake.analytics.series import priced_days
from tests.builders import day, max_partition_rows, price_feeds, values

CLOSES = [2.0**n for n in range(6)]
EVENT_SCHEMA = "security_id string, ann_date date"


def test_prices_and_returns_have_bounded_partition_size(spark, land, task_limit):
    codes = [str(code) for code in range(300)]
    events = spark.createDataFrame([(code, day(1)) for code in codes], EVENT_SCHEMA)
    with task_limit(140):
        prices = priced_days(land(**price_feeds(dict.fromkeys(codes, CLOSES))))
        returns = event_returns(events, prices)
    assert max_partition_rows(prices) <= 140 and max_partition_rows(returns) <= 80
    assert (
        values(returns, "horizon", "event_return")
        == [(1, 1.0)] * 300 + [(5, 31.0)] * 300
    )


@pytest.mark.parametrize("group_rows", [20, 1000])
def test_events_in_price_gaps_do_not_count_as_priced_days(
    spark, land, group_limit, group_rows
):
    feeds = land(
        **price_feeds({"a": [1.0, *[None] * 14, 3.0, 4.0, 5.0, 6.0, 7.0], "b": CLOSES})
    )
    announcements = [("a", day(n)) for n in (0, 1, 10, 11, 16, 20)]
    edge_cases = [("a", None), (None, day(1)), ("unpriced", day(1))]
    events = spark.createDataFrame(
        [*announcements, ("b", day(5)), *edge_cases], EVENT_SCHEMA
    )
    with group_limit(group_rows):
        returns = event_returns(events, priced_days(feeds))
    assert values(returns) == [
        ("a", day(1), 1, 2.0),
        ("a", day(1), 5, 6.0),
        ("a", day(10), 1, 2.0),
        ("a", day(10), 5, 6.0),
        ("a", day(16), 1, 4 / 3 - 1),
        ("b", day(5), 1, 1.0),
    ]
