"""Test that partition sizes stay bounded as securities are added. All data is synthetic."""

import pytest

from equilake.analytics.valuation import valuation_rank_history
from equilake.steps.scores import history_percent_rank
from tests.builders import day, max_partition_rows, values


def pb_history_rows(num_securities: int) -> list[dict]:
    return [
        {"security_id": f"{code}-SZ", "trade_date": day(n), "pb": pb}
        for code in range(num_securities)
        for n, pb in enumerate([4.0, None, 2.0, -1.0, 2.0])
    ]


@pytest.mark.parametrize("securities", [100, 600])
def test_rank_history_partition_size_is_bounded(spark, land, task_limit, securities):
    with task_limit(100):
        ranks_df = valuation_rank_history(
            spark, land(valuation_history=pb_history_rows(securities)).folder
        )
    assert max_partition_rows(ranks_df) <= 200
    expected_scores = [(2.0, 0.75), (None, 1.0), (1.0, 0.25), (-0.5, 0.0), (1.0, 0.25)]
    actual = values(ranks_df, "bar_id", "pb_rate", "pb_rank")
    assert [row[1:] for row in actual] == expected_scores * securities


def test_partition_size_is_bounded_with_oversized_group(
    spark, land, task_limit, group_limit
):
    long_history = [
        {"security_id": "long", "trade_date": day(0), "pb": float(n)} for n in range(65)
    ]
    with task_limit(100), group_limit(50):
        ranks_df = history_percent_rank(
            spark, land(valuation_history=pb_history_rows(600) + long_history).folder
        )
    assert max_partition_rows(ranks_df) <= 200
    expected = [0.75, 1.0, 0.25, 0.0, 0.25] * 600 + [n / 64 for n in range(65)]
    assert [rank for _, rank in values(ranks_df, "bar_id", "pb")] == expected
