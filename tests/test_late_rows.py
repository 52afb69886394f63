"""Tests for late-arriving rows with many securities or many duplicates. All codes are synthetic."""

import pytest

from equilake.quality.deliveries import report_late_rows
from tests.builders import day, max_partition_rows, values, ymd


def late_arriving_rows(code: str) -> list[dict]:
    return [
        {"ts_code": code, "trade_date": ymd(trade_day), "landed_on": day(landing_day)}
        for trade_day, landing_day in [(0, 0), (2, 2), (1, 3), (2, 5)]
    ]


def test_late_rows_report_has_bounded_partition_size(spark, land, task_limit):
    rows = [row for code in range(400) for row in late_arriving_rows(f"{code}.SZ")]
    with task_limit(100):
        late_df = report_late_rows(spark, land(daily=rows).folder)
    assert max_partition_rows(late_df) <= 100
    expected = [(day(2), "late", 2)] * 400 + [(day(2), "resent", 3)] * 400
    assert values(late_df, "mark_date", "kind", "days_late") == expected


@pytest.mark.parametrize("group_rows", [10, 1000])
def test_duplicate_rows_are_reported_once(spark, land, group_limit, group_rows):
    duplicates = [
        {**row, "src_seq": n} for n, row in enumerate(late_arriving_rows("a"))
    ] * 10
    with group_limit(group_rows):
        late_df = report_late_rows(
            spark, land(daily=duplicates + late_arriving_rows("b")).folder
        )
    assert values(late_df, "src_seq", "security_id", "kind") == [
        (2, "a", "late"),
        (3, "a", "resent"),
        (43, "b", "late"),
        (44, "b", "resent"),
    ]
