"""Tests for the shuffles and file layout of bar merges. All codes and prices are synthetic."""

from collections import Counter

import pytest

from equilake.jobs.corrected_bars import REQUIRED_FEEDS, CorrectedBars, to_bar_parts
from tests.builders import bar_feeds, day, values, ymd

CODES = [f"{code:02d}" for code in range(40)]


@pytest.fixture
def bars(spark, tmp_path):
    return CorrectedBars(spark, str(tmp_path))


@pytest.fixture
def merge(bars, land):
    def run(**rows):
        feeds = land(**rows)
        bars.merge(to_bar_parts({feed: feeds.usable(feed) for feed in REQUIRED_FEEDS}))

    return run


def test_merge_shuffles_existing_and_new_rows_once_each(bars, merge, monkeypatch):
    merge(**bar_feeds(ymd(0), ymd(1)))
    plans, original_stage = [], bars.table.stage

    def capture_plan_and_stage(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stage(df, *args)

    monkeypatch.setattr(bars.table, "stage", capture_plan_and_stage)
    merge(daily=[{"trade_date": ymd(1), "close": 2.0, "src_seq": 9}])
    assert [plan.count("Exchange ") for plan in plans] == [2]
    assert values(bars.read(), "close", "change_kind") == [
        (1.0, "unchanged"),
        (2.0, "updated"),
    ]


def test_merge_splits_large_partitions_and_deduplicates(
    bars, merge, task_limit, group_limit
):
    rows = [
        {"ts_code": code, "trade_date": ymd(n), "close": 1.0}
        for code in CODES
        for n in (0, 1)
    ]
    duplicates = [
        {**rows[0], "close": float(n), "src_seq": n} for n in range(200, 100, -1)
    ]
    with task_limit(100), group_limit(20):
        merge(**dict.fromkeys(REQUIRED_FEEDS, rows))
        merge(daily=[*duplicates, {**rows[2], "close": 3.0, "src_seq": 300}])
        merge()

    expected = {(code, day(n)): 1.0 for code in CODES for n in (0, 1)}
    expected |= {("00", day(0)): 200.0, ("01", day(0)): 3.0}
    actual = values(bars.read(), "security_id", "trade_date", "close")
    assert actual == [(*key, close) for key, close in expected.items()]
    files_per_day = Counter(path.split("/")[-2] for path in bars.read().inputFiles())
    assert len(files_per_day) == 2 and 1 < max(files_per_day.values()) <= 5
