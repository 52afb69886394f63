import math
import random
from datetime import date
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from equilake.operators.batches import map_series
from equilake.operators.components import merge_components
from equilake.operators.incremental import split_date_ranges
from equilake.operators.ranking import lower_median, rank_within
from equilake.operators.revisions import deduplicate_by_arrival
from equilake.operators.skew import join_summary, assign_range_slices
from equilake.operators.tiles import (
    TILE,
    assign_tiles,
    ordered_pair,
    pairs_within_group,
)
from equilake.operators.upsert import update_columns, upsert_by_key
from equilake.session import SPLIT_SKEWED_JOINS, default_settings
from tests.builders import values


def test_upsert_overwrites_with_nulls_and_preserves_other_columns(spark):
    target_df = spark.createDataFrame(
        [(1, "a", 7), (2, "b", 8)], "k int, name string, score int"
    )
    updates_df = spark.createDataFrame([(2, None), (3, "c")], "k int, name string")
    upserted_df = upsert_by_key(target_df, updates_df, ["k"])
    assert values(upserted_df) == [(1, "a", 7), (2, None, 8), (3, "c", None)]
    assert values(update_columns(target_df, updates_df, ["k"])) == [
        (1, "a", 7),
        (2, None, 8),
    ]


def test_upsert_ignores_older_versions(spark):
    schema = "k int, version int, name string"
    target_df = spark.createDataFrame([(1, 5, "old"), (2, 5, "old")], schema)
    updates_df = spark.createDataFrame(
        [(1, 4, "new"), (2, 5, "new"), (3, 1, "new")], schema
    )
    upserted_df = upsert_by_key(target_df, updates_df, ["k"], version="version")
    assert values(upserted_df, "k", "name") == [(1, "old"), (2, "new"), (3, "new")]


def test_deduplication_keeps_latest_row_including_nulls(spark):
    rows = [(1, 2, None, 6.0), (1, 1, 3.0, 4.0), (1, 2, None, 6.0)]
    df = spark.createDataFrame(rows, "k int, src_seq bigint, a double, b double")
    assert values(deduplicate_by_arrival(df, ["k"])) == [(1, 2, None, 6.0)]


def test_date_ranges_cover_window_without_gaps_or_overlaps(spark):
    start, end = date(1990, 1, 1), date(2020, 1, 1)
    rows = [
        ("long", start, end),
        ("one", end, end),
        ("empty", end, start),
        ("open", None, end),
    ]
    windows_df = spark.createDataFrame(
        rows, "name string, first_day date, last_day date"
    )
    assert values(split_date_ranges(windows_df, 5000)) == [
        ("long", start, date(2003, 9, 9), 1),
        ("long", date(2003, 9, 10), date(2017, 5, 18), 2),
        ("long", date(2017, 5, 19), end, 3),
        ("one", end, end, 1),
    ]


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    edge_values = [None, math.inf, -math.inf, 0.0, -0.0, 1.0]
    hot_key_values = [
        rng.choice([*edge_values, rng.random(), rng.random()]) for _ in range(300)
    ]
    return {
        "hot": hot_key_values,
        "ties": [2.0] * 40,
        "small": edge_values,
        "single": [3.0],
        "blank": [None] * 30,
    }


def build_grouped_df(spark, groups):
    rows = [(name, value) for name, members in groups.items() for value in members]
    return spark.createDataFrame(rows, "name string, value double")


@pytest.mark.parametrize("limit", [20, 1000])
def test_ranks_match_brute_force_counts(spark, groups, group_limit, limit):
    with group_limit(limit):
        ranked_rows = rank_within(
            build_grouped_df(spark, groups), ["name"], ["value"]
        ).collect()
    assert len(ranked_rows) == sum(map(len, groups.values()))
    for row in ranked_rows:
        non_null_values = [value for value in groups[row.name] if value is not None]
        expected_below = sum(
            row.value is None or value < row.value for value in non_null_values
        )
        assert (row.rows_below, row.group_size) == (
            expected_below,
            len(groups[row.name]),
        )


@pytest.mark.parametrize("limit", [20, 1000])
def test_lower_medians_match_sort_based_reference(spark, groups, group_limit, limit):
    sorted_groups = {
        name: sorted(v for v in groups[name] if v is not None) for name in groups
    }
    with group_limit(limit):
        medians = dict(
            lower_median(build_grouped_df(spark, groups), ["name"], "value").collect()
        )
    assert medians == {
        name: members[(len(members) - 1) // 2]
        for name, members in sorted_groups.items()
        if members
    }


def test_range_slices_are_contiguous_and_bounded_in_size(spark, group_limit):
    with group_limit(1000):
        sliced_df = assign_range_slices(spark.range(10_000), "id")
    slices = values(sliced_df.groupBy("slice").agg(F.min("id"), F.max("id")))
    assert [low for _, low, _ in slices[1:]] == [high + 1 for _, _, high in slices[:-1]]
    assert max(high - low for _, low, high in slices) < 2000


def test_skew_join_splits_hot_key_before_aggregation_in_default_session(spark, capsys):
    spark = spark.newSession()
    spark.conf.unset(SPLIT_SKEWED_JOINS)
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "rand(1) AS v"
    )
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with default_settings(spark, skew_settings):
        joined_df = join_summary(skewed_df, skewed_df.groupBy("k").count(), ["k"])
        totals_df = joined_df.groupBy("k").sum("v", "count")
        assert totals_df.toArrow().num_rows == 40_001
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_tiling_generates_each_pair_exactly_once(spark):
    members = {"large": range(40), "pair": range(2), "single": range(1)}
    rows = [(name, item) for name, items in members.items() for item in items]
    items_df = spark.createDataFrame(rows, "name string, item int")

    expected = sorted(
        (name, *pair) for name in members for pair in combinations(members[name], 2)
    )
    pairs_df = pairs_within_group(items_df, "name", "item", block_size=5)
    assert values(pairs_df.select("name", *ordered_pair("first", "second"))) == expected
    tile_counts_df = (
        assign_tiles(items_df, "name", "item", 5).groupBy("name", *TILE).count()
    )
    assert max(values(tile_counts_df, "count")) <= 20


def test_connected_components_handle_long_chains_and_hubs(spark):
    edges = (
        [(n, n + 1) for n in range(59)] + [(100, n) for n in range(101, 130)] + [(7, 7)]
    )
    nodes = [*range(60), *range(100, 130), 200]
    labels_df = spark.createDataFrame(
        [(n, n) for n in nodes], "node int, component int"
    )
    merged_df = merge_components(
        labels_df, spark.createDataFrame(edges, "first int, second int")
    )
    components_df = merged_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert values(components_df, "nodes") == [
        list(range(60)),
        list(range(100, 130)),
        [200],
    ]


def test_map_series_passes_complete_sorted_series_to_pandas(spark):
    lengths = {
        f"s{n}": length for n, length in enumerate([1, 4, 4, 9, 2, 8, 3, 1, 12, 4] * 3)
    }
    rows = [(name, step) for name, length in lengths.items() for step in range(length)]

    def collect_steps(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.groupby("name", as_index=False).agg(steps=("step", list))

    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        series_df = spark.createDataFrame(rows[::-1], "name string, step int")
        result_df = map_series(
            series_df, "name", ["step"], collect_steps, "name string, steps array<int>"
        )
        assert values(result_df) == sorted(
            (name, list(range(n))) for name, n in lengths.items()
        )
