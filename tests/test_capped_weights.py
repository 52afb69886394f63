"""Tests that partition size stays bounded as snapshots are added. All data is synthetic."""

import pytest

from equilake.analytics.index_composition import capped_index_weights
from tests.builders import max_partition_rows, values, weight


def test_caps_weights_with_bounded_partition_size(spark, land, task_limit):
    rows = [
        weight(f"{index}.IX", f"{member}.SZ", value=1.0 if member else 50.0)
        for index in range(300)
        for member in range(13)
    ]
    with task_limit(260):
        capped_df = capped_index_weights(spark, land(index_weight=rows).folder)
    assert max_partition_rows(capped_df) <= 520
    assert values(capped_df, "capped_pct") == pytest.approx([7.5] * 3600 + [10.0] * 300)
