"""Tests for index families and overlap on cases not covered by the sample feeds."""

import random

import numpy as np
import pytest

from equilake.analytics import index_similarity
from equilake.specs import sql_for
from tests.builders import values, weight
from tests.compare import assert_same_rows, run_sql


def index_weight_rows(indices: dict) -> list[dict]:
    return [
        weight(name, str(member))
        for name, members in indices.items()
        for member in members
    ]


def test_families_are_transitive_and_respect_similarity_threshold(spark, land):
    rng = random.Random(3)
    indices = {f"chain{n:02d}": range(n, n + 9) for n in range(30)}
    indices |= {
        "five": "abcde",
        "four": "abcd",
        "three": "abc",
        "alone": "z",
        "copy": "z",
    }
    for n in range(150):
        indices[f"random{n}"] = rng.sample(range(100, 116), rng.randint(7, 11))
    feed_dir = land(index_weight=index_weight_rows(indices)).folder

    families_df = index_similarity.index_families(spark, feed_dir)
    assert_same_rows(
        families_df.toArrow(), run_sql(sql_for("index_families"), feed_dir)
    )
    family_by_index = dict(values(families_df, "index_id", "family_id"))
    family_ids = [
        family_by_index[name] for name in ("chain29", "four", "three", "copy")
    ]
    assert family_ids == ["chain00", "five", "three", "alone"]


def test_overlap_is_counted_across_bundles_and_tiles(spark, land):
    indices = {
        "all": range(200),
        "copy": range(200),
        "upper": range(100, 300),
        "apart": "xy",
    }
    indices |= {f"small{n}": [0, n] for n in range(300)}
    feed_dir = land(index_weight=index_weight_rows(indices)).folder
    overlap_df = index_similarity.index_overlap(spark, feed_dir)
    assert_same_rows(overlap_df.toArrow(), run_sql(sql_for("index_overlap"), feed_dir))


def test_large_family_avoids_all_pairs_comparison(spark, land, monkeypatch):
    indices = {
        f"near{n}": [*range(n % 40), *range(n % 40 + 1, 40), -n - 1] for n in range(600)
    }
    candidate_counts = []
    original_verify = index_similarity._verified_links

    def count_and_verify(candidates, members):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, members)

    monkeypatch.setattr(index_similarity, "_verified_links", count_and_verify)
    families_df = index_similarity.index_families(
        spark, land(index_weight=index_weight_rows(indices)).folder
    )
    assert values(families_df, "family_size") == [600] * 600
    assert sum(candidate_counts) < 10 * 600
