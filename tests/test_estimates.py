"""Tests comparing sketches, the market factor and peer search with brute-force results."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from equilake.analytics import comovement, peers, sketches
from equilake.analytics.series import daily_returns
from equilake.sources.feeds import Feeds
from tests.builders import day, price_feeds, values, weight
from tests.compare import view


def load_positive_ratios(feed_dir: str) -> pd.DataFrame:
    ratios = view("ratios", feed_dir)
    return ratios[(ratios.value > 0) & np.isfinite(ratios.value)]


def assert_quantiles(estimates: pd.DataFrame, ratios: pd.DataFrame, key: list[str]):
    groups = {
        name: np.sort(group.to_numpy()) for name, group in ratios.groupby(key).value
    }
    assert len(estimates) == len(groups)
    for name, row in estimates.set_index(key).iterrows():
        group, quantiles = groups[name], row.drop("value_count")
        levels = np.array([int(column[1:]) / 100 for column in quantiles.index])
        assert row.value_count == len(group)
        assert quantiles.is_monotonic_increasing and np.isin(quantiles, group).all()
        assert (
            np.searchsorted(group, quantiles, "left") / len(group) <= levels + 0.01
        ).all()
        assert (
            np.searchsorted(group, quantiles, "right") / len(group) >= levels - 0.01
        ).all()


@pytest.fixture(params=["damaged", "crowded"])
def history_dir(request, damaged_dir, land):
    if request.param == "damaged":
        return damaged_dir
    rng = random.Random(2)
    hot_key_rows = [
        {"trade_date": day(n % 40), "pb": rng.random(), "pe": n} for n in range(150_000)
    ]
    small_group_rows = [
        {"security_id": f"s{size}", "trade_date": day(100 + size), "ps": 1.0 + n}
        for size in range(1, 130)
        for n in range(size)
    ]
    return land(valuation_history=hot_key_rows + small_group_rows).folder


def test_valuation_bands_are_within_one_percent_rank_error(spark, history_dir):
    bands = sketches.approx_valuation_bands(spark, history_dir).toPandas()
    assert_quantiles(
        bands, load_positive_ratios(history_dir), ["security_id", "metric"]
    )


def test_market_quartiles_are_within_one_percent_rank_error(spark, history_dir):
    ratios = load_positive_ratios(history_dir)
    days = ratios.trade_date.astype(str)
    labelled = pd.concat(
        ratios.assign(period_label=label) for label in (days, days.str[:7], "all")
    )
    quartiles = sketches.approx_market_valuation(spark, history_dir).toPandas()
    assert_quantiles(quartiles, labelled, ["period_label", "metric"])


def test_approx_distinct_members_is_within_tolerance_and_ignores_duplicates(
    spark, land
):
    rows = [weight("wide", f"{n}.SZ", f"202{n % 2}0103") for n in range(60_000)]
    rows += [
        weight("odd", code, "09990101") for code in ("", "a.b", "a-b", "a.b ", None)
    ]
    baseline, with_duplicates = (
        values(
            sketches.approx_distinct_members(
                spark, land(index_weight=input_rows).folder
            )
        )
        for input_rows in (rows, rows[::-1] + rows)
    )
    assert baseline[:2] == [("odd", "0999", 4, 3), ("odd", "all", 4, 3)]
    assert [row[1] for row in baseline[2:]] == ["2020", "2021", "all"]
    assert all(
        estimate == pytest.approx(count, rel=0.05)
        for *_, count, estimate in baseline[2:]
    )
    assert with_duplicates == [
        (*key, 2 * count, estimate) for *key, count, estimate in baseline
    ]


def load_unit_vectors(feed_dir: str) -> pd.DataFrame:
    prices = view("prices", feed_dir)
    returns = prices.pivot(
        index="security_id", columns="trade_date", values="daily_return"
    )
    returns = returns[(returns.count(axis=1) >= 60) & (returns.nunique(axis=1) > 1)]
    centred = returns.sub(returns.mean(axis=1), axis=0).fillna(0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


def random_walk(seed: int, days: int = 80) -> list[float]:
    return list(np.exp(np.random.default_rng(seed).normal(0, 0.02, days).cumsum()))


@pytest.fixture
def few_securities(land):
    edge_cases = {
        "flat": [1.0] * 80,
        "short": random_walk(9, 60),
        "holes": [*random_walk(8), None, math.nan, 0.0, 1.0],
    }
    return land(
        **price_feeds(
            {
                "a": random_walk(1),
                "twin": random_walk(1),
                "b": random_walk(2),
                **edge_cases,
            }
        )
    )


def assert_loadings(feeds: Feeds, **options):
    vectors = load_unit_vectors(feeds.folder)
    expected = vectors @ np.linalg.svd(vectors, full_matrices=False)[2][0]
    expected *= np.sign(expected.sum())
    actual = comovement.factor_loadings(daily_returns(feeds), **options).toPandas()
    actual = actual.set_index("security_id").sort_index()
    assert list(actual.index) == list(expected.index)
    np.testing.assert_allclose(actual.loading, expected, atol=1e-8)
    np.testing.assert_allclose(actual.variance_share, (expected**2).mean())


def assert_peers(feeds: Feeds, tolerance: float, **options):
    vectors = load_unit_vectors(feeds.folder)
    similarity_matrix = vectors @ vectors.T
    k = min(5, len(vectors) - 1)
    actual = peers.find_nearest_peers(daily_returns(feeds), **options).toPandas()
    actual = actual.sort_values(["security_id", "place"])

    assert list(actual.security_id) == list(vectors.index.repeat(k))
    assert list(actual.place) == list(range(1, k + 1)) * len(vectors)
    assert not actual.duplicated(["security_id", "peer_id"]).any()
    assert (actual.security_id != actual.peer_id).all()
    assert (actual.groupby("security_id").similarity.diff().dropna() <= 0).all()
    expected = [
        similarity_matrix.at[pair] for pair in zip(actual.security_id, actual.peer_id)
    ]
    np.testing.assert_allclose(actual.similarity, expected, atol=1e-12)

    exact_top_k = np.sort(similarity_matrix.to_numpy() - 3 * np.eye(len(vectors)))[
        :, -k:
    ]
    assert exact_top_k.mean() - actual.similarity.mean() <= tolerance


def test_single_security_has_no_peers(spark, land):
    feeds = land(**price_feeds({"a": random_walk(1)}))
    assert peers.approx_correlated_peers(spark, feeds.folder).isEmpty()
