"""Tests that evaluate the models on held-out data."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from equilake.catalog import discover_reports
from equilake.functions.units import FLOW_COLUMNS
from equilake.models import anomalies, earnings, prices, styles, topics
from equilake.specs import PACKAGE
from tests.builders import day, listing_row, price_feeds, statement_feeds, values, ymd
from tests.compare import view

REPORTS_WITHOUT_SQL = {
    name: report
    for name, report in discover_reports().items()
    if not any(PACKAGE.glob(f"*/sql/{name}.sql"))
}


def roc_auc(predictions: pd.DataFrame) -> float:
    assert predictions.probability.between(0, 1).all()
    ranks = predictions.probability.rank()[predictions.label == 1]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(predictions) - len(ranks))


def sorted_rows(df: pd.DataFrame, *columns: str) -> list[tuple]:
    return sorted(df[list(columns)].itertuples(index=False, name=None))


@pytest.mark.parametrize(
    "name", [n for n in REPORTS_WITHOUT_SQL if n.startswith(("predict", "classify"))]
)
def test_models_return_finite_outputs_for_corrupted_feeds(spark, damaged_dir, name):
    result = REPORTS_WITHOUT_SQL[name](spark, damaged_dir).toPandas()
    assert len(result) and np.isfinite(result.select_dtypes("number")).all(axis=None)


@pytest.mark.parametrize(("feeds", "bar"), [("sample_dir", 0.75), ("large_dir", 0.85)])
def test_forecast_direction_classifier_meets_auc_threshold(spark, request, feeds, bar):
    predictions = earnings.classify_forecast_direction(
        spark, request.getfixturevalue(feeds)
    )
    assert roc_auc(predictions.toPandas()) >= bar


def test_classifier_scores_full_text_without_label_leakage(spark, land):
    def make_forecast(year, forecast_type, reason):
        return {
            "ann_date": f"{year}0110",
            "type": forecast_type,
            "change_reason": reason,
            "ts_code": None,
        }

    # Synthetic reasons: "orders grew" and "orders fell".
    train_rows = [
        make_forecast(2023, "预增", "订单增长"),
        make_forecast(2023, "首亏", "订单下滑"),
    ] * 10
    padding = "。" * 3000
    holdout = [
        ("预增", "订单增长"),
        ("预减", "订单增长"),
        ("扭亏", ""),
        ("续盈", "x"),
        ("预增", None),
    ]
    holdout += [("略减", padding + "增长"), ("略减", padding + "下滑")]
    feed_dir = land(
        forecast=train_rows + [make_forecast(2024, *row) for row in holdout]
    ).folder

    predictions = earnings.classify_forecast_direction(spark, feed_dir)
    assert values(predictions, "src_seq", "label") == [
        (21, 1),
        (22, 0),
        (23, 1),
        (26, 0),
        (27, 0),
    ]
    probs = dict(values(predictions, "src_seq", "probability"))
    assert probs[21] == probs[22] > probs[23] and probs[26] > probs[27]


def test_predicts_annual_loss_from_half_year_results(spark, large_dir):
    predictions = earnings.predict_annual_loss(spark, large_dir).toPandas()
    assert roc_auc(predictions) >= 0.85

    actuals = view("financials", large_dir).query(
        "status == 'A' and fiscal_year >= 2022"
    )
    key = ["security_id", "fiscal_year"]
    profits = actuals.pivot(index=key, columns="fiscal_period", values="net_profit")[
        [2, 4]
    ]
    expected = (profits[np.isfinite(profits).all(axis=1)][4] < 0).reset_index(
        name="label"
    )
    assert sorted_rows(predictions, *key, "label") == sorted_rows(
        expected, *key, "label"
    )


def test_loss_probability_has_no_lookahead_bias(spark, land):
    def predict_loss_probability(outcome):
        annual_values = {2018: 2.0, 2019: -1.0, 2020: 3.0, 2021: -2.0}
        profits = {
            f"{year}{end}": annual_values[year]
            for year in annual_values
            for end in ("0630", "1231")
        }
        profits |= {
            "20220630": 1.0,
            "20220930": outcome,
            "20221231": outcome,
            "20230630": outcome,
        }
        rows = [
            row
            for end, profit in profits.items()
            for row in statement_feeds(end, profit)
        ]
        feed_dir = land(stock_basic=[listing_row()], fin_statements=rows).folder
        return values(earnings.predict_annual_loss(spark, feed_dir), "probability")

    assert predict_loss_probability(9.0) == pytest.approx(
        predict_loss_probability(-9.0)
    )


def test_volatility_falls_back_to_previous_month_without_training_data(spark, land):
    feed_dir = land(**price_feeds({"a": [1.0, 2.0] * 45})).folder
    predictions = prices.predict_volatility(
        spark, feed_dir, scored_from=date(2020, 1, 1)
    )
    february, march = values(predictions, "month_start", "volatility", "predicted")
    assert march[2] == pytest.approx(february[1])


@pytest.mark.parametrize("feeds", ["sample_dir", "large_dir", "damaged_dir"])
def test_style_clusters_are_compact(spark, request, feeds):
    clusters = styles.cluster_securities(
        spark, request.getfixturevalue(feeds)
    ).toPandas()
    features = clusters[list(styles.STYLE_FEATURES)]
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(clusters.cluster_no).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(clusters)), centroids.index.get_indexer(clusters.cluster_no)
    ]

    assert set(clusters.cluster_no) <= set(range(8))
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.45 * (scaled.to_numpy() ** 2).sum()


def test_securities_with_identical_prices_share_a_cluster(spark, land):
    stable = [1.0, 1.01] * 40
    volatile = [1.0, 2.0] * 40
    feed_dir = land(
        **price_feeds({"a": stable, "b": stable, "c": volatile, "short": volatile[:60]})
    ).folder
    clusters = dict(
        values(styles.cluster_securities(spark, feed_dir), "security_id", "cluster_no")
    )
    assert (
        clusters.keys() == {"a", "b", "c"}
        and clusters["a"] == clusters["b"] != clusters["c"]
    )


def test_detects_anomalies_against_per_security_baseline(spark, land):
    rng, rows = np.random.default_rng(5), []
    volume_overrides = {("wild", 60): 9000.0, ("wild", 61): math.nan}
    for code, amplitude in (("calm", 0.005), ("wild", 0.1), ("frozen", 0.0)):
        log_returns = rng.uniform(-amplitude, amplitude, 100)
        log_returns[50] = 0.08
        for n, close in enumerate(np.exp(log_returns.cumsum())):
            flows = dict.fromkeys(FLOW_COLUMNS.values(), 10.0)
            flows["buy_lg_vol"] = (
                90.0 if (code, n) == ("wild", 70) else rng.uniform(9, 11)
            )
            vol = volume_overrides.get((code, n), rng.uniform(8, 12))
            quote = {"close": close, "vol": vol, "adj_factor": 1.0, "float_share": 5.0}
            rows.append({"ts_code": code, "trade_date": ymd(n), **quote, **flows})
    feeds = land(daily=rows, adj_factor=rows, daily_basic=rows, moneyflow=rows)

    anomalies_df = anomalies.detect_unusual_trading(spark, feeds.folder)
    assert values(anomalies_df, "security_id", "trade_date", "signal") == [
        ("calm", day(50), "return"),
        ("wild", day(60), "turnover"),
        ("wild", day(70), "flow"),
    ]


def test_extracts_injected_causes_and_ignores_boilerplate(spark, land):
    # Synthetic reasons: a boilerplate disclaimer plus clauses made of a prefix, cause and outcome.
    prefixes = ["", "本期", "今年以来", "公司"]
    causes = ["原料价格", "出口订单数量", "汇兑损益"]
    outcomes = ["大幅上升", "有所下降", "保持稳定", "超出预期"]
    rng, rows, injected = random.Random(6), [], []
    for period, end_date in ((2, "20200630"), (4, "20201231")):
        for cause in rng.choices(causes, weights=[period, 3, 2], k=120):
            clause = f"{rng.choice(prefixes)}{cause}{rng.choice(outcomes)}"
            reason = f"以上数据未经审计。{'-' * 2000}{clause}，约3.5%。{clause}"
            rows.append(
                {"ann_date": "20200101", "end_date": end_date, "change_reason": reason}
            )
            injected.append((period, cause))
    no_cause_rows = [
        {**rows[0], "change_reason": text} for text in (None, "", "n/a", "长" * 50_000)
    ]

    topics_df = topics.forecast_reason_topics(
        spark, land(forecast=rows + no_cause_rows).folder
    )
    assert values(
        topics_df, "fiscal_period", "cause", "forecast_count", "weight"
    ) == sorted(
        (*key, injected.count(key), injected.count(key) / 120) for key in set(injected)
    )


# Synthetic causes and phrase templates.
LONG_CAUSE = "华东地区新建生产基地二期工程设备调试"
VERY_LONG_CAUSE = "".join(map(chr, range(0x5000, 0x5046)))
OUTCOME_PHRASES = ["大幅上升", "有所下降", "保持稳定", "超出预期"]
PHRASE_TEMPLATES = {
    "clause initial": ("{0}{verdict}", ["原料价格", "出口订单数量", "汇兑损益"]),
    "long": ("{opening}{0}{verdict}", [LONG_CAUSE, VERY_LONG_CAUSE, "汇兑损益"]),
    "mixed scripts": ("{opening}{0}{verdict}", ["5G订单", "LED订单", "PVC订单"]),
    "two in a clause": (
        "{opening}{0}以及{1}{verdict}",
        ["原料价格", "出口数量", "汇兑损益", "运费"],
    ),
}


@pytest.mark.parametrize("wording", PHRASE_TEMPLATES)
def test_extracts_complete_causes_at_any_position(spark, land, wording):
    (template, causes), rng, rows = PHRASE_TEMPLATES[wording], random.Random(7), []
    for _ in range(300):
        parts = {
            "opening": rng.choice(["", "本期", "今年以来"]),
            "verdict": rng.choice(OUTCOME_PHRASES),
        }
        clause = template.format(*rng.sample(causes, 2), **parts)
        reason = f"{clause}，幅度约{rng.randint(1, 99)}.5%。Figures are unaudited"
        rows.append(
            {"ann_date": "20200101", "end_date": "20191231", "change_reason": reason}
        )

    topics_df = topics.forecast_reason_topics(spark, land(forecast=rows).folder)
    assert dict(values(topics_df, "cause", "forecast_count")) == {
        cause: sum(cause in row["change_reason"] for row in rows) for cause in causes
    }


def test_fixed_clause_is_a_cause_only_if_correlated_with_forecast_direction(
    spark, land
):
    # Synthetic reasons with fixed wording for each forecast type.
    reasons = {"预减": "原料价格大幅上升", "预增": "新厂投产"}
    rows = [
        {
            "ann_date": "20200101",
            "end_date": "20191231",
            "type": forecast_type,
            "change_reason": text,
        }
        for forecast_type, reason in reasons.items()
        for text in [f"{reason}。以上数据未经审计。"] * 50
    ]
    topics_df = topics.forecast_reason_topics(spark, land(forecast=rows).folder)
    assert dict(values(topics_df, "cause", "weight")) == dict.fromkeys(
        reasons.values(), 0.5
    )
