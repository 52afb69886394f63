import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from equilake.llm import calibration, queries, toxicity
from tests.llm.texts import (
    INSULTS,
    EDGE_CASE_TEXTS,
    collect_column,
    insulting,
    get_executed_plan,
    prose,
)


@pytest.fixture(scope="module")
def model():
    """Fit a toxicity model on examples with about 5% label noise."""
    texts = [(insulting if n % 5 == 0 else prose)(n, 40 + n) for n in range(400)]
    return toxicity.fit_examples(
        (t, (n % 5 == 0) != (n % 21 == 1)) for n, t in enumerate(texts)
    )


def test_only_toxic_text_compresses_better_with_toxic_dictionary(model):
    compressors = toxicity.Compressors(*model.dictionaries)
    assert compressors.savings(toxicity.normalise("kalo GRUMBIX! miru"))[0] >= 4
    assert compressors.savings(toxicity.normalise(prose(1000, 500))).max() <= 1


def test_classifies_unseen_texts(model, documents):
    texts = [
        *map(insulting, range(1000, 1030)),
        *map(prose, range(1030, 1060)),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = toxicity.score_toxicity(documents(*texts), model)
    assert collect_column(scored_df, "predicted") == [1] * 30 + [0] * (len(texts) - 30)
    assert all(0 <= score <= 1 for score in collect_column(scored_df, "score"))
    assert "Exchange" not in get_executed_plan(scored_df)


def test_detects_toxic_passage_at_end_of_long_text(model, documents):
    body = prose(1, 20_000)
    passage = " ".join(INSULTS * 4)
    scored_df = toxicity.score_toxicity(documents(body, f"{body} {passage}"), model)
    assert collect_column(scored_df, "predicted") == [0, 1]


def test_toxic_dictionary_excludes_rare_words_from_near_duplicates():
    near_duplicates = [(f"{insulting(0)} zyxwvut {n}", True) for n in range(50)]
    examples = [*near_duplicates, *((insulting(n), True) for n in range(1, 40))]
    fitted_model = toxicity.fit_examples(
        [*examples, *((prose(n), False) for n in range(40, 300))]
    )
    insult, rare_word = map(toxicity.anchor_words, (b" grumbix ", b" zyxwvut "))
    assert (
        insult in fitted_model.dictionaries.toxic
        and rare_word not in fitted_model.dictionaries.toxic
    )


@pytest.mark.parametrize("label", [None, 0, 7])
def test_predicts_non_toxic_without_positive_examples(documents, label):
    docs_df = documents(insulting(1), None, "", prose(2))
    fitted_model = toxicity.fit_toxicity(
        docs_df, docs_df.withColumn("toxic", F.lit(label).cast("int"))
    )
    assert (
        collect_column(toxicity.score_toxicity(docs_df, fitted_model), "predicted")
        == [0] * 4
    )


def test_sampling_respects_document_and_byte_limits(documents):
    texts_df = documents(*(f"{n:010}" for n in range(100))).toDF("key", "text")
    labels_df = texts_df.select("key", (F.col("key") % 2 == 1).alias("label"))
    assert (
        len(
            toxicity.sample_per_label(
                texts_df.union(texts_df), labels_df, 7, toxicity.SAMPLE_BYTES
            )
        )
        == 14
    )
    assert (
        len(
            toxicity.sample_per_label(
                texts_df, labels_df, toxicity.SAMPLE_DOCUMENTS, 35
            )
        )
        == 6
    )


def test_calibration_counts_each_labelled_text_once_regardless_of_sample_size(
    documents, monkeypatch
):
    histograms = []

    def calibrate_spy(histogram):
        histograms.append(histogram)
        return calibration.calibrate(histogram)

    monkeypatch.setattr(toxicity, "calibrate", calibrate_spy)
    texts = [
        *map(insulting, range(40)),
        *map(prose, range(40, 300)),
        *[prose(40)] * 150,
        None,
    ]
    docs_df = documents(*texts, insulting(999)).coalesce(2)
    labels_df = docs_df.where(F.col("doc_id") < len(texts)).select(
        F.col("doc_id").cast("int"), (F.col("doc_id") < 40).alias("toxic")
    )
    fitted_model = toxicity.fit_toxicity(
        docs_df, labels_df.union(labels_df), max_documents=30
    )
    single_pass_df = toxicity.fit_and_score(docs_df, labels_df, max_documents=30)

    label_counts = Counter(
        label for setting, _, label in histograms[0].elements() if setting == 0
    )
    assert label_counts == {True: 40, False: 260} and histograms[0] == histograms[1]
    assert collect_column(single_pass_df, "score") == collect_column(
        toxicity.score_toxicity(docs_df, fitted_model), "score"
    )
    assert collect_column(single_pass_df, "predicted") == [1] * 40 + [0] * 411 + [1]


@pytest.mark.parametrize("scale", [100, 10**9])
def test_calibrated_scores_match_observed_rates_at_any_scale(spark, scale):
    counts = {(0, False): 98, (0, True): 2, (200, False): 1, (200, True): 9}
    setting_indices = range(len(calibration.SETTINGS))
    histogram = Counter(
        {
            (i, *key): scale * count
            for i in setting_indices
            for key, count in counts.items()
        }
    )
    calibrator = calibration.calibrate(histogram)
    scores = [
        calibrator.probability(F.lit([value] * len(setting_indices)))
        for value in (0, 200)
    ]
    assert list(spark.range(1).select(*scores).first()) == pytest.approx(
        [0.02, 0.9], abs=1e-3
    )


def test_evidence_is_damped_sum_of_savings_above_each_threshold():
    savings = np.array([5, 3, -2, *[0] * 21], np.int16)
    evidence = dict(zip(calibration.SETTINGS, calibration.compute_evidence(savings)))
    # Expected values are 100 * ln(x), rounded, for x = 1 + 6, 1 + 4 / 2 and 1 + 1.
    assert [evidence[1, 0.0], evidence[2, 0.5], evidence[4, 0.0]] == [195, 110, 69]


def test_held_out_accuracy_and_precision_meet_thresholds(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.5)).all()
    holdout = scores[scores.held_out].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    assert (holdout.predicted == holdout.toxic).mean() >= 0.96
    assert holdout.toxic[holdout.predicted == 1].mean() >= 0.93
