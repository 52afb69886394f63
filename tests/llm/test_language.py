import unicodedata
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from equilake.llm import language, queries
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_column,
    get_executed_plan,
    prose,
)


def count_ngrams(text: str) -> Counter:
    normalised = "".join(
        c if unicodedata.category(c)[0] in "LM" else " " for c in text.lower()
    )
    padded = [f" {word} " for word in normalised.split()]
    ngrams = (
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def top_ngrams(counts: Counter, limit: int) -> list[str]:
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:limit]


def reference_language_prediction(
    text: str | None, profiles: dict[str, list[str]]
) -> tuple[str, float]:
    if not any(map(str.isalpha, text or "")):
        return "und", 0.0
    doc_ngrams = top_ngrams(count_ngrams(text), language.DOCUMENT_NGRAMS)
    max_penalty = language.LANGUAGE_NGRAMS
    distance, lang = min(
        (
            sum(
                abs(profile.index(n) - rank) if n in profile else max_penalty
                for rank, n in enumerate(doc_ngrams)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, pytest.approx(1 - distance / (max_penalty * len(doc_ngrams)))


def learn_example_profiles(spark, examples: list[tuple[str | None, str | None]]):
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    return language.learn_profiles(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )


def test_predictions_match_brute_force(spark, documents):
    training = {lang: prose(1, 2000, lang) for lang in SYLLABLES}
    invalid_examples = [("zzz", None), (None, "north"), ("123", "digits")]
    profiles = learn_example_profiles(
        spark, [*((text, lang) for lang, text in training.items()), *invalid_examples]
    )
    expected_profiles = {
        lang: top_ngrams(count_ngrams(t), language.LANGUAGE_NGRAMS)
        for lang, t in training.items()
    }

    texts = [
        *EDGE_CASE_TEXTS,
        "привет",
        *(prose(n, n, lang) for lang in SYLLABLES for n in (2, 30, 900)),
    ]
    predictions_df = language.identify_language(documents(*texts), profiles)
    actual = collect_column(predictions_df, F.struct("lang_pred", "score"))
    assert list(map(tuple, actual)) == [
        reference_language_prediction(text, expected_profiles) for text in texts
    ]
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    text = prose(2, 400)
    characters = language.word_characters()
    expected = language.count_ngrams(text, characters)
    monkeypatch.setattr(language, "_STRETCH", 37)
    assert [*map(list, language.count_ngrams(text, characters))] == [
        *map(list, expected)
    ]


def test_ties_break_alphabetically_and_empty_profiles_predict_und(spark, documents):
    identical_profiles = learn_example_profiles(
        spark, [("same words", "b"), ("same words", "a")]
    )
    assert collect_column(
        language.identify_language(documents("same"), identical_profiles), "lang_pred"
    ) == ["a"]
    empty_profiles = learn_example_profiles(spark, [])
    assert collect_column(
        language.identify_language(documents("same"), empty_profiles), "lang_pred"
    ) == ["und"]


def test_held_out_accuracy_meets_threshold(spark, sample_dir, sample_documents):
    actual = (
        queries.document_languages(spark, sample_dir).toPandas().merge(sample_documents)
    )
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in actual.doc_id
    ]
    assert len(actual) == len(sample_documents) and actual.score.between(0, 1).all()
    assert (actual.lang_pred == actual.lang)[actual.held_out].mean() >= 0.98
