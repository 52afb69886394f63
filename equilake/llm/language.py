"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters, ranked by frequency. Each
document is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.llm.columns import with_struct_fields
from equilake.llm.kernels import apply_to_each, cache_per_worker
from equilake.llm.sampling import hash_sample_per_label

UNDETERMINED = "und"

LANGUAGE_NGRAMS = 1000
DOCUMENT_NGRAMS = 300

_SPACE = ord(" ")
_CHARACTER_BITS = 21
_STRETCH = 1 << 20

# Maps each language to its n-grams, most frequent first, encoded as bit-packed code points.
Profiles = Mapping[str, Sequence[int]]


def word_characters() -> np.ndarray:
    """Build a lookup table that keeps letters and combining marks and maps the rest to a space."""
    code_points = range(sys.maxunicode + 1)
    mapped = (
        cp if unicodedata.category(chr(cp))[0] in "LM" else _SPACE for cp in code_points
    )
    return np.fromiter(mapped, np.int32)


def count_ngrams(text: str, char_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of the lower-cased, space-padded words, and their counts."""
    code_points = char_table[
        np.frombuffer(f" {text.lower()}  ".encode("utf-32-le"), "<u4")
    ]
    chunk_counts = []
    for start in range(0, len(code_points) - 2, _STRETCH):
        chunk = code_points[start : start + _STRETCH + 2].astype(np.int64)
        first = chunk[:-2]
        second = chunk[1:-1]
        third = chunk[2:]
        first_in_word = first != _SPACE
        second_in_word = second != _SPACE
        bigrams = first << _CHARACTER_BITS | second
        trigrams = bigrams << _CHARACTER_BITS | third
        ngrams = np.concatenate(
            [
                first[first_in_word],
                bigrams[first_in_word | second_in_word],
                trigrams[second_in_word],
            ]
        )
        chunk_counts.append(np.unique(ngrams, return_counts=True))
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse, counts).astype(np.int64)


def learn_profiles(
    docs: DataFrame,
    label: str = "lang",
    text: str = "text",
    key: str = "doc_id",
    sample_size: int = 2000,
) -> Profiles:
    """Fit a profile per language in column ``label``, using about ``sample_size`` documents each.

    Unlabelled rows are ignored. Frequency ties are broken by n-gram length, then by code points,
    both ascending.
    """
    get_char_table = cache_per_worker(word_characters)

    def count_doc_ngrams(doc_text: str) -> dict:
        return dict(zip(("ngram", "count"), count_ngrams(doc_text, get_char_table())))

    ngram_counts = apply_to_each(
        count_doc_ngrams, text, "struct<ngram: array<long>, count: array<long>>"
    )
    rank_window = Window.partitionBy("language").orderBy(F.desc("count"), "ngram")
    top_ngrams = (
        hash_sample_per_label(docs, key, label, sample_size)
        .select(F.col(label).alias("language"), F.inline(F.array(ngram_counts)))
        .select("language", F.inline(F.arrays_zip("ngram", "count")))
        .groupBy("language", "ngram")
        .agg(F.sum("count").alias("count"))
        .select("language", F.row_number().over(rank_window).alias("rank"), "ngram")
        .filter(F.col("rank") <= LANGUAGE_NGRAMS)
    )
    profiles: dict[str, list[int]] = {}
    for language, _, ngram in sorted(top_ngrams.collect()):
        profiles.setdefault(language, []).append(ngram)
    return profiles


class _NgramRanks:
    """Lookup table of each known n-gram's rank in each profile, with -1 for missing n-grams."""

    def __init__(self, profiles: Profiles):
        self.characters = word_characters()
        self.languages = sorted(profiles)
        # The last row is a sentinel for n-grams that appear in no profile.
        self.ngrams = np.unique(
            np.concatenate([*profiles.values(), [np.iinfo(np.int64).max]])
        )
        self.ranks = np.full((len(self.ngrams), len(self.languages)), -1, np.int16)
        for column, language in enumerate(self.languages):
            rows = np.searchsorted(self.ngrams, profiles[language])
            self.ranks[rows, column] = np.arange(len(rows))

    def nearest(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = count_ngrams(text, self.characters)
        profile = ngrams[np.argsort(-counts, kind="stable")[:DOCUMENT_NGRAMS]]
        rows = np.searchsorted(self.ngrams, profile)
        ranks = self.ranks[np.where(self.ngrams[rows] == profile, rows, -1)]
        rank_diffs = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(ranks < 0, LANGUAGE_NGRAMS, rank_diffs).sum(axis=0)
        best = distances.argmin()
        return self.languages[best], 1 - distances[best] / (
            LANGUAGE_NGRAMS * len(profile)
        )


def identify_language(
    docs: DataFrame, profiles: Profiles, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed from the full text without a shuffle.

    The score is 1 minus the out-of-place distance divided by its maximum, so text in an unknown
    script scores 0. Ties go to the language that sorts first. The result is ``und`` with score 0
    if the text is null or has no letters, or if there are no profiles.
    """
    get_ranks = cache_per_worker(_NgramRanks, dict(profiles))
    schema = "struct<lang_pred: string, score: double>"
    return with_struct_fields(
        docs,
        apply_to_each(lambda doc_text: get_ranks().nearest(doc_text), text, schema),
    )
