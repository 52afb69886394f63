"""Toxicity classification based on compression distance.

One zstandard dictionary is trained for toxic text and one for ordinary (non-toxic) text. Each
document is split into short overlapping windows, which are compressed with both dictionaries. The
evidence is the number of bytes the toxic dictionary saves above a calibrated per-window threshold.

Toxic text consists mostly of ordinary words, so dictionaries optimised for compression ratio differ
mainly by noise. These are trained to discriminate instead: the toxic dictionary contains the words
that distinguish toxic text, and both contain the prefixes those words share with ordinary words, so
shared prefixes yield no savings. Words must be separated by spaces or punctuation.

Only the dictionaries are trained on a sample. The threshold is calibrated on all labelled texts, so
scores reflect the true base rate of toxic text regardless of corpus size.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import accumulate, chain, compress, takewhile
from typing import NamedTuple

import numpy as np
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.llm.bloom import BlockedBloom
from equilake.llm.calibration import (
    Calibration,
    TrialCounts,
    calibrate,
    count_trials_distributed,
    count_trials,
    compute_evidence,
)
from equilake.llm.columns import with_struct_fields, named_struct
from equilake.llm.kernels import apply_to_each, cache_per_worker
from equilake.llm.shingles import shingle_hashes
from equilake.session import materialize

WINDOW_BYTES, WINDOW_STEP = 120, 104
# zstandard skips matching near the end of the input, and stores a block raw unless it shrinks enough.
_PADDING = b"\2" * 24
_SEPARATOR = b"\1" * 8

MATCH_BYTES = 5
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_PAIR_HASHES = np.frombuffer(hashlib.shake_128().digest(4 << 16), "<u4")

# The toxic-to-ordinary frequency ratio that a word or stem must exceed to be a toxicity marker.
MIN_CONTRAST = 15
MAX_STEM_LENGTH = 24
DICTIONARY_WORDS = 5000
CONTEXT_WORDS = 3
FOLDS = 4

SAMPLE_DOCUMENTS, SAMPLE_BYTES = 3000, 8 << 20


class Example(NamedTuple):
    """A normalised training text, its distinct words from unseen contexts, and its label."""

    text: bytes
    new_words: bytes
    toxic: bool


class Dictionaries(NamedTuple):
    """The contents of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes


class ToxicityModel(NamedTuple):
    """The trained dictionaries and calibration required for scoring."""

    dictionaries: Dictionaries
    calibration: Calibration


def normalise(text: str) -> bytes:
    """Lowercase the text, pad both ends with a space, and replace ASCII punctuation with spaces."""
    return f" {text.lower()} ".encode().translate(_WORD_BYTES)


def anchor_words(text: bytes) -> bytes:
    """Replace each byte with a hash of the word prefix ending at that byte, before compression.

    This anchors compressor matches to the start of a word, so "ass" does not match inside "class".
    """
    data = np.frombuffer(text, np.uint8)
    sums = _PAIR_HASHES[data.astype(np.uint16) << 8 | np.roll(data, 1)].cumsum(
        dtype=np.uint32
    )
    spaces = np.flatnonzero(data == ord(" "))
    sums -= np.repeat(sums[spaces], np.diff(spaces, append=len(data)))
    return (sums * sums >> 24).astype(np.uint8).tobytes()


class Compressors:
    """A pair of zstandard compressors, one per dictionary."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self._toxic, self._ordinary = self._with(toxic), self._with(ordinary)

    @staticmethod
    def _with(content: bytes) -> zstandard.ZstdCompressor:
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY2,
            min_match=MATCH_BYTES,
            window_log=18,
            hash_log=17,
            chain_log=16,
            search_log=4,
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)

    def savings(self, text: bytes) -> np.ndarray:
        """Return the bytes saved by the toxic dictionary for each window of a normalised text."""
        text = anchor_words(text)
        starts = range(0, max(1, len(text) - WINDOW_BYTES + WINDOW_STEP), WINDOW_STEP)
        windows = [text[start : start + WINDOW_BYTES] + _PADDING for start in starts]
        ordinary_sizes, toxic_sizes = (
            np.fromiter(
                map(len, map(compressor.compress, windows)), np.int16, len(windows)
            )
            for compressor in (self._ordinary, self._toxic)
        )
        return ordinary_sizes - toxic_sizes


def _stems(word: bytes) -> list[bytes]:
    """Return a word's matchable prefixes, shortest first, up to the whole word or length limit."""
    padded = b" %s " % word
    return [
        padded[:end]
        for end in range(MATCH_BYTES, min(len(padded), MAX_STEM_LENGTH) + 1)
    ]


class _Vocabulary:
    """The document frequency of each word in one class."""

    def __init__(self, word_lists: Iterable[bytes]):
        self.counts = Counter(chain.from_iterable(map(bytes.split, word_lists)))
        self._spaced = sorted(b" %s " % word for word in self.counts)
        self._before = [
            0,
            *accumulate(self.counts[word[1:-1]] for word in self._spaced),
        ]

    def uses_of(self, stem: bytes) -> int:
        """Return the total count of the words that start with ``stem``."""
        start, end = (
            bisect_left(self._spaced, bound) for bound in (stem, stem + b"\xff")
        )
        return self._before[end] - self._before[start]


def _build_dictionary_content(stems: Iterable[bytes]) -> bytes:
    """Join distinct stems in reverse order, since matches near the end cost the fewest bits."""
    return (
        _SEPARATOR
        + b"\1".join(map(anchor_words, reversed(dict.fromkeys(stems))))
        + _SEPARATOR
    )


def train_dictionaries(examples: Sequence[Example]) -> Dictionaries:
    """Build the dictionaries from words that are overrepresented in toxic text.

    A word is selected only if the difference is statistically significant for one of its stems.
    """
    toxic_vocab, ordinary_vocab = (
        _Vocabulary(ex.new_words for ex in examples if ex.toxic == label)
        for label in (True, False)
    )
    odds = (toxic_vocab.counts.total() + 1) / (ordinary_vocab.counts.total() + 1)
    # Correct for multiple testing: more words produce larger log-likelihood ratios (LLR) by chance.
    llr_threshold = math.log(
        2 + sum(count > 1 for count in toxic_vocab.counts.values())
    )

    def is_overrepresented(n_toxic: int, n_ordinary: int) -> bool:
        return n_toxic > MIN_CONTRAST * odds * n_ordinary

    @cache
    def is_frequent(stem: bytes) -> bool:
        return toxic_vocab.uses_of(stem) * math.log(1 + 1 / odds) > llr_threshold

    @cache
    def is_marker(stem: bytes) -> bool:
        n_toxic = toxic_vocab.uses_of(stem)
        n_ordinary = ordinary_vocab.uses_of(stem)
        expected = (n_toxic + n_ordinary) / (1 + odds)
        llr = n_toxic * math.log(n_toxic / expected / odds) + n_ordinary * math.log(
            n_ordinary / expected or 1
        )
        return is_overrepresented(n_toxic, n_ordinary) and llr > llr_threshold

    marker_words = [
        word
        for word, count in toxic_vocab.counts.most_common()
        if is_overrepresented(count, ordinary_vocab.counts[word])
        and any(map(is_marker, takewhile(is_frequent, _stems(word))))
    ][:DICTIONARY_WORDS]
    ordinary_marker_counts = Counter()
    for word in marker_words:
        ordinary_marker_counts.update(
            dict.fromkeys(_stems(word), ordinary_vocab.counts[word])
        )

    def is_benign(stem: bytes) -> bool:
        """Check if ordinary words use the stem, treating a single use of a marker as noise."""
        return ordinary_vocab.uses_of(stem) - ordinary_marker_counts[stem] > is_marker(
            stem
        )

    benign_stems = (list(filter(is_benign, _stems(word))) for word in marker_words)
    shared = _build_dictionary_content(stems[-1] for stems in benign_stems if stems)
    return Dictionaries(
        _build_dictionary_content(_stems(word)[-1] for word in marker_words) + shared,
        shared,
    )


def _deduplicate_examples(rows: Iterable[tuple[str, bool]]) -> Iterator[Example]:
    """Yield texts whose shingles are mostly unseen, each with the words outside repeated shingles.

    Near-duplicates and shared passages would otherwise turn one document's rare words into markers.
    """
    texts = [(normalise(text), toxic) for text, toxic in rows]
    hashes_per_text = [
        shingle_hashes(text.decode(), CONTEXT_WORDS, 0) for text, _ in texts
    ]
    hashes = np.concatenate([*hashes_per_text, np.empty(0, np.uint64)])
    seen_before = np.ones(len(hashes), bool)
    seen_before[np.unique(hashes, return_index=True)[1]] = False
    end_offsets = np.cumsum(list(map(len, hashes_per_text)), dtype=int)
    for (text, toxic), seen in zip(texts, np.split(seen_before, end_offsets)):
        if 2 * seen.sum() < len(seen):
            is_new = ~np.convolve(seen, np.ones(CONTEXT_WORDS, bool))
            yield Example(
                text, b" ".join(dict.fromkeys(compress(text.split(), is_new))), toxic
            )


def _cross_validate(examples: Sequence[Example]) -> TrialCounts:
    """Return out-of-fold trial counts, scoring each fold with dictionaries trained on the rest."""
    counts = Counter()
    for fold in range(FOLDS):
        train_examples = [ex for i, ex in enumerate(examples) if i % FOLDS != fold]
        savings = Compressors(*train_dictionaries(train_examples)).savings
        held_out = examples[fold::FOLDS]
        counts += count_trials(
            (compute_evidence(savings(ex.text)), ex.toxic) for ex in held_out
        )
    return counts


def fit_examples(rows: Iterable[tuple[str, bool]]) -> ToxicityModel:
    """Train on (text, label) pairs and calibrate by cross-validation."""
    examples = list(_deduplicate_examples(rows))
    return ToxicityModel(
        train_dictionaries(examples), calibrate(_cross_validate(examples))
    )


def _isin_numbers(name: str, values: Iterable[int]) -> Column:
    """Build an ``isin`` predicate for thousands of numbers without one JVM call per value."""
    return F.expr(f"{name} IN ({', '.join(map(str, values)) or 'NULL'})").eqNullSafe(
        True
    )


def _prepare_inputs(
    docs: DataFrame, labels: DataFrame, text: str, key: str, label: str
) -> tuple[DataFrame, DataFrame]:
    """Return the texts as (``key``, ``text``) and valid labels as (``key``, boolean ``label``)."""
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    int_label = F.col(label).cast("int")
    valid_labels = labels.filter(F.col(key).isNotNull() & int_label.isin(0, 1)).select(
        F.col(key).try_cast(texts.schema["key"].dataType).alias("key"),
        (int_label == 1).alias("label"),
    )
    return texts, valid_labels


def sample_per_label(
    texts: DataFrame, valid_labels: DataFrame, max_documents: int, max_bytes: int
) -> list[tuple[str, bool]]:
    """Sample up to ``max_documents`` and ``max_bytes`` of text per boolean label, by key hash."""
    ordinary_keys, toxic_keys = (
        valid_labels.filter(F.col("label") == label)
        .distinct()
        .orderBy(F.xxhash64("key"))
        .limit(max_documents)
        for label in (False, True)
    )
    candidates = (
        texts.dropna()
        .join(F.broadcast(ordinary_keys.union(toxic_keys)), "key")
        .distinct()
    )
    hash_col = F.xxhash64("key", F.col("label").cast("int"), "text")
    candidates = materialize(candidates.withColumn("draw", hash_col), "examples")

    bytes_per_label, selected_hashes = Counter(), []
    sizes = candidates.select("draw", "label", F.octet_length("text")).orderBy("draw")
    for row_hash, label, size in sizes.limit(2 * max_documents).collect():
        if bytes_per_label[label] + size <= max_bytes:
            bytes_per_label[label] += size
            selected_hashes.append(row_hash)
    sample = candidates.filter(_isin_numbers("draw", selected_hashes))
    rows = sample.select("draw", F.make_valid_utf8("text"), "label").collect()
    return [(text, label) for _, text, label in sorted(rows)]


def _digest(normalised: bytes) -> int:
    return xxhash.xxh3_64_intdigest(normalised) >> 1


def _compute_evidence(text: str, dictionaries: Dictionaries) -> Column:
    """Return a struct of the ``evidence`` across all windows and a ``digest`` for deduplication."""
    get_compressors = cache_per_worker(Compressors, *dictionaries)

    def extract_features(value: str) -> tuple[np.ndarray, int]:
        normalised = normalise(value)
        return compute_evidence(get_compressors().savings(normalised)), _digest(
            normalised
        )

    return apply_to_each(
        extract_features, text, "struct<evidence: array<short>, digest: long>"
    )


def _calibrate_on_all_labels(
    evidence_df: DataFrame, valid_labels: DataFrame, examples: Sequence[Example]
) -> Calibration:
    """Calibrate on all labelled texts, counting duplicates once.

    The dictionaries overfit their training ``examples``, so those are scored by cross-validation.
    """
    is_example = _isin_numbers("digest", (_digest(ex.text) for ex in examples))
    # Deduplicate both sides before the join to avoid fan-out.
    unseen = (
        evidence_df.filter(~is_example).distinct().join(valid_labels.distinct(), "key")
    )
    return calibrate(
        _cross_validate(examples)
        + count_trials_distributed(unseen.drop("key").distinct())
    )


def _with_prediction(df: DataFrame, probability: Column) -> DataFrame:
    scored = with_struct_fields(df, named_struct(score=probability))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    max_bytes: int = SAMPLE_BYTES,
    text: str = "text",
    key: str = "doc_id",
    label: str = "toxic",
) -> ToxicityModel:
    """Train on at most ``max_documents`` and ``max_bytes`` per class, and calibrate on all labels.

    ``labels`` contains the key and a label: 1 for toxic, 0 for ordinary. Other labels, null keys
    and null texts are ignored. Without toxic examples, the model never predicts toxic.

    A Bloom filter selects the labelled texts map-side, so only their evidence is shuffled.
    """
    texts, valid_labels = _prepare_inputs(docs, labels, text, key, label)
    examples = list(
        _deduplicate_examples(
            sample_per_label(texts, valid_labels, max_documents, max_bytes)
        )
    )
    dictionaries = train_dictionaries(examples)
    labelled = (
        BlockedBloom.of(valid_labels, "key")
        .probe(texts.dropna(), "key", "hit")
        .filter("hit")
    )
    evidence_df = labelled.select(
        "key", F.inline(F.array(_compute_evidence("text", dictionaries)))
    )
    calibration = _calibrate_on_all_labels(
        materialize(evidence_df, "evidence"), valid_labels, examples
    )
    return ToxicityModel(dictionaries, calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (the toxicity probability) and ``predicted`` (1 if the score is at least 0.5).

    Scoring covers every window of the full text and requires no shuffle. Null or empty text gets
    the same score as any other text with no evidence.
    """
    evidence = _compute_evidence(text, model.dictionaries)["evidence"]
    return _with_prediction(docs, model.calibration.probability(evidence))


def fit_and_score(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    max_bytes: int = SAMPLE_BYTES,
    text: str = "text",
    key: str = "doc_id",
    label: str = "toxic",
) -> DataFrame:
    """Fit a model and return ``doc_id`` (the key), ``score`` and ``predicted`` for each row.

    The results match ``fit_toxicity`` followed by ``score_toxicity``, but a single compression
    pass computes the evidence for both calibration and scoring.
    """
    texts, valid_labels = _prepare_inputs(docs, labels, text, key, label)
    examples = list(
        _deduplicate_examples(
            sample_per_label(texts, valid_labels, max_documents, max_bytes)
        )
    )
    evidence_cols = F.inline(
        F.array(_compute_evidence("text", train_dictionaries(examples)))
    )
    has_text = F.col("text").isNotNull().alias("has_text")
    evidence_df = materialize(texts.select("key", has_text, evidence_cols), "evidence")
    calibration = _calibrate_on_all_labels(
        evidence_df.filter("has_text"), valid_labels, examples
    )
    scored = _with_prediction(evidence_df, calibration.probability(F.col("evidence")))
    return scored.select(F.col("key").alias("doc_id"), "score", "predicted")
