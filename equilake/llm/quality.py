"""Document quality rules evaluated as a short-circuit cascade.

A document is kept if no rule rejects it, so rule order only affects cost. For independent rules,
cost is lowest when they run in descending order of rejections per second (Hellerstein and
Stonebraker, 1993). Rejection rates and runtimes are measured on a sample.
"""

from __future__ import annotations

import string
import time
from collections import Counter
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.llm.columns import with_struct_fields
from equilake.llm.kernels import apply_to_each
from equilake.llm.sampling import hash_sample

REPEAT_WINDOW = 8

_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"


class TextMetrics(dict):
    """Metrics for one text, keyed by name, computed lazily and cached."""

    def __missing__(self, name: str) -> Any:
        self[name] = METRICS[name](self)
        return self[name]


def _make_char_counter(characters: bytes) -> Callable[[TextMetrics], int]:
    return lambda text: len(text["utf8"]) - len(
        text["utf8"].translate(None, characters)
    )


def _count_repeated_words(text: TextMetrics) -> int:
    """Count words covered by repeated windows, found by hash and verified by exact comparison."""
    words = text["words"]
    if len(words) <= REPEAT_WINDOW:
        return 0
    word_hashes = np.fromiter(map(hash, words), np.int64, len(words))
    window_hashes = np.convolve(word_hashes, 31 ** np.arange(REPEAT_WINDOW), "valid")
    sorted_hashes = np.sort(window_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    candidates = np.flatnonzero(np.isin(window_hashes, duplicate_hashes)).tolist()
    counts = Counter(
        tuple(words[start : start + REPEAT_WINDOW]) for start in candidates
    )
    starts = [
        start
        for start in candidates
        if counts[tuple(words[start : start + REPEAT_WINDOW])] > 1
    ]
    return int(np.minimum(np.diff([*starts, len(words)]), REPEAT_WINDOW).sum())


METRICS: dict[str, Callable[[TextMetrics], Any]] = {
    "utf8": lambda text: text["text"].encode(),
    "words": lambda text: text["utf8"].split(),
    "lines": lambda text: [line for line in text["utf8"].split(b"\n") if line.strip()],
    "n_words": lambda text: len(text["words"]),
    "n_lines": lambda text: len(text["lines"]),
    "n_spaces": _make_char_counter(_WHITE_SPACE),
    "word_chars": lambda text: len(text["text"]) - text["n_spaces"],
    "n_symbols": _make_char_counter(_SYMBOLS),
    "n_capitals": _make_char_counter(string.ascii_uppercase.encode()),
    "n_non_letters": _make_char_counter((string.digits + string.punctuation).encode()),
    "n_dup_lines": lambda text: text["n_lines"] - len(set(text["lines"])),
    "n_repeat_words": _count_repeated_words,
    "n_top_word": lambda text: max(Counter(text["words"]).values(), default=0),
    "n_stutters": lambda text: sum(map(bytes.__eq__, text["words"], text["words"][1:])),
}


class Rule(NamedTuple):
    """A named predicate that returns true if a document should be rejected."""

    name: str
    rejects: Callable[[TextMetrics], bool]


def _exceeds_percent(
    numerator: str, percent: int, denominator: str
) -> Callable[[TextMetrics], bool]:
    return lambda text: 100 * text[numerator] > percent * text[denominator]


MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

RULES = (
    Rule("few_words", lambda text: text["n_words"] < MIN_WORDS),
    Rule(
        "repeated_passages",
        _exceeds_percent("n_repeat_words", MAX_REPEAT_PERCENT, "n_words"),
    ),
    Rule("repeated_lines", _exceeds_percent("n_dup_lines", 50, "n_lines")),
    Rule("stuttering", _exceeds_percent("n_stutters", 30, "n_words")),
    Rule("one_word_dominates", _exceeds_percent("n_top_word", 35, "n_words")),
    Rule("symbols", _exceeds_percent("n_symbols", 20, "n_words")),
    Rule("capitals", _exceeds_percent("n_capitals", 40, "word_chars")),
    Rule("few_letters", _exceeds_percent("n_non_letters", 50, "word_chars")),
    Rule("short_words", lambda text: text["word_chars"] < 2 * text["n_words"]),
    Rule("long_words", lambda text: text["word_chars"] > 15 * text["n_words"]),
)


class RuleEstimate(NamedTuple):
    """A rule's average runtime per document and its rejection rate."""

    rule: Rule
    seconds: float
    rejection: float


def _compute_metrics(text: str, report: Sequence[str]) -> TextMetrics:
    metrics = TextMetrics(text=text)
    metrics.update({name: metrics[name] for name in report})
    return metrics


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
    text: str = "text",
    key: str = "doc_id",
) -> list[RuleEstimate]:
    """Profile the rules on about ``sample_size`` documents and rank them by rejections per second.

    Metrics in ``report`` are always computed, so they are excluded from rule costs. Rules that
    reject nothing are ordered cheapest first. Empty input preserves the given order.
    """

    def profile_rules(doc_text: str) -> list[tuple[float, int]]:
        base_metrics = _compute_metrics(doc_text, report)
        results = []
        for rule in rules:
            metrics = TextMetrics(base_metrics)
            start_time = time.perf_counter()
            rejected = rule.rejects(metrics)
            results.append((time.perf_counter() - start_time, int(rejected)))
        return results

    results = apply_to_each(
        profile_rules, text, "array<struct<seconds: double, rejected: int>>"
    )
    averages = (
        hash_sample(docs, key, sample_size)
        .select(F.posexplode(results).alias("place", "trial"))
        .groupBy("place")
        .agg(F.avg("trial.seconds"), F.avg("trial.rejected"))
    )
    rule_stats = {index: stats for index, *stats in averages.collect()}
    estimates = [
        RuleEstimate(rule, *rule_stats.get(index, (0.0, 0.0)))
        for index, rule in enumerate(rules)
    ]
    return sorted(
        estimates, key=lambda est: (-est.rejection / (est.seconds + 1e-9), est.seconds)
    )


def check_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Add the metrics named in ``report``, ``kept`` and ``rejected_by``, without a shuffle.

    Every document is evaluated in full; the sample only determines rule order. ``rejected_by`` is
    the first failing rule, so it can vary between runs if several fail. ``kept`` is deterministic.
    All counts are 0 for null or empty text, which the default rules reject as ``few_words``.
    """
    cascade = [
        est.rule for est in plan_cascade(docs, rules, report, sample_size, text, key)
    ]

    def evaluate_rules(doc_text: str) -> tuple:
        metrics = _compute_metrics(doc_text, report)
        reason = next((rule.name for rule in cascade if rule.rejects(metrics)), None)
        return (*(metrics[name] for name in report), reason is None, reason)

    fields = [
        *(f"{name}: long" for name in report),
        "kept: boolean",
        "rejected_by: string",
    ]
    return with_struct_fields(
        docs, apply_to_each(evaluate_rules, text, f"struct<{', '.join(fields)}>")
    )
