"""Deterministic sampling for model fitting and cost estimation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELS = 2000


def in_fold(key: Column | str, n_folds: int, fold: int) -> Column:
    """Return whether ``crc32(string(key)) % n_folds`` equals ``fold``. False for null keys."""
    key = F.col(key) if isinstance(key, str) else key
    return (F.crc32(key.cast("string")) % n_folds).eqNullSafe(fold)


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample about ``size`` rows by hashing ``key``, or all rows if there are at most ``size``."""
    return df.filter(F.pmod(F.xxhash64(key), max(df.count(), 1)) < size)


def hash_sample_per_label(df: DataFrame, key: str, label: str, size: int) -> DataFrame:
    """Take a stratified hash sample of about ``size`` rows per non-null label.

    Raises ``ValueError`` if there are more than ``MAX_LABELS`` distinct labels.
    """
    df = df.filter(F.col(label).isNotNull())
    counts = df.groupBy(label).agg(F.count("*")).limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"Column {label} has more than {MAX_LABELS} different labels")
    if not counts:
        return df
    count_by_label = F.create_map(*(F.lit(value) for row in counts for value in row))
    return df.filter(F.pmod(F.xxhash64(key), count_by_label[F.col(label)]) < size)
