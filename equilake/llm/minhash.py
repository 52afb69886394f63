"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once into a bin, and each bin keeps its minimum hash (Li, Owen and Zhang,
2012). Empty bins are filled by optimal densification: each copies the first non-empty bin in its
own random probe order (Shrivastava, 2017). Only the lowest bits of each bin are stored, and the
similarity estimate corrects for chance collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.llm.columns import with_struct_fields, hex_digits, named_struct
from equilake.llm.kernels import apply_to_each, cache_per_worker
from equilake.llm.shingles import shingle_hashes

_EMPTY = np.iinfo(np.uint64).max


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a platform-independent 64-bit mixing function."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def probe_times(bins: int, seed: int) -> np.ndarray:
    """Return a ``[source, target]`` matrix of the attempt at which a target bin probes a source."""
    hashes = splitmix64(
        splitmix64(np.arange(1, bins * bins + 1, dtype=np.uint64)) + np.uint64(seed)
    )
    return hashes.reshape(bins, bins).argsort(axis=0).argsort(axis=0).astype(np.uint16)


@dataclass(frozen=True)
class MinHash:
    """MinHash settings. Fingerprints are only comparable if their settings match.

    With the defaults, a fingerprint takes 128 bytes and estimates the Jaccard similarity of two
    sets of five-word shingles with a worst-case standard error of about 0.035.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and the bins must fill whole longs"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text as a bit-packed array of longs.

        A text shorter than ``shingle_words`` is treated as one shingle. All texts without words,
        including nulls, share one fingerprint that is dissimilar to all others.
        """
        get_probe_ranks = cache_per_worker(probe_times, self.bins, self.seed)
        return apply_to_each(
            lambda doc_text: self._sketch(doc_text, get_probe_ranks()),
            text,
            "array<long>",
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints; null if either is null."""
        low_bit_mask = -1 if self.bits == 1 else (2**64 - 1) // (2**self.bits - 1)

        def count_mismatches(x: Column, y: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(x.bitwiseXOR(y), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(Column.bitwiseOR, shifted).bitwiseAND(low_bit_mask)
            )

        counts = F.zip_with(left, right, count_mismatches)
        mismatches = F.aggregate(counts, F.lit(0), lambda total, count: total + count)
        estimate = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    def _sketch(self, text: str, probe_ranks: np.ndarray) -> np.ndarray:
        hashes = shingle_hashes(text, self.shingle_words, self.seed)
        min_hashes = np.full(self.bins, _EMPTY, np.uint64)
        np.minimum.at(
            min_hashes, ((hashes >> 32) * self.bins >> 32).astype(np.intp), hashes
        )
        filled = np.flatnonzero(min_hashes != _EMPTY)
        if 0 < len(filled) < self.bins:
            empty = np.flatnonzero(min_hashes == _EMPTY)
            min_hashes[empty] = min_hashes[
                filled[probe_ranks[filled][:, empty].argmin(axis=0)]
            ]
        # Salt with the bin index so a copied hash collides independently of its source bin.
        low_bits = splitmix64(min_hashes + np.arange(self.bins, dtype=np.uint64)) & (
            2**self.bits - 1
        )
        lanes = low_bits.reshape(-1, 64 // self.bits) << np.arange(
            0, 64, self.bits, dtype=np.uint64
        )
        return np.bitwise_or.reduce(lanes, axis=1).view(np.int64)


def add_fingerprints(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    text: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of each text as column ``name``, without a shuffle."""
    return with_struct_fields(docs, named_struct(**{name: minhash.fingerprint(text)}))


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lower-case hex string."""
    return F.array_join(F.transform(fingerprint, hex_digits), "")
