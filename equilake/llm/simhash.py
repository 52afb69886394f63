"""Near-duplicate detection using SimHash (Charikar, 2002)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilake.llm.anchors import link_fingerprints
from equilake.llm.columns import temp_column_name
from equilake.llm.kernels import apply_to_each
from equilake.llm.shingles import shingle_hashes
from equilake.operators.components import merge_components
from equilake.session import materialize

SEED = 42

_SHINGLES_PER_STEP = 65_535


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column as a long.

    A bit is set if it is set in more than half of the shingle hashes, counting duplicates.
    Nulls and texts with no words have fingerprint 0.
    """

    def compute_fingerprint(value: str) -> int:
        hashes = shingle_hashes(value, shingle_words, SEED)
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_STEP):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()

    return apply_to_each(compute_fingerprint, text, "long")


def _with_component_min(
    fingerprints: DataFrame, sort_key: Column, max_distance: int, block_size: int
) -> DataFrame:
    """Add ``first``, the minimum ``sort_key`` in each row's connected component.

    Fingerprints are deduplicated before comparison. The joins back to the input read materialized
    tables on both sides, so adaptive query execution can split skewed fingerprints and components.
    """
    fingerprints = materialize(fingerprints, "fingerprints")
    vertices = fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    vertices = materialize(vertices, "distinct-fingerprints")
    edges = link_fingerprints(vertices, max_distance, block_size)
    components = merge_components(
        vertices.withColumn("component", F.col("fingerprint")), edges
    )
    components = materialize(components, "groups")
    min_keys = materialize(
        components.groupBy("component").agg(F.min("own").alias("first")), "firsts"
    )
    resolved = components.join(min_keys, "component").select("fingerprint", "first")
    return fingerprints.join(resolved, "fingerprint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 2048,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Return ``doc_id`` (the key), ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and the component ID is the
    minimum key in the connected component. Texts with no words have fingerprint 0 and are linked
    as usual. Rows with null keys are linked too, but the ID is null only if all keys in the
    component are null.
    """
    fingerprints = docs.select(
        F.col(key).alias("doc_id"), simhash(text, shingle_words).alias("fingerprint")
    )
    grouped = _with_component_min(
        fingerprints, F.col("doc_id"), max_distance, block_size
    )
    return grouped.select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 2048,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Keep only the row with the minimum key in each of the ``near_duplicate_groups``.

    Null keys sort last, and ties are broken by a hash of the text. If several rows share both the
    key and the hash, only one is kept.
    """
    dedup_key = temp_column_name("identity")
    row_num = temp_column_name("place")
    docs = docs.withColumn(
        dedup_key, F.concat_ws(":", F.xxhash64(text), F.col(key).cast("string"))
    )
    fingerprints = docs.select(
        F.col(key).alias("doc_id"),
        dedup_key,
        simhash(text, shingle_words).alias("fingerprint"),
    )
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", dedup_key)
    grouped = _with_component_min(fingerprints, sort_key, max_distance, block_size)
    retained_keys = grouped.filter(
        F.col("first")[dedup_key] == F.col(dedup_key)
    ).select(dedup_key)
    # Spark drops duplicates map-side before this shuffle, and the join reuses its partitioning.
    dedup_window = Window.partitionBy(dedup_key).orderBy(dedup_key)
    return (
        docs.withColumn(row_num, F.row_number().over(dedup_window))
        .filter(F.col(row_num) == 1)
        .join(retained_keys.distinct(), dedup_key, "left_semi")
        .drop(dedup_key, row_num)
    )
