import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from equilake.llm import anchors, queries, simhash
from tests.llm.texts import EDGE_CASE_TEXTS, collect_column, prose, shingles


def fingerprint(text: str | None) -> int:
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles(text, 3)], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(num_nodes: int, edges) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    labels = np.arange(num_nodes)
    for src, dst in edges:
        low, high = sorted(labels[[src, dst]])
        if low != high:
            labels[labels == high] = low
    return labels.tolist()


def cluster_by_brute_force(fingerprints: list[int], max_distance: int) -> list[int]:
    bits = np.array(fingerprints, np.uint64)
    return connected_components(
        len(bits), np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    )


def cluster_by_anchors(
    spark, fingerprints: list[int], *link_args: int
) -> tuple[list[int], int]:
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    edges = anchors.link_fingerprints(fingerprints_df, *link_args).collect()
    node_ids = {value: i for i, value in enumerate(signed)}
    return connected_components(
        len(signed), ([node_ids[endpoint] for endpoint in edge] for edge in edges)
    ), len(edges)


def flip_bits(value: int, bits) -> int:
    return value ^ sum(1 << bit for bit in bits)


def test_every_word_has_exactly_one_covering_anchor():
    assert [
        len(patterns) for patterns in anchors.error_patterns(anchors.COVERING_RADIUS)
    ] == [1] * 32
    assert [len(patterns) for patterns in anchors.error_patterns(2)] == [1] + [16] * 31


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_anchor_clusters_match_brute_force(spark, distance):
    rng = random.Random(distance)
    values = {0, 2**64 - 1, 2**63}
    for _ in range(1200):
        value = rng.getrandbits(64)
        values |= {
            value,
            flip_bits(value, rng.sample(range(64), rng.randint(1, distance + 1))),
        }
    assert cluster_by_anchors(spark, list(values), distance)[
        0
    ] == cluster_by_brute_force(list(values), distance)


def test_splitting_skewed_anchor_preserves_clusters(spark):
    rng = random.Random(5)
    values = list({rng.getrandbits(21) << 32 | 0xABCDEF for _ in range(1500)})
    expected = cluster_by_brute_force(values, 3)
    assert (
        cluster_by_anchors(spark, values, 3, 200)[0] == expected
        and 100 < len(set(expected)) < 1400
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    values = [
        flip_bits(0x0123456789ABCDEF, bits) for bits in combinations(range(64), 2)
    ]
    labels, num_edges = cluster_by_anchors(spark, values, 3)
    assert set(labels) == {0} and num_edges < 16 * len(values)


def test_edge_case_fingerprints_match_reference(documents):
    texts = [*EDGE_CASE_TEXTS, "Two WORDS", "a b c d", prose(1, 200_000)]
    actual = collect_column(documents(*texts), simhash.simhash("text"))
    assert [value % 2**64 for value in actual] == list(map(fingerprint, texts))


def test_sample_corpus_groups_match_brute_force(spark, sample_dir, sample_documents):
    doc_ids = list(sample_documents.doc_id)
    fingerprints = list(map(fingerprint, sample_documents.text))
    expected = [
        (doc_id, f"{value:016x}", doc_ids[root_index])
        for doc_id, value, root_index in zip(
            doc_ids, fingerprints, cluster_by_brute_force(fingerprints, 3)
        )
    ]
    assert (
        sorted(map(tuple, queries.simhash_groups(spark, sample_dir).collect()))
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = prose(1, 5000)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        *[(7, prose(2))] * 3,
        (7, prose(3)),
        (None, prose(4)),
        (9, ""),
        (8, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "first", F.lit(1)
    )
    actual = simhash.drop_near_duplicates(docs_df).collect()
    expected = [(*rows[i], 1) for i in (1, 3, 6, 7, 9)]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
