"""Approximate nearest-neighbour search over all securities, without comparing all pairs.

Securities are sorted by several keys that tend to place similar securities close together. Each
ordering is split into evenly sized blocks, and only securities within a block are compared. The
first pass uses random-hyperplane LSH keys (Charikar, 2002). Later passes group securities with
overlapping two-hop neighbourhoods, where better peers are most likely to be found (Dong, Charikar
and Li, 2011). The search stops when a pass brings negligible improvement. The cost of a pass per
security is constant, regardless of market size or the number of securities with identical returns.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equilake.analytics.comovement import MIN_RETURNS
from equilake.analytics.series import daily_returns
from equilake.operators.ranking import rank_within
from equilake.operators.skew import spread
from equilake.operators.vectors import ReturnVectors, unit_vectors
from equilake.session import materialize
from equilake.sources.feeds import Feeds
from equilake.sources.tables import empty_frame

PEER_COUNT = 5

ORDERS_PER_PASS = 6
BLOCK_SIZE = 128

# Convergence threshold: stop when a pass improves mean similarity by less than this.
MIN_GAIN = 0.003

# Hyperplane normals are random combinations of this many sampled return vectors, so they follow
# the directions of highest variance.
HYPERPLANE_SAMPLE_SIZE = 256
_KEY_BITS = 64
_HOPS = 2

_PAIR_SCHEMA = "security_id string, peer_id string, similarity double"


def _hyperplane_keys(vectors: ReturnVectors) -> DataFrame:
    """Compute each security's sort ``keys``: one 64-bit random-hyperplane hash per ordering."""
    sample = vectors.sample(HYPERPLANE_SAMPLE_SIZE, seed=1)
    centroid = sample.mean(axis=0)
    weights = np.random.default_rng(1).normal(
        size=(len(sample), ORDERS_PER_PASS * _KEY_BITS)
    )
    normals = (sample - centroid).T @ weights

    def hash_batch(batch: pa.RecordBatch, matrix: np.ndarray) -> pa.RecordBatch:
        keys = (
            np.packbits((matrix - centroid) @ normals > 0, axis=1)
            .view(">i8")
            .astype(np.int64)
        )
        return pa.record_batch(
            {"security_id": batch["security_id"], "keys": list(keys)}
        )

    return vectors.map(hash_batch, "security_id string, keys array<bigint>")


def _neighbourhood_keys(top_peers: DataFrame, seed: int) -> DataFrame:
    """Compute sort ``keys``: the MinHash of each security's two-hop, then one-hop neighbourhood."""
    orders = range(ORDERS_PER_PASS)
    edges = top_peers.select(
        "security_id", F.explode(F.array("security_id", "peer_id")).alias("near")
    )
    hashes = [
        F.array(F.xxhash64(F.lit(seed), F.lit(order), "near")) for order in orders
    ]
    neighbour_keys = edges.withColumn("keys", F.array(*hashes))
    for hop in range(1, _HOPS + 1):
        own_keys = F.max(F.when(F.col("near") == F.col("security_id"), F.col("keys")))
        next_keys = [
            F.array_prepend(own_keys[order], F.min(F.col("keys")[order][0]))
            for order in orders
        ]
        keys = neighbour_keys.groupBy("security_id").agg(
            F.array(*next_keys).alias("keys")
        )
        if hop < _HOPS:
            neighbour_keys = edges.join(
                materialize(keys, "reach").toDF("near", "keys"), "near"
            )
    return keys


def _compare_blocks(
    vectors: ReturnVectors, keys: DataFrame, top_k: int, block_size: int
) -> DataFrame:
    """Find each security's ``top_k`` most similar peers within its block of each ordering.

    A block contains at least ``block_size / 2`` securities, or else the whole market.
    """
    days = vectors.days

    def compare_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("security_id")
        ids = block["security_id"]
        matrix = unit_vectors(block, days)
        similarities = matrix @ matrix.T
        np.fill_diagonal(similarities, -np.inf)
        nearest = np.argsort(-similarities, axis=1, kind="stable")[
            :, : min(top_k, len(ids) - 1)
        ]
        rows = np.repeat(np.arange(len(ids)), nearest.shape[1])
        columns = nearest.ravel()
        pairs = [ids.take(rows), ids.take(columns), similarities[rows, columns]]
        return pa.table(pairs, ["security_id", "peer_id", "similarity"])

    sort_keys = keys.select("security_id", F.posexplode("keys").alias("order", "key"))
    ranked = rank_within(
        materialize(sort_keys, "sort-keys"), ["order"], ["key", "security_id"]
    )
    num_blocks = math.ceil(vectors.count / block_size)
    block_id = F.col("order").cast("long") * num_blocks + F.expr(
        f"rows_below * {num_blocks} DIV group_size"
    )
    members = (
        ranked.select("security_id", block_id.alias("block"))
        .join(vectors.series, "security_id")
        .transform(spread, "block")
    )
    return members.groupBy("block").applyInArrow(compare_block, _PAIR_SCHEMA)


def _keep_top_peers(pairs: DataFrame, top_k: int) -> DataFrame:
    rank_window = Window.partitionBy("security_id").orderBy(
        F.desc("similarity"), "peer_id"
    )
    return (
        pairs.repartition("security_id")
        .groupBy("security_id", "peer_id")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_k)
        .select("security_id", "place", "peer_id", "similarity")
    )


def find_nearest_peers(
    returns: DataFrame, top_k: int = PEER_COUNT, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find each security's approximate ``top_k`` nearest peers, with their exact ``similarity``."""
    if block_size < 2 * (top_k + 1):
        raise ValueError("Half a block must hold a security and all its peers")
    vectors = ReturnVectors.of(returns, MIN_RETURNS)
    top_peers = _keep_top_peers(empty_frame(returns.sparkSession, _PAIR_SCHEMA), top_k)
    if vectors.count < 2:
        return top_peers
    keys = _hyperplane_keys(vectors)
    previous_mean = -math.inf
    for iteration in count():
        candidates = _compare_blocks(vectors, keys, top_k, block_size)
        top_peers = materialize(
            _keep_top_peers(top_peers.drop("place").union(candidates), top_k), "peers"
        )
        (mean_similarity,) = top_peers.agg(
            F.avg(F.nanvl("similarity", F.lit(0.0)))
        ).first()
        if mean_similarity - previous_mean < MIN_GAIN:
            return top_peers
        keys = _neighbourhood_keys(top_peers, iteration)
        previous_mean = mean_similarity


def approx_correlated_peers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find each security's approximate top five peers by daily return correlation."""
    return find_nearest_peers(daily_returns(Feeds(spark, feed_dir)))
