"""Link 64-bit fingerprints by Hamming distance using anchor points (Afrati et al., 2014).

Anchors are the codewords of a covering code. A fingerprint's home anchor is the one that covers
it, and it probes every anchor within the covering radius plus the threshold. By the triangle
inequality, it is compared with every fingerprint within the threshold at the latter's home anchor.

A code over all 64 bits would need about ten thousand probes per fingerprint. However, two
fingerprints at distance ``d`` differ by at most ``d // 2`` bits in one half, so each half is covered
separately by the perfect 31-bit Hamming code of radius 1. At distance 3, that takes 16 probes per
half across 2 ** 26 anchors. Candidate pairs at an anchor are compared on all 64 bits.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.operators.batches import map_series
from equilake.session import materialize

CODE_BITS, CHECK_BITS, COVERING_RADIUS = 31, 5, 1
MAX_DISTANCE = 7

_HOME_ROWS_PER_BATCH = 256


def error_patterns(radius: int) -> list[list[int]]:
    """Return, for each syndrome, the XOR masks of up to ``radius`` bits that yield a codeword."""
    patterns = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(CODE_BITS), weight):
            syndrome = reduce(xor, (bit + 1 for bit in bits), 0)
            patterns[syndrome].append(sum(1 << bit for bit in bits))
    return patterns


def _syndrome(half: Column) -> Column:
    def parity_bit(position: int) -> Column:
        mask = sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> position & 1)
        return F.shiftleft(F.bit_count(half.bitwiseAND(mask)) % 2, position)

    return reduce(Column.bitwiseOR, map(parity_bit, range(CHECK_BITS)))


def _split_fingerprint(fingerprint: Column) -> Column:
    """Extract 31 bits from each half, tagging the upper half to avoid anchor collisions."""
    low, high = (
        F.shiftright(fingerprint, shift).bitwiseAND((1 << CODE_BITS) - 1)
        for shift in (0, 32)
    )
    return F.array(low, high + (1 << CODE_BITS))


def explode_anchors(halves: DataFrame, threshold: int) -> DataFrame:
    """Emit one row per ``anchor`` near each ``half``; ``home`` flags the covering anchor."""
    patterns = error_patterns(COVERING_RADIUS + threshold)
    patterns_sql = ", ".join(
        f"array({', '.join(map(str, masks))})" for masks in patterns
    )
    flips = F.expr(f"array({patterns_sql})")[_syndrome(F.col("half"))]
    return (
        halves.withColumn("flips", F.explode(flips))
        .withColumn("anchor", F.col("half").bitwiseXOR(F.col("flips")))
        .withColumn("home", F.bit_count("flips") <= COVERING_RADIUS)
        .drop("half", "flips")
    )


def _find_skewed_anchors(
    halves: DataFrame, threshold: int, block_size: int
) -> DataFrame:
    """Return the number of home-row and probe-row blocks needed for each skewed anchor.

    Only a fixed number of distinct halves lie near an anchor (497 at distance 3), so halves that
    occur once cannot cause skew and are excluded from the counts.
    """
    duplicate_halves = halves.groupBy("half").count().where("count > 1")
    home_count = F.sum(F.when(F.col("home"), F.col("count")))
    block_counts = (
        explode_anchors(duplicate_halves, threshold)
        .groupBy("anchor")
        .agg(
            F.ceil(home_count / block_size).alias("resident_blocks"),
            F.ceil(F.sum("count") / block_size).alias("visitor_blocks"),
        )
    )
    return materialize(block_counts.where("visitor_blocks > 1"), "crowded-anchors")


def _assign_cells(probes: DataFrame, skewed_anchors: DataFrame) -> DataFrame:
    """Assign salted ``cell`` keys, each pairing a home block and a probe block of one anchor."""
    is_home = F.col("resident")
    home_blocks = F.coalesce("resident_blocks", F.lit(1))
    probe_blocks = F.coalesce("visitor_blocks", F.lit(1))
    salt = F.pmod(
        F.xxhash64("fingerprint"), F.when(is_home, home_blocks).otherwise(probe_blocks)
    )
    other_salts = F.sequence(
        F.lit(0), F.when(is_home, probe_blocks).otherwise(home_blocks) - 1
    )
    salt_pair = F.when(is_home, F.array(salt, "other")).otherwise(
        F.array("other", salt)
    )
    join_sides = F.when(F.col("home"), F.lit([False, True])).otherwise(F.lit([False]))
    return (
        probes.join(skewed_anchors, "anchor", "left")
        .withColumn("resident", F.explode(join_sides))
        .withColumn("other", F.explode(other_salts))
        .select(
            F.xxhash64("anchor", salt_pair).alias("cell"), "resident", "fingerprint"
        )
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` with ``right`` and return each node's root, the lowest in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _link_cells(rows: pd.DataFrame, max_distance: int) -> pd.DataFrame:
    """Compare home rows with probe rows in each cell, emitting at most one edge per fingerprint."""
    fingerprints, nodes = np.unique(rows["fingerprint"].to_numpy(), return_inverse=True)
    bits = fingerprints.view(np.uint64)
    cells = rows["cell"].to_numpy()
    is_home = rows["resident"].to_numpy()
    home_nodes = nodes[is_home]
    probe_nodes = nodes[~is_home]
    probe_starts = np.searchsorted(cells[~is_home], cells[is_home], "left")
    probe_counts = (
        np.searchsorted(cells[~is_home], cells[is_home], "right") - probe_starts
    )
    roots = np.arange(len(fingerprints))
    for start in range(0, len(home_nodes), _HOME_ROWS_PER_BATCH):
        batch = slice(start, start + _HOME_ROWS_PER_BATCH)
        left = np.repeat(home_nodes[batch], probe_counts[batch])
        offsets = (
            probe_starts[batch] + probe_counts[batch] - np.cumsum(probe_counts[batch])
        )
        right = probe_nodes[
            np.arange(len(left)) + np.repeat(offsets, probe_counts[batch])
        ]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = _union_components(roots, left[is_match], right[is_match])
    edges = pd.DataFrame({"first": fingerprints, "second": fingerprints[roots]})
    return edges[edges["first"] != edges["second"]]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, block_size: int = 2048
) -> DataFrame:
    """Return edges (``first``, ``second``) that connect near-duplicate fingerprints.

    Column ``fingerprint`` must contain distinct longs. Each cell emits a spanning forest, which
    gives the same connected components as listing every pair within ``max_distance``. Anchors with
    more than ``block_size`` probe rows are split into cells that separate tasks can process.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    threshold = max_distance // 2
    half = F.explode(_split_fingerprint(F.col("fingerprint"))).alias("half")
    halves = fingerprints.select("fingerprint", half)
    skewed_anchors = _find_skewed_anchors(halves, threshold, block_size)
    cells = _assign_cells(explode_anchors(halves, threshold), skewed_anchors)
    compare = partial(_link_cells, max_distance=max_distance)
    return map_series(cells, "cell", [], compare, "first long, second long")
