"""Pairwise correlations and principal component analysis of security returns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from equilake.analytics.series import current_members, daily_returns, industry_weights
from equilake.operators.skew import spread
from equilake.operators.tiles import TILE, assign_tiles
from equilake.operators.vectors import (
    ReturnVectors,
    build_return_matrix,
    return_series,
    series_days,
)
from equilake.sources.feeds import Feeds
from equilake.sources.tables import empty_frame

# Minimum number of returns, per security or shared by a pair, for a meaningful estimate.
MIN_RETURNS = 60

# Number of industry members along each side of a correlation matrix tile.
CORRELATION_BLOCK = 512

# Below this fraction of the sum of squares, a one-pass variance suffers catastrophic cancellation.
CANCELLATION_LIMIT = 1e-4

# Subspace iteration settings: maximum elements in the basis matrix, and stopping criteria.
BASIS_VALUES = 500_000
FACTOR_TOLERANCE = 1e-11
MAX_FACTOR_PASSES = 500

_CORRELATION_SCHEMA = "index_id string, security_a string, security_b string, common_days bigint, correlation double"
_LOADINGS_SCHEMA = (
    "security_id string, return_count bigint, loading double, variance_share double"
)


def _pearson(x: np.ndarray, y: np.ndarray) -> float:
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else np.nan


def _correlate_tile(key: tuple, members: pa.Table) -> pa.Table:
    """Compute Pearson correlations over each pair's common days using masked matrix products."""
    index_id, block_x, block_y = key
    days = np.unique(series_days(members))
    members_x, members_y = (
        members.filter(pc.field("block") == block) for block in (block_x, block_y)
    )
    (x, mask_x), (y, mask_y) = build_return_matrix(
        members_x, days
    ), build_return_matrix(members_y, days)

    common_days = mask_x @ mask_y.T
    eligible = common_days >= MIN_RETURNS
    pairs = idx_x, idx_y = np.nonzero(
        np.triu(eligible, 1) if block_x == block_y else eligible
    )

    count = common_days[pairs]
    sum_x = (x @ mask_y.T)[pairs]
    sum_y = (mask_x @ y.T)[pairs]
    sum_sq_x = (x**2 @ mask_y.T)[pairs]
    sum_sq_y = (mask_x @ y.T**2)[pairs]
    sq_dev_x = sum_sq_x - sum_x**2 / count
    sq_dev_y = sum_sq_y - sum_y**2 / count
    with np.errstate(invalid="ignore", divide="ignore"):
        correlation = ((x @ y.T)[pairs] - sum_x * sum_y / count) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
        # A constant series yields NaN here and above, which is already the correct result.
        unstable = (
            np.minimum(sq_dev_x / sum_sq_x, sq_dev_y / sum_sq_y) < CANCELLATION_LIMIT
        )

    for pair in np.flatnonzero(unstable):
        common_mask = mask_x[idx_x[pair]] * mask_y[idx_y[pair]] > 0
        correlation[pair] = _pearson(
            x[idx_x[pair], common_mask], y[idx_y[pair], common_mask]
        )

    ids = members_x["security_id"].take(idx_x), members_y["security_id"].take(idx_y)
    return pa.table(
        {
            "index_id": pa.repeat(index_id, len(count)),
            "security_a": pc.min_element_wise(*ids),
            "security_b": pc.max_element_wise(*ids),
            "common_days": count.astype(np.int64),
            "correlation": pa.array(correlation.clip(-1, 1), from_pandas=True),
        }
    )


def correlate_members(
    members: DataFrame, returns: DataFrame, block_size: int = CORRELATION_BLOCK
) -> DataFrame:
    """Compute pairwise correlations between members of an index with enough days in common.

    Each index's correlation matrix is partitioned into tiles of bounded size. Whole return series
    are shuffled to the tiles, which avoids generating a row per pair per day.
    """
    tiles = assign_tiles(members, "index_id", "security_id", block_size)
    tiles = tiles.join(return_series(returns, MIN_RETURNS), "security_id")
    by_tile = spread(tiles, "index_id", *TILE).groupBy("index_id", *TILE)
    return by_tile.applyInArrow(_correlate_tile, _CORRELATION_SCHEMA)


def industry_correlations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the correlation matrix of daily returns for each industry's current members."""
    feeds = Feeds(spark, feed_dir)
    return correlate_members(
        current_members(industry_weights(feeds)), daily_returns(feeds)
    )


def dominant_factor(
    vectors: ReturnVectors, max_basis_elements: int
) -> tuple[np.ndarray, float]:
    """Return the leading eigenvector and eigenvalue of the vectors' day-by-day Gram matrix.

    Uses subspace iteration, with one Spark pass per iteration. For up to about three years of data
    the basis spans the full space, so the first pass is exact.
    """
    day_count = len(vectors.days)
    basis_dim = min(day_count, max(2, max_basis_elements // day_count))
    gram_product = np.random.default_rng(0).standard_normal((day_count, basis_dim))
    for _ in range(MAX_FACTOR_PASSES):
        basis = np.linalg.qr(gram_product)[0]

        def project(matrix: np.ndarray, basis: np.ndarray = basis) -> np.ndarray:
            return np.column_stack([matrix.T @ (matrix @ basis), matrix.sum(axis=0)])

        sums = vectors.sum(project).reshape(day_count, basis_dim + 1)
        gram_product = sums[:, :basis_dim]
        vector_sum = sums[:, basis_dim]
        eigvals, eigvecs = np.linalg.eigh(basis.T @ gram_product)
        eigval = eigvals[-1]
        factor = basis @ eigvecs[:, -1]
        if (
            np.linalg.norm(gram_product @ eigvecs[:, -1] - eigval * factor)
            <= eigval * FACTOR_TOLERANCE
        ):
            return (factor if vector_sum @ factor >= 0 else -factor), float(eigval)
    raise ArithmeticError("The returns have no single dominant factor")


def factor_loadings(
    returns: DataFrame, max_basis_elements: int = BASIS_VALUES
) -> DataFrame:
    """Compute each security's dominant-factor ``loading`` and the explained variance ratio."""
    vectors = ReturnVectors.of(returns, MIN_RETURNS)
    if not vectors.count:
        return empty_frame(returns.sparkSession, _LOADINGS_SCHEMA)
    factor, eigval = dominant_factor(vectors, max_basis_elements)
    variance_share = eigval / vectors.count

    def compute_loadings(series: pa.RecordBatch, matrix: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "security_id": series["security_id"],
                "return_count": pc.list_value_length(series["days"]).cast(pa.int64()),
                "loading": (matrix @ factor).clip(-1, 1),
                "variance_share": np.full(len(series), variance_share),
            }
        )

    return vectors.map(compute_loadings, _LOADINGS_SCHEMA)


def principal_market_factor(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute loadings on the first principal component of daily returns.

    The component's sign is chosen so that the loadings have a positive sum.
    """
    return factor_loadings(daily_returns(Feeds(spark, feed_dir)))
