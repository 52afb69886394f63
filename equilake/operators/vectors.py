"""Represent each security's daily returns as a vector for matrix multiplication on executors.

Vector length is bounded by the calendar, but the number of vectors is not. The vectors therefore
stay in a DataFrame, and only their aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.session import materialize

# Maximum number of vectors that a task loads into a single matrix.
MATRIX_ROWS = 2048


def return_series(returns: DataFrame, min_returns: int) -> DataFrame:
    """Build ``days`` and ``returns`` arrays for each security with at least ``min_returns`` rows."""
    point = F.struct(F.unix_date("trade_date").alias("day"), "daily_return")
    return (
        returns.groupBy("security_id")
        .agg(F.collect_list(point).alias("points"))
        .filter(F.size("points") >= min_returns)
        .select(
            "security_id",
            F.col("points.day").alias("days"),
            F.col("points.daily_return").alias("returns"),
        )
    )


def series_days(series: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Flatten the days of all ``series`` into a single array."""
    return pc.list_flatten(series["days"]).to_numpy()


def build_return_matrix(
    series: pa.Table | pa.RecordBatch, days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a return matrix over the sorted ``days``, with missing values filled with 0, and a
    mask of the observed values."""
    row_indices = np.repeat(
        np.arange(len(series)), pc.list_value_length(series["days"]).to_numpy()
    )
    col_indices = np.searchsorted(days, series_days(series))
    returns, mask = np.zeros((2, len(series), len(days)))
    returns[row_indices, col_indices] = pc.list_flatten(series["returns"]).to_numpy()
    mask[row_indices, col_indices] = 1
    return returns, mask


def unit_vectors(series: pa.Table | pa.RecordBatch, days: np.ndarray) -> np.ndarray:
    """Mean-centre and L2-normalize each series, using 0 for days without a return."""
    returns, mask = build_return_matrix(series, days)
    centred = returns - mask * (returns.sum(axis=1) / mask.sum(axis=1))[:, None]
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


@dataclass(frozen=True)
class ReturnVectors:
    """The non-constant return series of ``count`` securities, and all the ``days`` they cover."""

    series: DataFrame
    days: np.ndarray
    count: int

    @classmethod
    def of(cls, returns: DataFrame, min_returns: int) -> ReturnVectors:
        has_variance = F.array_min("returns") < F.array_max("returns")
        series = materialize(
            return_series(returns, min_returns).filter(has_variance), "return-series"
        )
        days, count = (
            series.select(F.posexplode("days").alias("place", "day"))
            .agg(F.collect_set("day"), F.count_if(F.col("place") == 0))
            .first()
        )
        return cls(series, np.sort(days), count)

    def map(
        self, func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each batch of series and its matrix of unit vectors."""
        days = self.days

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                func(batch, unit_vectors(batch, days))
                for batch in _split_batches(batches)
            )

        return self.series.mapInArrow(map_batches, schema)

    def sum(self, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``func`` to each matrix of unit vectors and return the flattened sum.

        Each task sums its own batches, then Spark combines the partial sums element-wise.
        """
        days = self.days

        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.ravel(
                sum(
                    func(unit_vectors(batch, days)) for batch in _split_batches(batches)
                )
            )
            yield pa.record_batch(
                {"cell": np.arange(len(total)), "total": total.astype(float)}
            )

        partial_sums = self.series.mapInArrow(sum_batches, "cell bigint, total double")
        totals = (
            partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        )
        return totals.sort_by("cell")["total"].to_numpy()

    def sample(self, size: int, seed: int) -> np.ndarray:
        """Return the unit vectors of a deterministic sample of ``size`` securities."""
        sampled = (
            self.series.orderBy(F.xxhash64(F.lit(seed), "security_id"))
            .limit(size)
            .toArrow()
        )
        return unit_vectors(sampled, self.days)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), MATRIX_ROWS):
            yield batch.slice(start, MATRIX_ROWS)
