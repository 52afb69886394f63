"""Apply a pandas function to ordered series, batching multiple series per call."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame


def _rebatch_by_key(
    batches: Iterator[pd.DataFrame], key: str
) -> Iterator[pd.DataFrame]:
    """Rebatch sorted input so that no key is split across batches."""
    pending: list[pd.DataFrame] = []
    for batch in batches:
        last_key_start = int((batch[key] == batch[key].iloc[-1]).to_numpy().argmax())
        if last_key_start or (
            pending and pending[0][key].iloc[0] != batch[key].iloc[0]
        ):
            yield pd.concat([*pending, batch.iloc[:last_key_start]], ignore_index=True)
            pending = []
        pending.append(batch.iloc[last_key_start:])
    if pending:
        yield pd.concat(pending, ignore_index=True)


def map_series(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete series, sorted by ``key`` and ``order_cols``.

    ``applyInPandas`` would need one call and one Arrow batch per series. For short series, that
    overhead exceeds the cost of the computation.
    """

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(func, _rebatch_by_key(batches, key))

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *order_cols)
        .mapInPandas(process_partition, schema)
    )
