"""Arrow UDF helpers for processing batches of text in bounded memory."""

from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Built = TypeVar("Built")
Kernel = Callable[[pa.Array], pa.Array]

SLICE_BYTES = 2 << 20


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole values, each exceeding ``SLICE_BYTES`` by less than one value."""
    ends = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    starts = np.unique(ends // SLICE_BYTES, return_index=True)[1].tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def apply_to_slices(kernel: Kernel, values: Column, result_type: str) -> Column:
    """Apply ``kernel`` to a non-null string or binary column, a few megabytes at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, _iter_slices(batch))

    return F.arrow_udf(apply, result_type)(values)


def apply_to_texts(kernel: Kernel, text: Column | str, result_type: str) -> Column:
    """Run ``apply_to_slices`` on text, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return apply_to_slices(
        kernel, F.coalesce(F.make_valid_utf8(text), F.lit("")), result_type
    )


def apply_to_each(
    function: Callable[[str], Any],
    text: Column | str,
    result_type: str,
    only: str | None = None,
) -> Column:
    """Apply ``function`` to each text. Texts with no match for RE2 pattern ``only`` yield null."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def kernel(texts: pa.Array) -> pa.Array:
        if only:
            is_match = pc.match_substring_regex(texts, only).to_numpy(
                zero_copy_only=False
            )
            texts = texts.take(pa.array(np.arange(len(texts)), mask=~is_match))
        results = [
            None if value is None else function(value) for value in texts.to_pylist()
        ]
        return pa.array(results, arrow_type)

    return apply_to_texts(kernel, text, result_type)


def cache_per_worker(factory: Callable[..., Built], *args: Any) -> Callable[[], Built]:
    """Return a getter that lazily caches ``factory(*args)`` across each Python worker's tasks.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast_state = SparkSession.active().sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from buffers without copying. The inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_ranges(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the binary ``parts`` between each pair of consecutive ``bounds``."""
    data, offsets = to_byte_buffers(parts)
    return from_byte_buffers(data, offsets[bounds]).cast(pa.binary())
