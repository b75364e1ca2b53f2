"""Sum fixed-shape NumPy arrays over all rows of a DataFrame.

Spark has no element-wise array aggregate. Each task computes one partial sum, and these are merged
by tree aggregation, so driver memory depends on the array size and never on the row count.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casesift.llm.words import release_memory

# Each task merges about FAN_IN partial sums sequentially. The driver collects its inputs all at
# once, so they are reduced until they fit in DRIVER_BYTES or only one remains.
FAN_IN = 64
DRIVER_BYTES = 4 << 20


def sum_arrays(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Sum the arrays ``partition_func`` yields over all partitions, or return zeros if none."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize

    def accumulate(arrays: Iterable[np.ndarray]) -> np.ndarray:
        total = np.zeros(shape, dtype)
        for array in arrays:
            total += array
        return total

    def pack(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield pa.record_batch({"total": [pa.compress(total.tobytes(), asbytes=True)]})

    def unpack(packed: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(packed, n_bytes), dtype).reshape(shape)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack(
            accumulate(
                unpack(blob.as_py()) for batch in batches for blob in batch["total"]
            )
        )

    partials = df.mapInArrow(
        lambda batches: pack(accumulate(partition_func(batches))), "total binary"
    )
    n_partials = df.rdd.getNumPartitions()
    while n_partials > 1 and (
        n_partials > FAN_IN or n_partials * n_bytes > DRIVER_BYTES
    ):
        n_partials = math.ceil(n_partials / FAN_IN)
        partials = partials.repartition(n_partials).mapInArrow(
            merge_partials, "total binary"
        )
    return accumulate(unpack(row.total) for row in partials.collect())
