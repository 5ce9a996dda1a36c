"""Run vectorised kernels over text columns inside Spark tasks, in chunks of bounded byte size."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from tenura.llm.expressions import null_to_empty

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

CHUNK_BYTES = 1 << 20
Kernel = Callable[[pa.StringArray], pa.Array]


def map_texts(
    text: Column | str,
    factory: Callable[[], Kernel],
    dtype: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Map each text to a value of type `dtype`, using a kernel that `factory` creates once per task.

    The kernel receives valid, non-null UTF-8 in chunks of at most `chunk_bytes` plus one text. Only this column
    is transferred from the JVM to Python.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = factory()
        for texts in batches:
            for start, end in chunk_by_weight(
                pc.binary_length(texts).to_numpy(), chunk_bytes
            ):
                yield kernel(texts[start:end])
        # Python workers are reused across tasks and would otherwise retain their peak Arrow memory allocation.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in each filter and field using its result.
    return F.arrow_udf(apply_kernel, dtype).asNondeterministic()(
        F.make_valid_utf8(null_to_empty(text))
    )


def chunk_by_weight(weights: np.ndarray, budget: int) -> list[tuple[int, int]]:
    """Split `weights` into contiguous index ranges, each summing to less than `budget` plus its last element."""
    chunk_ids = (np.cumsum(weights, dtype=np.int64) - weights) // budget
    boundaries = [
        *np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(),
        len(weights),
    ]
    return list(zip(boundaries, boundaries[1:]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
