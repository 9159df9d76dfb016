"""Views of Arrow batches as NumPy arrays, for code that runs inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array, and where each value starts, followed by the end. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive ``bounds``, which count elements, as binary values."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def iter_text_slices(
    texts: pa.Array, most_bytes: int, most_rows: int
) -> Iterator[slice]:
    """Consecutive rows within both bounds. A text longer than ``most_bytes`` stands alone."""
    _, bounds = get_bytes_and_offsets(texts)
    start = 0
    while start < len(texts):
        fitting = int(np.searchsorted(bounds, bounds[start] + most_bytes, "right")) - 1
        stop = min(max(fitting, start + 1), start + most_rows)
        yield slice(start, stop)
        start = stop


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the row before it in any of the columns."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key`` so that no group is split. Groups must be of bounded size."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        joined = pa.concat_batches([*held, batch])
        keys = joined[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield joined[:last]
        held = [joined[last:]]
    yield from held
