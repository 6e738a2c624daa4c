"""Helpers for flattening Arrow batches and splitting them into slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated string bytes or list elements, and the ``len(values) + 1`` offsets that delimit them."""
    offsets = _get_offsets(values)
    if pa.types.is_nested(values.type):
        items = values.flatten().to_numpy()
    else:
        items = np.frombuffer(values.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
    return items, offsets - offsets[0]


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_bounds(values: pa.Array, max_items: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_items`` bytes or list elements. An oversized value gets its own slice."""
    offsets, start = _get_offsets(values), 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_items, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_slices(batches: Iterable[pa.Array], max_items: int) -> Iterator[pa.Array]:
    """Split each batch using :func:`slice_bounds` and yield the slices in order."""
    return (
        values[bounds]
        for values in batches
        for bounds in slice_bounds(values, max_items)
    )


def _get_offsets(values: pa.Array) -> np.ndarray:
    if pa.types.is_nested(values.type):
        return values.offsets.to_numpy().astype(np.int64)
    width = 8 if values.type in (pa.large_binary(), pa.large_string()) else 4
    return np.frombuffer(
        values.buffers()[1], f"i{width}", len(values) + 1, width * values.offset
    ).astype(np.int64)
