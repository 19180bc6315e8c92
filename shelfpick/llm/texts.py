"""Vectorized operations on a batch of texts stored in one contiguous byte buffer."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpick.llm.rows import sanitize_text

# Limits memory use: intermediate arrays take tens of bytes per byte of text.
_BATCH_BYTES = 2 << 20


class TextBatch:
    """A batch of UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, strings: pa.Array):
        self.data, self.offsets = buffers(strings)

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all code points and their starting byte offsets."""
        utf32 = self.data.tobytes().decode().encode("utf-32-le")
        return np.frombuffer(utf32, "<u4"), np.flatnonzero((self.data & 0xC0) != 0x80)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of maximal true runs in ``mask`` within each text."""
        is_start, is_end = mask.copy(), mask.copy()
        is_start[1:] &= ~mask[:-1]
        is_end[:-1] &= ~mask[1:]
        boundaries = self.offsets[(self.offsets > 0) & (self.offsets < len(mask))]
        is_start[boundaries], is_end[boundaries - 1] = (
            mask[boundaries],
            mask[boundaries - 1],
        )
        return np.flatnonzero(is_start), np.flatnonzero(is_end) + 1

    def cut_at(self, boundaries: np.ndarray) -> pa.Array:
        """Return a zero-copy array of the substrings between consecutive ``boundaries``."""
        return pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the substrings for sorted, non-overlapping byte ranges."""
        boundaries = np.append(np.column_stack([starts, ends]).ravel(), len(self.data))
        return self.cut_at(boundaries).take(np.arange(0, 2 * len(starts), 2))

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """Map sorted byte offsets to the indices of the texts that contain them."""
        counts = np.diff(np.searchsorted(starts, self.offsets))
        return np.repeat(np.arange(len(counts)), counts)


def buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array that has no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def group_into_lists(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.Array:
    """Group ``values`` into ``n_lists`` lists by ``parent_indices``, which must be sorted."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_by_bytes(strings: pa.Array) -> Iterator[slice]:
    """Return slices that divide ``strings`` into chunks of about 2 MB, never splitting a text."""
    chunk_ids = buffers(strings)[1][:-1] // _BATCH_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(strings)]))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column in chunks. Nulls are passed as empty strings."""

    @F.arrow_udf(return_type)
    def apply(strings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(strings[chunk]) for chunk in slice_by_bytes(strings)]
        )

    return apply(sanitize_text(text))
