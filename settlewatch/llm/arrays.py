"""Texts and words as flat arrays, for the work inside a task.

A ragged array is a flat array with ``offsets``: row ``i`` holds the items from ``offsets[i]`` up to
``offsets[i + 1]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"

# How many rows of counts a task holds before it adds them up, and passes them on if that frees too few.
_HELD_COUNTS = 1 << 20


def byte_lookup_table(members: bytes) -> np.ndarray:
    """A table that says for each byte value whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, and their offsets. The bytes are not copied."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The binary values that ``offsets`` cut from ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_objects(values: pa.Array) -> np.ndarray:
    """Strings or binary values as Python objects."""
    return values.to_numpy(zero_copy_only=False)


def to_lists(items: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """A ragged array as one list per row."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """For each item of a ragged array, the number of its row."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """For each item of a ragged array, its place in its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def row_sums(items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of a ragged array, in 64 bits. An empty row gives 0."""
    kind = np.float64 if items.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *items.shape[1:]), kind)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(items, offsets[:-1][filled], dtype=kind)
    return sums


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of the texts, and their offsets."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def distinct(values: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The different values, and for each value its number among them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers, by the output function of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def hash_to_buckets(values: np.ndarray, bits: int) -> np.ndarray:
    """A multiplicative hash of 64-bit integers into ``2 ** bits`` buckets."""
    product = values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    product >>= 64 - bits
    return product.view(np.int64)


def aggregate_counts(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """The tables with ``count`` summed over rows that agree in the other columns, as far as memory allows."""
    held = []
    for table in tables:
        held.append(table)
        if sum(map(len, held)) > _HELD_COUNTS:
            held = [_merge_counts(held)]
            if len(held[0]) > _HELD_COUNTS // 2:
                yield held.pop()
    if held:
        yield _merge_counts(held)


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    keys = [name for name in tables[0].column_names if name != "count"]
    sums = (
        pa.concat_tables(tables)
        .group_by(keys, use_threads=False)
        .aggregate([("count", "sum")])
    )
    return sums.rename_columns({"count_sum": "count"})
