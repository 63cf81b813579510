"""Byte n-grams packed into integers, with the last byte in the least significant position.

Each text is padded with start markers and terminated by one end marker, so every byte, and the end
marker, ends exactly one n-gram. Byte n-grams work for any script and need no vocabulary.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from settlewatch.llm.arrays import to_bytes
from settlewatch.llm.tasks import total_counts, sanitise_text

MAX_ORDER = 7

# Two byte values that never occur in valid UTF-8.
START, END = b"\xff", b"\xfe"


def byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of all texts as a flat, ordered array, with per-text offsets."""
    data, offsets = to_bytes(
        pc.binary_join_element_wise(
            START * MAX_ORDER, texts.cast(pa.binary()), END, b""
        )
    )
    windows = np.ndarray(len(data) - MAX_ORDER, ">i8", data, strides=(1,)).astype(
        np.int64
    )
    windows &= 256**order - 1
    return windows[data[MAX_ORDER:] != START[0]], offsets - MAX_ORDER * np.arange(
        len(offsets)
    )


def count_ngrams(
    docs: DataFrame,
    group: Column,
    order: int,
    preprocess: Callable[[pa.Array], pa.Array] | None = None,
) -> DataFrame:
    """Return n-gram counts as ``group``, ``gram`` and ``count``, applying ``preprocess`` to the texts if given."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}, not {order}")

    def count_batch(texts: pa.Array, groups: pa.Array) -> Iterator[pa.Table]:
        for group_id in groups.unique():
            group_texts = texts.filter(pc.equal(groups, group_id))
            ngrams, counts = np.unique(
                byte_ngrams(
                    preprocess(group_texts) if preprocess else group_texts, order
                )[0],
                return_counts=True,
            )
            yield pa.table(
                {
                    "group": pa.repeat(group_id, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
            )

    return total_counts(
        docs, "group long, gram long", count_batch, sanitise_text(), group.cast("long")
    )
