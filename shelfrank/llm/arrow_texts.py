"""Passing whole texts and lists of numbers between Spark and Python workers as Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Characters of text that a task works on at once; a longer text is worked on alone.
PART_SIZE = 4_000_000


def text_parts(texts: pa.Array) -> Iterator[list[str]]:
    """The texts, null as empty, a few million characters at a time."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= PART_SIZE:
            yield part
            part, size = [], 0
    if part:
        yield part


def list_column(arrays: list[np.ndarray], kind: str) -> pa.Array:
    """An Arrow array that holds one list of numbers for each of ``arrays``."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).astype(kind)))
