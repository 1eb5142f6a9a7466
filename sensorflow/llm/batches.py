"""Arrow batches of texts inside a task: parts of bounded size, and words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batch: pa.RecordBatch, column: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most_bytes`` in one of its binary columns, or a single row with more."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    edges = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most_bytes)) + 1
    for start, end in zip([0, *edges], [*edges, len(batch)]):
        yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts in a row, and where each text's words begin and the last one's end; a null text has none.

    Words are what ASCII white space separates.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, b"").view(pa.string()))
    filled = pc.greater(pc.binary_length(parts.values), 0)  # white space at an end splits off an empty string
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return parts.values.filter(filled), before[parts.offsets.to_numpy()]
