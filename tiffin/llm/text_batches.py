"""Arrow helpers shared by the text operators: bounded slices and word codes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each; a longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def word_codes(texts: pa.Array, lower: bool = True) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: the distinct words, each word's code, and each text's bounds.

    Words of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``. A null text has none.
    """
    texts = pc.fill_null(texts, "")
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    bounds = words.offsets.to_numpy().astype(np.int64)
    flat = words.flatten()
    bounds = bounds - bounds[0]
    real = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    if not real.all():
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        flat = flat.filter(pa.array(real))
    coded = flat.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), bounds


def sums_per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values (one row each) of every text; zero for a text without any."""
    total = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype=np.float64)
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(full):
        total[full] = np.add.reduceat(values, bounds[full], axis=0, dtype=np.float64)
    return total
