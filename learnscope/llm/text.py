"""Words of many texts at once, for operators that run on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def unused(df: DataFrame, name: str) -> str:
    """`name`, made longer until no column of `df` has it."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose `column` holds about `most` bytes, or one longer row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and where each text's words begin and end.

    A word is a run of anything but space, tab, newline, vertical tab, form feed and
    carriage return. Text i has the words from bounds[i] to bounds[i + 1]; NULL has none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    words = lists.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)])
    return words.filter(full), before[offsets]


def coded_words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Like split_words(), with words as positions in a list of the distinct ones."""
    words, bounds = split_words(texts)
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist(), bounds


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    x = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))
