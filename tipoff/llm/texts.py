"""Running a batch function over a text column inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text each, or a single longer row."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if row > start and held + size > limit:
            yield start, row
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def map_texts(
    df: DataFrame, text: str, make: Callable[[], Callable[[list], list]], fields: list[T.StructField],
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Replace column ``text`` by the columns ``fields`` that a batch function computes from it.

    ``make`` runs once per task and returns the function, which takes a list of
    texts (None for null) and returns one array or list per field.  Every other
    column passes through unchanged.  Python holds ``limit`` bytes of text at a
    time, or one longer text, whatever the row count of Spark's batches.
    """
    at = df.columns.index(text)
    kept = [i for i in range(len(df.columns)) if i != at]
    schema = T.StructType([df.schema[i] for i in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start, stop in text_slices(batch.column(at), limit):
                part = batch.slice(start, stop - start)
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in function(part.column(at).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in kept] + made, names=schema.names)

    return df.mapInArrow(run, schema)


def row_starts(lengths: np.ndarray) -> np.ndarray:
    """Offsets of rows laid end to end: 0, then the running sum of ``lengths``."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start+1, ... of every row, laid end to end."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
