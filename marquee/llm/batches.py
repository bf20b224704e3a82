"""Small helpers for operators that work on Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_ROWS = 1000


def add_columns(df: DataFrame, columns: str, function: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """`df` with new columns, whose Arrow arrays `function` computes for each batch.

    `columns` declares them like a schema string. Columns of `df` with the same names are replaced. Batches
    are worked on in slices, so that what `function` builds stays small beside the batch.
    """
    schema = df.sparkSession.createDataFrame([], columns).schema
    kept = [f for f in df.schema.fields if f.name not in schema.names]
    out = type(schema)([*kept, *schema.fields])
    names, old = out.names, [f.name for f in kept]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in old), *function(part)], names)

    return df.mapInArrow(run, out)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def lists_of(flat: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """An Arrow list column from its values one after another and the length of each list."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
