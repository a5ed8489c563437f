"""Small helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def texts_of(column: pa.Array) -> list[str]:
    """The strings of a column, a null as an empty one."""
    return ["" if x is None else x for x in column.to_pylist()]


def list_column(values: np.ndarray, sizes, kind: pa.DataType) -> pa.Array:
    """Numbers in a row as a list column, given how many belong to each entry."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))
