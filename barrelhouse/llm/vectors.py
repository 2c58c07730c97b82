"""Reading embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(column: str) -> Column:
    """True for vectors that are not null or empty and hold only finite numbers."""
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(column) > 0) & ~odd, F.lit(False))


def as_matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Vectors of one length as the rows of a double matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), dims)
