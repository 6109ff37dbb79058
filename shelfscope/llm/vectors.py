"""Helpers for integer-quantised embeddings, whose sums and products are exact in any order."""

from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform


def has_finite_embedding() -> Column:
    """Check that `embedding` is not null and has no null, infinite or NaN components."""
    return coalesce(forall("embedding", lambda x: F.abs(x) < inf), lit(False))


def quantize_embedding(scale: int) -> Column:
    """Multiply each `embedding` component by `scale`, floor it, and alias the array as `vector`."""
    return transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
        "vector"
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack integer vectors as the rows of a matrix, zero-padding them to `width`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    if lengths.max(initial=0) > width:
        raise ValueError(
            f"a vector has {lengths.max()} components, but at most {width} fit"
        )
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def max_abs_value(matrix: np.ndarray) -> int:
    """Return the largest absolute value in a matrix, with a minimum of 1."""
    return max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
