"""Product quantisation of vectors to one byte per subvector (Jégou, Douze and Schmid, 2011).

Codebooks are trained on all rows with Lloyd's algorithm (k-means). Subvectors are persisted in
shared storage, bucketed by cell (position, entry, salt). Partial sums and centroid assignments are
computed locally within each bucket. Only subvectors that change centroid are shuffled, and their
number falls with each round. The salt spreads large clusters across buckets to limit skew.
"""

import hashlib
import logging
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    count,
    get,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)

from shelfscope.llm.buckets import MAX_BUCKETS, BucketedTable
from shelfscope.llm.corpus import with_struct_fields
from shelfscope.llm.vectors import (
    as_matrix,
    has_finite_embedding,
    quantize_embedding,
    max_abs_value,
)
from shelfscope.llm.words import to_struct_array
from shelfscope.operators.core.frames import unique_column_name
from shelfscope.operators.core.skew import salted_join
from shelfscope.storage.scratch import materialize

logger = logging.getLogger(__name__)

OWNER_COMPONENTS = 1 << 22

_CELL_COLUMNS = ("position", "entry", "salt")
_MAX_ENTRIES = 256
_MIN_OWNER_ROWS = 32
_PARTS_PER_STEP = 1024


@dataclass(frozen=True)
class Codebooks:
    """One codebook per subspace. `entries[position, index]` is a centroid in 1 / `scale` units."""

    entries: np.ndarray
    scale: int

    @property
    def digest(self) -> str:
        """The SHA-256 of all components, serialised as comma-separated decimals."""
        serialized = ",".join(map(str, self.entries.ravel().tolist()))
        return hashlib.sha256(serialized.encode()).hexdigest()

    def nearest(
        self, position: int, subvectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's nearest centroid index (lowest on ties) and squared distance."""
        centroids = self.entries[position]
        bound = (
            subvectors.shape[1]
            * (max_abs_value(subvectors) + max_abs_value(centroids)) ** 2
        )
        # Doubles represent integers below 2**53 exactly, and multiply much faster than integers.
        dtype = np.float64 if bound < 2**53 else object
        subvectors = subvectors.astype(dtype)
        centroids = centroids.astype(dtype)
        weights = -2 * centroids.T
        squared_norms = (centroids**2).sum(axis=1)
        indices = np.zeros(len(subvectors), np.int32)
        for start in range(0, len(subvectors), _PARTS_PER_STEP):
            chunk = slice(start, start + _PARTS_PER_STEP)
            indices[chunk] = (subvectors[chunk] @ weights + squared_norms).argmin(
                axis=1
            )
        return indices, ((subvectors - centroids[indices]) ** 2).sum(axis=1)


def train_codebooks(
    vectors: DataFrame,
    n_parts: int = 4,
    n_centroids: int = _MAX_ENTRIES,
    n_rounds: int = 4,
    scale: int = 1024,
    owner_components: int = OWNER_COMPONENTS,
) -> Codebooks:
    """Train a codebook for each of the `n_parts` equal-width subvectors of `embedding`.

    Components are multiplied by `scale` and floored. Centroids are initialised from the
    `n_centroids` rows with the smallest `vec_id`, or from all rows if there are fewer. Each round
    assigns every subvector to its nearest centroid, then updates each non-empty cluster's centroid
    to its floored mean. The arithmetic is exact, so `owner_components`, the target number of
    components per task, does not affect the result.

    Rows with a null vector, or a null or non-finite component, are ignored. Vectors are zero-padded
    to the maximum length, rounded up to a multiple of `n_parts`. Null ids sort last, ties on id are
    broken by vector, and duplicate rows all count. Empty input gives empty codebooks. Other columns
    are ignored.
    """
    if n_parts < 1 or not 1 <= n_centroids <= _MAX_ENTRIES:
        raise ValueError(
            f"n_parts must be at least 1, and n_entries from 1 to {_MAX_ENTRIES}"
        )
    valid_df = vectors.filter(has_finite_embedding()).select("vec_id", "embedding")
    n_rows, max_dim = valid_df.agg(count("*"), F.max(size("embedding"))).first()
    width = ceil((max_dim or 1) / n_parts)
    seed_rows = valid_df.orderBy(asc_nulls_last("vec_id"), "embedding").limit(
        n_centroids
    )
    seeds = as_matrix(
        seed_rows.select(quantize_embedding(scale)).toArrow()[0], n_parts * width
    )
    codebooks = Codebooks(
        seeds.reshape(-1, n_parts, width).swapaxes(0, 1).copy(), scale
    )
    if not n_rows or n_rounds < 1:
        return codebooks

    shuffle_partitions = int(
        vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    min_buckets = min(shuffle_partitions, ceil(n_rows / _MIN_OWNER_ROWS))
    n_buckets = min(
        max(ceil(n_rows * max_dim / owner_components), min_buckets), MAX_BUCKETS
    )
    subvectors = PartitionedSubvectors(
        valid_df.select("vec_id", quantize_embedding(scale)), codebooks, n_buckets
    )
    for iteration in range(1, n_rounds + 1):
        if iteration > 1:
            logger.info(
                "round %d: %d parts changed entry",
                iteration,
                subvectors.migrate(codebooks),
            )
        codebooks = _update_codebooks(codebooks, subvectors.cell_sums())
    subvectors.release()
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add a binary `code` (one centroid index per subvector) and its squared distance `error`.

    Rows whose `embedding` is null, or has a null or non-finite component, are dropped. The rest are
    encoded independently. Short vectors are zero-padded, and ties go to the lower index. The error
    must fit in 64 bits. Result columns replace input columns of the same name.
    """
    n_parts, _, width = codebooks.entries.shape

    @arrow_udf("STRUCT<code: BINARY, error: BIGINT>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            subvectors = np.hsplit(as_matrix(batch, n_parts * width), n_parts)
            indices, distances = zip(
                *map(codebooks.nearest, range(n_parts), subvectors)
            )
            codes = np.column_stack(indices).astype(np.uint8)
            yield to_struct_array(
                code=pa.array(map(np.ndarray.tobytes, codes), pa.binary()),
                error=pa.array(
                    sum(dist.astype(np.int64).astype(object) for dist in distances)
                ),
            )

    encoded = encode(quantize_embedding(codebooks.scale))
    return with_struct_fields(
        vectors.filter(has_finite_embedding()), encoded, ["code", "error"]
    )


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add or replace `embedding` with the vector decoded from `code`. Null codes decode to null."""
    n_parts, _, width = codebooks.entries.shape
    # Add half a unit to correct the average bias from flooring.
    centroids = ((codebooks.entries + 0.5) / codebooks.scale).astype(np.float32)

    @arrow_udf("array<float>")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            indices = np.frombuffer(b"".join(batch.drop_null().to_pylist()), np.uint8)
            subvectors = centroids[np.arange(n_parts), indices.reshape(-1, n_parts)]
            offsets = (
                np.cumsum([0, *batch.is_valid().to_pylist()], dtype=np.int32)
                * n_parts
                * width
            )
            yield pa.ListArray.from_arrays(
                offsets, subvectors.ravel(), mask=batch.is_null()
            )

    return codes.withColumn("embedding", decode("code"))


def with_label_errors(encoded: DataFrame) -> DataFrame:
    """Add `label_error`, the total `error` per `label`. Null labels form their own group."""
    key_col = unique_column_name("key", encoded)
    count_col = unique_column_name("size", encoded)
    df = materialize(encoded.drop("label_error"), "codes").withColumn(
        key_col, struct("label")
    )
    totals = df.groupBy(key_col).agg(
        F.sum("error").alias("label_error"), count("*").alias(count_col)
    )
    return salted_join(df, totals, key_col, ["vec_id"], key_count=count_col).drop(
        key_col, count_col
    )


class PartitionedSubvectors:
    """The subvectors of all vectors, bucketed by cell (position, entry, salt)."""

    def __init__(self, vectors: DataFrame, codebooks: Codebooks, n_owners: int):
        n_parts, _, self._width = codebooks.entries.shape
        self._n_owners = n_owners
        slices = (
            F.slice("vector", i * self._width + 1, self._width) for i in range(n_parts)
        )
        subvectors = vectors.select(
            # Salting limits each cell to one bucket's share of rows, even if all vectors are equal.
            pmod(xxhash64("vec_id"), lit(n_owners)).cast("int").alias("salt"),
            posexplode(array(*slices)).alias("position", "part"),
        )
        self._stored = [
            self._sent_home(subvectors.withColumn("entry", _nearest_entry(codebooks)))
        ]
        self._members = self._stored[0].rows

    def cell_sums(self) -> DataFrame:
        """Compute `n_members` and the component-wise `sums` for each cell, without a shuffle."""
        sums = array(*(F.sum(get("part", i)) for i in range(self._width))).alias("sums")
        return self._members.groupBy(*_CELL_COLUMNS).agg(
            count("*").alias("n_members"), sums
        )

    def migrate(self, codebooks: Codebooks) -> int:
        """Repartition the subvectors whose nearest centroid changed, and return their count."""
        with_nearest = self._members.withColumn("nearest", _nearest_entry(codebooks))
        assignments = BucketedTable(
            with_nearest, "members", self._n_owners, _CELL_COLUMNS
        )
        self.release()
        changed = assignments.rows.filter("nearest != entry").withColumn(
            "entry", col("nearest")
        )
        moved = self._sent_home(changed.drop("nearest"))
        self._stored = [assignments, moved]
        # A union of identically bucketed scans preserves bucketing if the first is unfiltered.
        self._members = moved.rows.union(
            assignments.rows.filter("nearest = entry").drop("nearest")
        )
        return moved.rows.count()

    def release(self) -> None:
        """Release the tables that store the subvectors."""
        for table in self._stored:
            table.release()

    def _sent_home(self, subvectors: DataFrame) -> BucketedTable:
        return BucketedTable(
            subvectors.repartition(self._n_owners, *_CELL_COLUMNS),
            "members",
            self._n_owners,
            _CELL_COLUMNS,
        )


def _nearest_entry(codebooks: Codebooks) -> Column:
    n_parts, _, width = codebooks.entries.shape

    @arrow_udf("int")
    def nearest_entry(positions: pa.Array, subvectors: pa.Array) -> pa.Array:
        matrix = as_matrix(subvectors, width)
        indices = np.zeros(len(subvectors), np.int32)
        for position in range(n_parts):
            mask = positions.to_numpy() == position
            indices[mask] = codebooks.nearest(position, matrix[mask])[0]
        return pa.array(indices)

    return nearest_entry("position", "part")


def _update_codebooks(codebooks: Codebooks, cell_sums: DataFrame) -> Codebooks:
    """Recompute centroids from partial sums, collecting only one row per centroid to the driver."""
    centroids = codebooks.entries.copy()
    sums = (coalesce(F.sum(col("sums")[i]), lit(0)) for i in range(centroids.shape[2]))
    totals = cell_sums.groupBy("position", "entry").agg(
        F.sum("n_members"), array(*sums)
    )
    for position, index, n_members, component_sums in totals.collect():
        centroids[position, index] = np.array(component_sums) // n_members
    return Codebooks(centroids, codebooks.scale)
