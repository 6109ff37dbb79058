"""Link 64-bit fingerprints within a Hamming distance using a Gray-order hierarchical index.

Neighbours in Gray order share most of their leading bits. Each index node stores the masked bit
pattern common to all fingerprints in its subtree (Tang et al., 2015). Masks only grow with depth,
so the distance between two nodes is a lower bound for their descendants, and a pair of subtrees is
pruned once that bound exceeds the limit.

The index is partitioned across the cluster by root. Given `max_distance + 1` disjoint masks, close
fingerprints agree on at least one, so they share the root with that mask and pattern. Oversized
roots are split the same way on their remaining bits, without losing any edges.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    call_function,
    col,
    count,
    explode,
    getbit,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
)

from shelfscope.operators.core.frames import union_all
from shelfscope.operators.core.skew import salted_join
from shelfscope.storage.scratch import materialize

MAX_PER_ROOT = 100_000
_FAN_OUT = 4
_PAIRS_PER_STEP = 1 << 14


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_per_root: int = MAX_PER_ROOT
) -> DataFrame:
    """Return edges (`a`, `b`) among distinct `fingerprint` values, at most one per root and value.

    The edges form the same connected components as all pairs within `max_distance` differing bits.
    """

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for values, root_ids in _rebatch_by_root(batches):
            representatives = _find_representatives(
                _index(values.view(np.uint64), root_ids), max_distance
            )
            has_edge = representatives != np.arange(len(values))
            yield pa.record_batch(
                {"a": values[has_edge], "b": values[representatives[has_edge]]}
            )

    return (
        _assign_roots(
            fingerprints, max_distance + 1, max(max_per_root, 2**max_distance)
        )
        .select("root.mask", "root.pattern", "fingerprint")
        .repartition("mask", "pattern")
        .sortWithinPartitions("mask", "pattern", gray_rank(col("fingerprint")))
        .mapInArrow(find_partition_edges, "a BIGINT, b BIGINT")
    )


def gray_rank(code: Column) -> Column:
    """Return the rank of a 64-bit value in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code


def _assign_roots(
    fingerprints: DataFrame, n_masks: int, max_per_root: int
) -> DataFrame:
    empty_mask = lit(0).cast("long")
    full_mask = lit(-1).cast("long")
    masks = (
        fingerprints.sparkSession.range(1)
        .select(_split_bits_into_masks(full_mask, n_masks))
        .first()[0]
    )
    pending = _split_roots(fingerprints, empty_mask, lit(masks))
    finished = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        root_stats = pending.groupBy("root").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = root_stats.filter(col("size") > max_per_root)
        oversized = oversized.select(
            "root",
            "size",
            _split_bits_into_masks(col("varying"), n_masks).alias("masks"),
        )
        oversized = materialize(oversized, "roots")
        if oversized.isEmpty():
            return union_all([*finished, pending])
        pending = salted_join(
            pending, oversized, "root", ["fingerprint"], "left", "size"
        )
        pending = materialize(pending, "roots")
        finished.append(pending.filter("masks IS NULL").select("root", "fingerprint"))
        pending = materialize(
            _split_roots(pending, col("root.mask"), col("masks")).distinct(), "roots"
        )


def _split_bits_into_masks(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits of a value round-robin across `n_masks` disjoint masks."""
    positions = F.filter(sequence(lit(0), lit(63)), lambda pos: getbit(bits, pos) == 1)
    one = lit(1).cast("long")
    zero = lit(0).cast("long")

    def build_mask(mask_idx: Column) -> Column:
        mask_positions = F.filter(
            positions, lambda _, index: index % n_masks == mask_idx
        )
        single_bits = transform(
            mask_positions, lambda pos: call_function("shiftleft", one, pos)
        )
        return aggregate(single_bits, zero, lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(n_masks - 1)), build_mask)


def _split_roots(df: DataFrame, parent_mask: Column, masks: Column) -> DataFrame:
    df = df.select(
        "fingerprint", parent_mask.alias("shared"), explode(masks).alias("added")
    )
    mask = col("shared").bitwiseOR(col("added"))
    root = struct(
        mask.alias("mask"), mask.bitwiseAND(col("fingerprint")).alias("pattern")
    )
    return df.select(root.alias("root"), "fingerprint")


def _rebatch_by_root(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted input so that no root spans batches, yielding (fingerprints, root IDs)."""
    buffer = np.zeros((3, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        root_ids = np.cumsum(np.diff(buffer[:2], prepend=buffer[:2, :1]).any(axis=0))
        last_root_start = np.searchsorted(root_ids, root_ids[-1])
        yield buffer[2, :last_root_start], root_ids[:last_root_start]
        buffer = buffer[:, last_root_start:]
    yield buffer[2], np.zeros(buffer.shape[1], np.int64)


class _TreeLevel(NamedTuple):
    """The nodes at one tree level. `children` and `leaves` are offsets into the lower levels."""

    ones: np.ndarray
    zeros: np.ndarray
    children: np.ndarray
    leaves: np.ndarray

    def differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a lower bound on the Hamming distance between leaves of nodes `a` and `b`."""
        return np.bitwise_count(
            self.ones[a] & self.zeros[b] | self.zeros[a] & self.ones[b]
        )


def _index(values: np.ndarray, root_ids: np.ndarray) -> list[_TreeLevel]:
    """Build the tree levels bottom-up, from the fingerprints to one node per root."""
    offsets = np.arange(len(values) + 1)
    levels = [_TreeLevel(values, ~values, offsets, offsets)]
    while (root_ids[1:] == root_ids[:-1]).any():
        child_level = levels[-1]
        starts = np.flatnonzero(
            (np.arange(len(root_ids)) - root_ids.searchsorted(root_ids)) % _FAN_OUT == 0
        )
        shared_bits = (
            np.bitwise_and.reduceat(bits, starts)
            for bits in (child_level.ones, child_level.zeros)
        )
        child_offsets = np.append(starts, len(root_ids))
        levels.append(
            _TreeLevel(*shared_bits, child_offsets, child_level.leaves[child_offsets])
        )
        root_ids = root_ids[starts]
    return levels


def _find_representatives(levels: list[_TreeLevel], max_distance: int) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component within its root.

    Node pairs are expanded depth first in bounded batches. Pairs whose leaves are already in one
    component are skipped, which avoids an all-pairs comparison in dense clusters.
    """
    parent = np.arange(len(levels[0].ones))
    run_ids = parent.copy()
    roots = np.arange(len(levels[-1].ones))
    stack = [(len(levels) - 1, roots, roots)]
    while stack:
        height, a, b = stack.pop()
        if height == 0:
            _union_sets(parent, a, b)
            run_ids = np.cumsum(np.diff(parent, prepend=0) != 0)
            continue
        level = levels[height]
        should_expand = parent[level.leaves[a]] != parent[level.leaves[b]]
        for node in (a, b):
            should_expand |= (
                run_ids[level.leaves[node]] != run_ids[level.leaves[node + 1] - 1]
            )
        a, b = _child_pairs(level.children, a[should_expand], b[should_expand])
        within_distance = levels[height - 1].differences(a, b) <= max_distance
        a, b = a[within_distance], b[within_distance]
        batches = (
            slice(i, i + _PAIRS_PER_STEP) for i in range(0, len(a), _PAIRS_PER_STEP)
        )
        stack.extend((height - 1, a[batch], b[batch]) for batch in batches)
    return parent


def _child_pairs(
    child_offsets: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, ...]:
    left_idx, right_idx = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    left = child_offsets[a, None] + left_idx
    right = child_offsets[b, None] + right_idx
    is_valid = (
        (left < child_offsets[a + 1, None])
        & (right < child_offsets[b + 1, None])
        & (left <= right)
    )
    return left[is_valid], right[is_valid]


def _union_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while (parent[a] != parent[b]).any():
        representatives = parent[a], parent[b]
        np.minimum.at(
            parent, np.maximum(*representatives), np.minimum(*representatives)
        )
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]
