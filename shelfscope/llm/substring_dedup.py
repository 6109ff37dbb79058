"""Substring deduplication: remove repeated passages from a corpus using fixed-block anchors.

Texts are split into blocks of half the minimum passage length, so every passage has a full block.

1. Index the blocks and probe the index with the rolling window at every word. A hit is a position
   whose words match an indexed block and also occur elsewhere.
2. Extend each hit to the minimum passage length, at every left and right offset. Identical
   extensions are counted rather than paired, so the cost is linear in the number of occurrences.
3. Merge extensions that occur at least twice into maximal repeats.

Anchors are truncated hashes, since a false positive only adds work. Extensions are compared using a
64-bit hash of each half.
"""

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfscope.llm.bundles import BUNDLE_BYTES, BundleStore
from shelfscope.llm.counting import (
    CountTable,
    KeyCounts,
    distinct_keys,
    is_shared,
    join_totals,
    find_shared_slots,
    materialize_and_free_shuffle,
)
from shelfscope.llm.words import (
    Words,
    chained,
    coverage_mask,
    from_buffers,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
    window_hashes,
)

RESULT_SCHEMA = """
    text STRING, n_words BIGINT, n_removed BIGINT,
    removed_spans ARRAY<STRUCT<first_word: BIGINT, n_words: BIGINT>>"""
_ANCHORS = CountTable(["anchor"], ["n_windows", "n_blocks"])
_EXTENSIONS = CountTable(["passage", "head"], ["slot"])
# Anchor bits beyond those needed to address every corpus byte; under 1% of blocks get a false hit.
_SPARE_ANCHOR_BITS = 6
_MAX_HASHED_ANCHORS = 1_000_000


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Remove every sequence of `min_words` words that is repeated within or across documents.

    All occurrences are removed, including the first. Repeats are detected on the original input
    only. Returns each row with the remaining `text` (whitespace preserved), `n_words`, `n_removed`
    and `removed_spans` (zero-based word positions). `bundle_bytes` limits the memory per task and
    does not affect the result.

    Null text becomes an empty string, and texts shorter than `min_words` words are unchanged. IDs
    are passed through and may be null. Duplicate rows count as repeats of each other. Empty input
    produces empty output, and output columns overwrite input columns of the same name.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    bundles = BundleStore(docs, bundle_bytes)
    anchor_bits = min(64, bundles.n_bytes.bit_length() + _SPARE_ANCHOR_BITS)
    make_passages = partial(_Passages, min_words=min_words, anchor_bits=anchor_bits)

    blocks_df = bundles.tally(_ANCHORS, lambda bundle: make_passages(bundle).blocks())
    index = materialize_and_free_shuffle(
        blocks_df.select("anchor").distinct(), "blocks"
    )
    windows_df = bundles.tally(_ANCHORS, lambda bundle: make_passages(bundle).anchors())
    matches = materialize_and_free_shuffle(
        _join_with_index(windows_df, index.rows), "indexed-windows"
    )
    index.release()
    anchors_df = materialize_and_free_shuffle(
        join_totals(_ANCHORS, matches.rows, bundles.n_bundles), "anchors"
    ).rows
    matches.release()
    extensions_df = bundles.tally(
        _EXTENSIONS,
        lambda bundle, totals: make_passages(bundle).extensions(totals)[0],
        anchors_df,
    )
    repeats_df = materialize_and_free_shuffle(
        find_shared_slots(_EXTENSIONS, extensions_df, bundles.n_bundles), "passages"
    ).rows
    return bundles.annotate(
        lambda bundle, totals: make_passages(bundle).without_repeats(totals),
        anchors_df.unionByName(repeats_df, allowMissingColumns=True),
        RESULT_SCHEMA,
    )


def _join_with_index(windows_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Semi-join windows to the index, using sort-merge only if its partitions are too big to hash.

    The index is materialized, so Spark automatically splits partitions skewed by a hot anchor.
    """
    n_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    use_hash_join = index_df.count() <= n_partitions * _MAX_HASHED_ANCHORS
    return windows_df.join(
        index_df.hint("shuffle_hash" if use_hash_join else "merge"),
        "anchor",
        "left_semi",
    )


class _Passages:
    """Rolling window hashes used to find repeated passages in one bundle's texts."""

    def __init__(self, bundle: pa.Table, min_words: int, anchor_bits: int):
        self.words = Words(bundle["text"])
        self.min_words = min_words
        self.block = (min_words + 1) // 2
        self.windows = window_hashes(self.words.hashes(), self.block)
        self.probes = np.flatnonzero(self.words.remaining >= self.block)
        self.unused_bits = np.uint64(64 - anchor_bits)
        self.is_block = self.words.position[self.probes] % self.block == 0

    @cached_property
    def probed(self) -> np.ndarray:
        """The anchor (truncated hash) of each rolling window."""
        return self.windows[self.probes] >> self.unused_bits << self.unused_bits

    def blocks(self) -> KeyCounts:
        """Count anchors for the fixed blocks only."""
        keys, counts = np.unique(self.probed[self.is_block], return_counts=True)
        return KeyCounts(keys[None], np.stack([counts, counts]))

    def anchors(self) -> KeyCounts:
        """Count the rolling windows and fixed blocks for each anchor."""
        keys, n_windows = np.unique(self.probed, return_counts=True)
        block_anchors = np.sort(self.probed[self.is_block])
        n_blocks = np.bincount(keys.searchsorted(block_anchors), minlength=len(keys))
        return KeyCounts(keys[None], np.stack([n_windows, n_blocks]))

    def extensions(self, totals: pa.Table) -> tuple[KeyCounts, np.ndarray, np.ndarray]:
        """Return the distinct keys, starts and slots of minimum-length passages containing a hit.

        Slots are assigned in hash order, so they are stable across passes over a bundle.
        """
        anchors = self.anchors()
        n_windows, n_blocks = _ANCHORS.totals_of(anchors, totals)
        repeated_anchors = pa.array(anchors.keys[0, (n_windows > 1) & (n_blocks > 0)])
        hits = self.probes[
            pc.is_in(self.probed, repeated_anchors).to_numpy(zero_copy_only=False)
        ]
        max_offset = self.min_words - self.block
        is_candidate = coverage_mask(
            np.maximum(hits - max_offset, 0), hits + 1, len(self.words)
        )
        starts = np.flatnonzero(is_candidate & (self.words.remaining >= self.min_words))
        head = self.windows[starts]
        tail = self.windows[starts + max_offset]
        keys, slots = distinct_keys(chained(head, tail), head)
        return KeyCounts(keys, np.arange(keys.shape[1])[None]), starts, slots

    def without_repeats(self, totals: pa.Table) -> pa.Table:
        """Remove repeated passages and return a table matching `RESULT_SCHEMA`."""
        words, (_, starts, slots) = self.words, self.extensions(totals)
        local_counts = np.bincount(slots)
        repeat_starts = starts[
            ((local_counts > 1) | is_shared(totals, len(local_counts)))[slots]
        ]
        is_removed = coverage_mask(
            repeat_starts, repeat_starts + self.min_words, len(words)
        )
        first = np.flatnonzero(
            is_removed & ((words.position == 0) | ~np.roll(is_removed, 1))
        )
        last = np.flatnonzero(
            is_removed & ((words.remaining == 1) | ~np.roll(is_removed, -1))
        )
        spans = to_struct_array(
            first_word=words.position[first].astype(np.int64), n_words=last - first + 1
        )
        return pa.table(
            {
                "text": _remove_spans(words, first, last).cast(pa.string()),
                "n_words": words.per_text,
                "n_removed": words.sum_per_text(is_removed),
                "removed_spans": to_list_array(
                    np.searchsorted(first, words.first), spans
                ),
            }
        )


def _remove_spans(words: Words, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """Remove the word spans from `first` to `last` (inclusive) and their trailing whitespace."""
    starts = words.starts[first]
    next_word_starts = np.append(words.starts, len(words.data))[last + 1]
    ends = np.minimum(next_word_starts, words.text_offsets[words.text_no[last] + 1])
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(words.data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    offset_shifts = lengths_to_offsets(ends - starts)[
        np.searchsorted(first, words.first)
    ]
    return from_buffers(words.data[keep_mask], words.text_offsets - offset_shifts)
