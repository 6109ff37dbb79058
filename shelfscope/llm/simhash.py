"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) of word shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lit, lower, lpad

from shelfscope.llm.corpus import document_key, filter_documents_by_key
from shelfscope.llm.gray_index import MAX_PER_ROOT, find_spanning_edges
from shelfscope.llm.words import Words, lengths_to_offsets, iter_text_slices
from shelfscope.operators.core.components import connected_components
from shelfscope.operators.core.skew import salted_join
from shelfscope.storage.scratch import materialize

# Matches the seed of Spark's `xxhash64`, so shingle hashes can be reproduced in SQL.
_SEED = 42


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_per_root: int = MAX_PER_ROOT,
) -> DataFrame:
    """Cluster documents transitively by fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: `doc_id`, `fingerprint` (16 hex digits), `component_id` (the
    component's smallest ID), `component_size` and `kept`, which flags the document with that ID.
    `max_per_root` limits the work per task and does not affect the result.

    Null and empty texts have fingerprint 0 and are matched like any other. A null ID is kept only
    if its component has no other ID. Rows with the same ID and text are all counted and get the
    same `kept` value. Empty input produces empty output, and other columns are ignored.
    """
    return _group_duplicates(docs, shingle_words, max_distance, max_per_root).select(
        col("key.doc_id").alias("doc_id"),
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
        "component_size",
        (col("key") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one unmodified row per `find_near_duplicates` component, even for exact duplicates."""
    clustered_df = _group_duplicates(docs, shingle_words, max_distance, MAX_PER_ROOT)
    return filter_documents_by_key(docs, clustered_df.filter("key = keeper"))


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half the XXH64 shingle hashes.

    Shingles are word n-grams, with A-Z lowercased and words joined by a space. Repeated shingles
    count each time. A text with fewer than `shingle_words` words is treated as a single shingle.
    """

    @arrow_udf("long")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            hashes, text_indices = _shingle_hashes(Words(texts), shingle_words)
            yield pa.array(_majority_bits(hashes, text_indices, len(texts)))

    return compute_fingerprints(text)


def _group_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, max_per_root: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance <= 16:
        raise ValueError(
            "shingle_words must be at least 1, and max_distance from 0 to 16"
        )
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    hashed_df = materialize(
        docs.select(document_key().alias("key"), fingerprint), "fingerprints"
    )
    # Collapse documents with the same fingerprint into one row for the following steps.
    groups_df = hashed_df.groupBy("fingerprint").agg(
        F.min("key").alias("first"), count("*").alias("n")
    )
    groups_df = materialize(groups_df, "classes")

    labels_df = connected_components(
        find_spanning_edges(groups_df, max_distance, max_per_root)
    )
    duplicates_df = (
        groups_df.join(
            labels_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("label IS NOT NULL OR n > 1")
        .withColumn("label", coalesce("label", "fingerprint"))
    )
    duplicates_df = materialize(duplicates_df, "classes")
    components_df = duplicates_df.groupBy("label").agg(
        F.min("first").alias("keeper"), F.sum("n").alias("component_size")
    )
    duplicates_df = salted_join(duplicates_df, components_df, "label", ["fingerprint"])
    return salted_join(
        hashed_df, duplicates_df, "fingerprint", ["key"], "left"
    ).withColumns(
        {
            "keeper": coalesce("keeper", "key"),
            "component_size": coalesce("component_size", lit(1)),
        }
    )


def _shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each shingle and the index of its source text."""
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    is_word_byte = np.ones(offsets[-1], bool)
    is_word_byte[offsets[1:] - 1] = False
    joined_words = np.full(offsets[-1], ord(" "), np.uint8)
    joined_words[is_word_byte] = words.data[words.inside]
    buffer = joined_words.tobytes().lower()
    hash_fn = xxhash.xxh64_intdigest

    first_words = np.flatnonzero((words.remaining >= width) | (words.position == 0))
    ends = offsets[first_words + np.minimum(words.remaining[first_words], width)] - 1
    hashes = [
        hash_fn(buffer[a:b], _SEED)
        for a, b in zip(offsets[first_words].tolist(), ends.tolist())
    ]
    return np.array(hashes, "<u8"), words.text_no[first_words].astype(np.int64)


def _majority_bits(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's bitwise majority hash. Counting by byte is 8x less work than by bit."""
    bit_table = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=n_texts * 256).reshape(-1, 256)
        @ bit_table
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    has_majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=n_texts)[:, None]
    )
    return np.packbits(has_majority, bitorder="little").view("<i8")
