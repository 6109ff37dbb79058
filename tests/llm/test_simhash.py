"""Tests for SimHash fingerprints and the Gray-order index."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from shelfscope.llm.gray_index import gray_rank, find_spanning_edges
from shelfscope.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_corpus_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import rows


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def _connected_components(adjacency):
    labels = np.arange(len(adjacency))
    while (
        labels != (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def _adjacency_matrix(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def test_fingerprints_and_components_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "äöü",
        "ÄÖÜ",
        "a b c d e",
        generate_text(9, 20_000),
    ]
    for seed in range(5):
        words = generate_text(seed, 400).split()
        for edit in range(8):
            words[edit * 40] = "edited"
            texts.append(" ".join(words))
    fingerprints = [_fingerprint(text) for text in texts]
    components = _connected_components(_adjacency_matrix(fingerprints, 4))
    assert 10 < len(set(components)) < len(texts) - 10
    result_df = find_near_duplicates(make_corpus_df(spark, texts))
    assert rows(
        result_df, "doc_id", "fingerprint", "component_id", "component_size"
    ) == [
        (i, f"{fingerprints[i]:016x}", component, components.count(component))
        for i, component in enumerate(components)
    ]


@pytest.mark.parametrize(
    ("distance", "max_per_root"), [(4, 100_000), (4, 200), (1, 8), (0, 10)]
)
def test_index_preserves_connectivity_with_skewed_roots(spark, distance, max_per_root):
    rng = random.Random(distance)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [rng.getrandbits(64) for _ in range(100)] + [0, 2**64 - 1]
    values += [flip_bits(values[0], rng.randint(1, 7)) for _ in range(900)]
    for _ in range(400):
        values.append(flip_bits(values[-1], rng.randint(1, 5)))
    values = np.unique(np.array(values, np.uint64))
    signed_values = values.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(zip(signed_values)), "fingerprint BIGINT"
    )

    adjacency = np.eye(len(values), dtype=bool)
    for edge in find_spanning_edges(fingerprints_df, distance, max_per_root).collect():
        src, dst = map(signed_values.index, edge)
        adjacency[src, dst] = adjacency[dst, src] = True
    assert _connected_components(adjacency) == _connected_components(
        _adjacency_matrix(values, distance)
    )


def test_gray_rank_inverts_gray_code(spark):
    ranks_df = spark.range(100).select(xxhash64("id").alias("rank"))
    gray_code = col("rank").bitwiseXOR(shiftrightunsigned("rank", 1))
    assert ranks_df.filter(gray_rank(gray_code) != col("rank")).isEmpty()


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    docs = [
        (None, "A b"),
        (5, "a B"),
        (5, "a B"),
        (6, "a  b"),
        (8, None),
        (9, ""),
        (None, "alone"),
    ]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(make_corpus_df(spark, docs))
    )
    assert set(rows(deduped_df, "doc_id", "text")) == {
        (5, "a B"),
        (8, None),
        (None, "alone"),
    }
    assert deduped_df.count() == 3
    assert_input_columns_preserved(deduped_df)
