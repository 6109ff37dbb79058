"""Tests for product quantisation with subvectors kept partitioned by cluster."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from shelfscope.llm import queries
from shelfscope.llm.vector_codes import (
    Codebooks,
    PartitionedSubvectors,
    decode_vectors,
    encode_vectors,
    train_codebooks,
    with_label_errors,
)
from tests.llm.support import (
    EDGE_CASE_VECTORS,
    assert_input_columns_preserved,
    make_embeddings_df,
    get_physical_plan,
    quantize_valid_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, rows


def _reference_kmeans(data, n_parts, subvector_dim, n_centroids):
    """Run k-means per subspace and return the codebooks and each valid row's (id, code, error, label)."""
    valid_rows = quantize_valid_rows(data, 1024, n_parts * subvector_dim)
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    codebooks, assignments = [], []
    for subvectors in np.hsplit(
        np.array([vector for _, vector, _ in valid_rows]), n_parts
    ):
        centroids = subvectors[:n_centroids].copy()
        for _ in range(4):
            cluster_ids = (
                ((subvectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            )
            for cluster_id in set(cluster_ids):
                centroids[cluster_id] = (
                    subvectors[cluster_ids == cluster_id].sum(axis=0)
                    // (cluster_ids == cluster_id).sum()
                )
        distances = ((subvectors[:, None] - centroids) ** 2).sum(axis=2)
        codebooks.append(centroids.tolist())
        assignments.append(
            list(zip(distances.argmin(axis=1).tolist(), distances.min(axis=1).tolist()))
        )
    return codebooks, [
        (
            vec_id,
            bytes(index for index, _ in row_assignments),
            sum(error for _, error in row_assignments),
            label,
        )
        for (vec_id, _, label), *row_assignments in zip(valid_rows, *assignments)
    ]


def test_query_matches_reference_kmeans_on_sample(spark, sample_dir):
    columns = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    data = list(zip(columns["vec_id"], columns["embedding"], columns["label"]))
    codebooks, encoded_rows = _reference_kmeans(data, 4, len(data[0][1]) // 4, 256)
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    label_errors = Counter()
    for _, _, error, label in encoded_rows:
        label_errors[label] += error
    assert rows(queries.vector_codes(spark, sample_dir)) == [
        (vec_id, code.hex(), error, label_errors[label], digest)
        for vec_id, code, error, label in encoded_rows
    ]


@pytest.mark.parametrize(
    ("n_parts", "width", "owner_components"), [(2, 2, 200), (3, 2, 1 << 20)]
)
def test_edge_cases_ties_and_duplicates_match_reference_kmeans(
    spark, n_parts, width, owner_components
):
    rng = random.Random(2)
    data = [
        (vec_id, [rng.randint(-6, 6) / 1024 for _ in range(4)], None)
        for vec_id in range(-3, 150)
    ]
    data += [
        (vec_id, [0.001, -0.001, 0.0, 0.002], 1)
        for vec_id in (-5, -4, *range(150, 250))
    ]
    data += [(300 + i, vector, 2) for i, vector in enumerate(EDGE_CASE_VECTORS)]
    data += [(None, [0.5] * 4, 3), data[0], data[0], (-9, None, 0)]
    vectors_df = make_embeddings_df(spark, data)
    codebooks = train_codebooks(
        vectors_df, n_parts, 9, owner_components=owner_components
    )
    expected_centroids, expected_rows = _reference_kmeans(data, n_parts, width, 9)
    assert codebooks.entries.tolist() == expected_centroids
    encoded_df = encode_vectors(vectors_df, codebooks)
    assert_same_rows(
        rows(encoded_df, "vec_id", "code", "error", "label"), expected_rows
    )


def test_migrates_only_reassigned_subvectors_and_aggregates_without_shuffle(spark):
    vectors_df = spark.range(100).selectExpr("id AS vec_id", "array(id) AS vector")
    subvectors = PartitionedSubvectors(
        vectors_df, Codebooks(np.array([[[0], [100]]]), 1), n_owners=4
    )
    updated_codebooks = Codebooks(np.array([[[0], [80]]]), 1)
    assert subvectors.migrate(updated_codebooks) == 10
    assert "Exchange" not in get_physical_plan(subvectors.cell_sums())
    cells = rows(subvectors.cell_sums(), "entry", "salt", "n_members")
    assert [cell[:2] for cell in cells] == [
        (entry, salt) for entry in (0, 1) for salt in range(4)
    ]
    assert sum(n for entry, _, n in cells if entry == 0) == 41
    assert subvectors.migrate(updated_codebooks) == 0


def test_distances_are_exact_beyond_double_precision():
    codebooks = Codebooks(np.array([[[2**40, 0], [2**40, 3], [2**40, 1]]]), 1)
    index, distance = codebooks.nearest(0, np.array([[2**40, 2], [2**40 + 1, 1]]))
    assert (index.tolist(), distance.tolist()) == ([1, 2], [1, 1])


def test_vectors_round_trip_with_fewer_rows_than_centroids(spark):
    data = [(1, [0.1, -0.2, 0.3, 0.4], 5), (2, [0.9, 0.8, -0.7, 0.6], None)]
    vectors_df = with_clashing_columns(make_embeddings_df(spark, data)).withColumn(
        "code", lit(0)
    )
    codebooks = train_codebooks(vectors_df, n_rounds=1)
    encoded_df = with_label_errors(encode_vectors(vectors_df, codebooks))
    assert rows(encoded_df, "code", "error", "label_error") == [
        (b"\0" * 4, 0, 0),
        (b"\1" * 4, 0, 0),
    ]
    assert_input_columns_preserved(encoded_df)
    codes_df = encoded_df.select("vec_id", "code").union(spark.sql("SELECT 3, NULL"))
    *decoded_rows, null_row = rows(
        decode_vectors(codes_df, codebooks), "vec_id", "embedding"
    )
    assert np.allclose(
        [row[1] for row in decoded_rows], [row[1] for row in data], atol=0.5 / 1024
    )
    assert null_row == (3, None)


def test_no_valid_vectors_yields_empty_codebooks_and_codes(spark):
    vectors_df = make_embeddings_df(spark, [(1, None, 0)])
    codebooks = train_codebooks(vectors_df)
    assert codebooks.digest == hashlib.sha256(b"").hexdigest()
    assert rows(with_label_errors(encode_vectors(vectors_df, codebooks))) == []
