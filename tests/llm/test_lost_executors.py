"""Test that operators using caches, blocks or in-memory state tolerate lost shuffle output."""

import pytest

from shelfscope.llm import queries
from tests.support.compare import rows


@pytest.mark.parametrize("query", [queries.hard_negatives, queries.vector_codes])
def test_vector_operators_return_same_rows_after_shuffle_loss(
    spark, sample_dir, request, query
):
    baseline = rows(query(spark, sample_dir))
    request.getfixturevalue("losing_shuffle_output")
    assert baseline and rows(query(spark, sample_dir)) == baseline


def test_task_retries_do_not_duplicate_cached_token_counts(
    spark, sample_dir, output_dir, request
):
    baseline = rows(queries.token_counts(spark, sample_dir))
    request.getfixturevalue("losing_shuffle_output")
    assert (
        rows(queries.token_counts(spark, sample_dir, cache_dir=output_dir)) == baseline
    )
    cache_df = spark.read.parquet(output_dir)
    assert cache_df.count() == cache_df.select("content").distinct().count()
    warm_run_df = queries.token_counts(spark, sample_dir, cache_dir=output_dir)
    assert warm_run_df.filter("NOT was_cached").isEmpty()
