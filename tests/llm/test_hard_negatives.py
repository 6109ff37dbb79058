"""Tests for hard-negative mining and the underlying threshold algorithm."""

import random
from math import inf

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, when

from shelfscope.llm.hard_negatives import mine_hard_negatives
from shelfscope.llm.sorted_lists import SortedLists
from tests.llm.support import (
    EDGE_CASE_VECTORS,
    make_embeddings_df,
    get_physical_plan,
    quantize_valid_rows,
    with_clashing_columns,
)
from tests.support.compare import rows

SMALL_VECTORS = st.lists(st.integers(-3, 3), min_size=3, max_size=3)


def _dot_product(anchor, vector):
    return sum(a * b for a, b in zip(anchor, vector, strict=True))


def _brute_force(embeddings, is_anchor, n_dims):
    valid_rows = [
        row for row in quantize_valid_rows(embeddings, 256, n_dims) if None not in row
    ]
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if is_anchor(row[0])
    ):
        ranked = sorted(
            (-_dot_product(anchor, v), vec_id, label)
            for vec_id, v, label in valid_rows
            if vec_id != anchor_id
        )
        for negated_pos_score, positive_id, _ in [
            row for row in ranked if row[2] == anchor_label
        ][:5]:
            negatives = [
                (vec_id, -negated_pos_score, -negated_score)
                for negated_score, vec_id, label in ranked
                if label != anchor_label
                and -80 * negated_pos_score
                <= -100 * negated_score
                <= -100 * negated_pos_score
            ]
            for rank, negative in enumerate(negatives[:5], 1):
                yield anchor_id, positive_id, rank, *negative


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(SMALL_VECTORS, st.booleans()), max_size=60),
    SMALL_VECTORS,
    st.lists(
        st.tuples(st.integers(-20, 20), st.integers(-20, 30)), min_size=1, max_size=3
    ),
    st.integers(1, 4),
)
def test_threshold_algorithm_matches_brute_force(candidates, anchor, windows, k):
    index = SortedLists(
        np.array([vector for vector, _ in candidates], np.int64).reshape(-1, 3), 3
    )
    result = index.search(
        np.array(anchor),
        windows,
        k,
        np.array([eligible for _, eligible in candidates], bool),
    )
    ranked = sorted(
        (-_dot_product(anchor, vector), idx)
        for idx, (vector, eligible) in enumerate(candidates)
        if eligible
    )
    expected = [
        (window_idx, idx, -negated_score)
        for window_idx, (min_score, max_score) in enumerate(windows)
        for negated_score, idx in [
            row for row in ranked if min_score <= -row[0] <= max_score
        ][:k]
    ]
    assert list(zip(result.windows, result.rows, result.scores)) == expected


@pytest.mark.parametrize("anchor", [(9, 5, 0), (-9, 5, 0), (0, 0, -1)])
def test_search_terminates_early(anchor):
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    index = SortedLists(vectors, 9)
    all_eligible = np.ones(len(vectors), bool)
    result = index.search(np.array(anchor), [(-inf, inf)], 5, all_eligible)
    assert (
        result.rows.tolist()
        == np.argsort(-vectors @ anchor, kind="stable")[:5].tolist()
    )
    assert result.n_scored < len(vectors) / 5
    assert (
        index.search(np.array(anchor), [(20_000, 30_000)], 5, all_eligible).n_scored
        <= 10
    )


def test_tie_with_threshold_does_not_stop_search():
    index = SortedLists(np.ones((100, 2), np.int64), 1)
    result = index.search(np.array([1, 1]), [(2, 2)], 3, np.ones(100, bool))
    assert result.rows.tolist() == [0, 1, 2]


@pytest.mark.parametrize("block_components", [150, 1 << 20])
def test_mining_matches_brute_force_for_any_block_size(spark, block_components):
    rng = random.Random(1)
    embeddings = [
        (
            vec_id,
            [rng.randint(-4, 4) / 8 for _ in range(4)],
            rng.choice((0, 0, 0, 1, 2, None)),
        )
        for vec_id in range(-20, 200)
    ]
    embeddings += [
        (vec_id, [0.5, 0.25, 0.0, -0.25], vec_id % 2) for vec_id in range(200, 300)
    ]
    embeddings += [
        (300 + 5 * idx, vector, 1) for idx, vector in enumerate(EDGE_CASE_VECTORS)
    ]
    embeddings += [(None, [9.0] * 4, 0), (1000, [1.0] * 4, 7)]
    is_anchor = col("vec_id") % 5 == 0
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, embeddings),
        is_anchor,
        block_components=block_components,
    )
    expected = sorted(_brute_force(embeddings, lambda vec_id: vec_id % 5 == 0, 4))
    assert rows(triplets_df) == expected
    assert len(expected) > 500


def test_score_range_is_inclusive_and_empty_when_positive_scores_below_zero(spark):
    components = {
        0: 1,
        1: 100,
        2: -50,
        3: 0,
        4: 101,
        5: 100,
        6: 80,
        7: 79,
        8: 0,
        9: -45,
        10: -50,
    }
    embeddings = [
        (vec_id, [component / 256], int(vec_id > 3))
        for vec_id, component in components.items()
    ]
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, embeddings), col("vec_id") == 0
    )
    assert rows(triplets_df) == [
        (0, 1, 1, 5, 100, 100),
        (0, 1, 2, 6, 100, 80),
        (0, 3, 1, 8, 0, 0),
    ]


def test_scores_stay_exact_beyond_double_precision(spark):
    embeddings = [
        (vec_id, [2.0**22, (9 - vec_id) / 256, 2.0**30 * (vec_id == 5)], vec_id // 2)
        for vec_id in range(6)
    ]
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, embeddings), col("vec_id") == 0
    )
    assert (
        rows(triplets_df)
        == sorted(_brute_force(embeddings, lambda vec_id: vec_id == 0, 3))
        != []
    )


def test_mining_ignores_duplicate_rows_and_extra_columns(spark):
    embeddings = [(0, [1.0], 0), (1, [1.0], 0), (2, [1.0], 1)] * 2 + [(2, [3.0], 4)]
    embeddings_df = with_clashing_columns(
        make_embeddings_df(spark, embeddings)
    ).withColumns(
        {
            "label": expr("if(vec_id < 2, 'cat', 'dog')"),
            "vector": lit(1),
            "rank": lit(1),
        }
    )
    triplets_df = mine_hard_negatives(embeddings_df, when(col("vec_id") == 0, True))
    assert rows(triplets_df) == [(0, 1, 1, 2, 65536, 65536)]


def test_empty_input_or_no_anchors_returns_no_triplets(spark):
    assert rows(mine_hard_negatives(make_embeddings_df(spark, []), lit(True))) == []
    assert (
        rows(
            mine_hard_negatives(make_embeddings_df(spark, [(1, [1.0], 0)]), lit(False))
        )
        == []
    )


def test_tiling_avoids_cross_join_and_extra_shuffle(spark):
    plan = get_physical_plan(
        mine_hard_negatives(make_embeddings_df(spark, [(1, [1.0], 0)]), lit(True))
    )
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "hashpartitioning(tile")
    )
