"""Test similarity grouping, community detection and running totals against reference results."""

import random
from fractions import Fraction
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import desc

from shelfscope.operators.core import similarity
from shelfscope.operators.core.communities import detect_weighted_communities
from shelfscope.operators.core.prefix_sums import with_running_totals
from shelfscope.operators.core.similarity import find_similarity_groups
from shelfscope.session import clone_session
from tests.support.compare import rows
from tests.support.inputs import make_df

TOKEN_SET_SCHEMA = "node STRING, block STRING, tokens ARRAY<STRING>"


def _groups(labels_df):
    nodes_by_label = {}
    for node, label in rows(labels_df, "node", "label"):
        nodes_by_label.setdefault(label, set()).add(node)
    return {frozenset(group) for group in nodes_by_label.values()}


def _groups_from_all_pairs(token_sets, threshold):
    group_by_node = {node: frozenset([node]) for node, _, _ in token_sets}
    for (a, a_block, a_tokens), (b, b_block, b_tokens) in combinations(token_sets, 2):
        intersection = set(a_tokens) & set(b_tokens)
        union = set(a_tokens) | set(b_tokens)
        if (
            a_block == b_block
            and intersection
            and len(intersection) >= threshold * len(union)
        ):
            merged = group_by_node[a] | group_by_node[b]
            group_by_node |= dict.fromkeys(merged, merged)
    return {group for group in group_by_node.values() if len(group) > 1}


@pytest.mark.parametrize(
    ("threshold", "max_bucket_sets"),
    [("0.85", 200), ("0.85", 2), ("0.6", 3), ("0.3", 4)],
)
def test_similarity_groups_match_all_pairs_comparison(
    spark, threshold, max_bucket_sets
):
    rng = random.Random(threshold)
    vocabulary = [f"w{i}" for i in range(30)]
    samples = [("", []), ("", [])]
    for cluster_id in range(45):
        tokens = set(rng.sample(vocabulary, rng.choice((1, 2, 3, 7, 12, 20))))
        for _ in range(6):
            samples.append((f"block {cluster_id % 9}", sorted(tokens)))
            tokens = tokens ^ set(rng.sample(vocabulary, rng.randint(1, 3)))
    samples += [("hot", [*vocabulary[:14], f"own {i}"]) for i in range(60)]
    samples += [
        ("hot", [*vocabulary[:14], f"own {i // 2}", f"more {i}", "x"])
        for i in range(16)
    ]
    token_sets = [(str(i), block, tokens) for i, (block, tokens) in enumerate(samples)]
    labels_df = find_similarity_groups(
        make_df(spark, TOKEN_SET_SCHEMA, token_sets), float(threshold), max_bucket_sets
    )
    expected = _groups_from_all_pairs(token_sets, Fraction(threshold))
    assert _groups(labels_df) == expected
    assert len(expected) > 9


def test_sets_are_not_assigned_to_buckets_that_cannot_produce_matches(
    spark, monkeypatch
):
    original_compare = similarity._compared
    entry_counts = []

    def compare_spy(entries_df, threshold):
        entry_counts.append(entries_df.count())
        return original_compare(entries_df, threshold)

    monkeypatch.setattr(similarity, "_compared", compare_spy)
    # Sets with different model tokens fall below the similarity threshold, regardless of maker.
    token_sets = [
        (str(i), "", [f"model {i // 2}", f"maker {i // 20}", *"abcdefgh"[i % 2 :]])
        for i in range(200)
    ]
    labels_df = find_similarity_groups(
        make_df(spark, TOKEN_SET_SCHEMA, token_sets), 0.85
    )
    assert (
        _groups(labels_df)
        == _groups_from_all_pairs(token_sets, Fraction("0.85"))
        != set()
    )
    assert entry_counts == [len(token_sets)]


@pytest.mark.parametrize("max_ranked", [1, 12])
def test_similarity_groups_are_independent_of_ranked_token_limit(
    spark, monkeypatch, max_ranked
):
    monkeypatch.setattr(similarity, "MAX_RANKED_TOKENS", max_ranked)
    rng = random.Random(5)
    vocabulary = [*"abcdefgh", '"', "\\", "é 😀", ""]
    token_sets = [
        (i, None, rng.sample(vocabulary, rng.randint(1, 9))) for i in range(120)
    ]
    labels_df = find_similarity_groups(
        make_df(spark, TOKEN_SET_SCHEMA.replace("STRING", "INT", 1), token_sets),
        0.75,
        9,
    )
    assert (
        _groups(labels_df)
        == _groups_from_all_pairs(token_sets, Fraction("0.75"))
        != set()
    )


def test_community_detection_separates_cliques_and_assigns_nodes_by_weight(spark):
    cliques = [range(5), range(5, 10), (20, 21)]
    edges = [(a, b, 1.0) for clique in cliques for a, b in permutations(clique, 2)]
    edges += [
        (4, 5, 0.9),
        (5, 4, 0.9),
        (30, 0, 0.4),
        (30, 1, 0.4),
        (30, 9, 0.7),
        (31, 30, 0.1),
    ]
    edges_df = make_df(spark, "node INT, neighbour INT, weight DOUBLE", edges)
    assert _groups(detect_weighted_communities(edges_df)) == {
        frozenset([*cliques[0], 30, 31]),
        *map(frozenset, cliques[1:]),
    }


def test_running_totals_accumulate_across_range_partitions(spark):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    df = session.range(400).selectExpr(
        "id", "id % 10 = 0 AS side", "id * 7 % 150 AS score"
    )
    totals_df = with_running_totals(
        df, [desc("score")], {"total": "id"}, within=["side"]
    )
    input_rows = rows(df)
    assert rows(totals_df, "id", "total") == [
        (
            i,
            sum(
                j
                for j, side_j, score_j in input_rows
                if side_j == side_i and score_j >= score_i
            ),
        )
        for i, side_i, score_i in input_rows
    ]
