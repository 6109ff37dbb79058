"""Tests that the skew-resistant core operators match their naive equivalents."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, least, lit, sort_array, spark_partition_id

from shelfscope.operators.core import quantiles, ranking
from shelfscope.operators.core.components import connected_components
from shelfscope.operators.core.frames import union_all
from shelfscope.operators.core.lookup import Lookup
from shelfscope.operators.core.skew import two_sided_salted_join, salted_join
from tests.support.compare import assert_same_rows, rows
from tests.support.inputs import make_df

PROBABILITIES = [0.0, 0.25, 0.5, 0.9, 1.0]


def _samples() -> dict[str, list[float]]:
    rng = random.Random(2)
    return {
        "prices": [round(rng.lognormvariate(9, 2), 2) for _ in range(3000)],
        "one hot value": [499.0] * 1000 + [rng.uniform(0, 1000) for _ in range(2001)],
        "within one bucket": [0.3 + rng.random() * 1e-11 for _ in range(500)],
        "signed": [rng.gauss(0, 5) for _ in range(100)] + [0.0, 0.0],
        "single": [7.5],
        "pair": [1.0, 1e12],
    }


@pytest.mark.parametrize("name", _samples())
def test_global_quantiles_match_numpy(spark, name):
    values = _samples()[name]
    df = make_df(spark, "x DOUBLE", [(x,) for x in [*values, None]])
    actual = quantiles.global_quantiles(df, "x", PROBABILITIES)
    assert actual == pytest.approx(
        np.quantile(values, PROBABILITIES), rel=1e-15, abs=1e-15
    )


def test_global_quantiles_handle_empty_input_and_infinity(spark):
    assert quantiles.global_quantiles(make_df(spark, "x DOUBLE", []), "x", [0.5]) == [
        None
    ]
    df = make_df(spark, "x DOUBLE", [(1.0,), (2.0,), (math.inf,)])
    assert quantiles.global_quantiles(df, "x", [0.5, 1.0]) == [2.0, math.inf]


@pytest.mark.parametrize(
    "resolutions", [quantiles.MONEY_RESOLUTIONS, quantiles.RATIO_RESOLUTIONS]
)
def test_group_quantiles_match_numpy(spark, resolutions):
    pairs = [(name, x) for name, values in _samples().items() for x in [*values, None]]
    df = make_df(spark, "name STRING, x DOUBLE", [*pairs, ("only nulls", None)])
    probabilities_by_column = {f"q{index}": p for index, p in enumerate(PROBABILITIES)}
    actual_df = quantiles.group_quantiles(
        df, "x", probabilities_by_column, ["name"], resolutions
    )
    expected = [
        (name, *np.quantile(values, PROBABILITIES))
        for name, values in _samples().items()
    ]
    assert_same_rows(rows(actual_df), expected, tolerance=1e-15)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = ["hot"] * 300 + [None] * 50 + [f"key {n % 40}" for n in range(200)]
    left_df = make_df(spark, "id INT, key STRING", list(enumerate(keys)))
    right_rows = [("hot", 1), ("hot", 2), ("key 3", 3), (None, 4), ("unused", 5)]
    right_df = make_df(spark, "key STRING, value INT", right_rows)
    joined_df = salted_join(left_df, right_df, "key", ["id"], how, rows_per_slice=10)
    assert rows(joined_df) == rows(left_df.join(right_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    left_df = session.range(4000).withColumn("key", least("id", lit(1)))
    right_df = session.range(5).toDF("key")
    joined_df = salted_join(left_df, right_df, "key", ["id"], rows_per_slice=20)
    rows_per_partition = Counter(rows(joined_df.select(spark_partition_id())))
    assert max(rows_per_partition.values()) < 1000


@pytest.mark.parametrize(("n_left", "n_right"), [(3, 4000), (4000, 3), (200, 200)])
def test_two_sided_salted_join_spreads_hot_key_across_partitions(
    spark, n_left, n_right
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    left_df = session.range(n_left).selectExpr("least(id, 1) AS key", "id AS a")
    right_df = session.range(n_right).selectExpr("least(id, 1) AS key", "id AS b")
    joined_df = two_sided_salted_join(
        left_df, right_df, "key", ("a", "b"), rows_per_slice=20
    )
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    rows_per_partition = Counter(rows(joined_df.select(spark_partition_id())))
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 4


@pytest.mark.parametrize("max_inline_rows", [100, 2])
def test_inline_and_join_lookups_return_same_entries(spark, max_inline_rows):
    entries = [("a", 1), ("a", 2), ('"ё\n', 3), ("", 4), (None, 5), ("b", None)]
    lookup = Lookup(
        make_df(spark, "word STRING, n INT", entries), "word", max_inline_rows
    )
    input_rows = [
        (1, ["a", "x", "a"]),
        (2, ['"ё\n', "", None]),
        (3, []),
        (4, None),
        (5, ["b"]),
    ]
    input_rows += [(None, ["a"]), (None, ["a"]), (None, [""])]
    df = make_df(spark, "id INT, keys ARRAY<STRING>", input_rows)
    actual_df = lookup.attach(df, col("keys"), "found")
    assert lookup.is_inline == (max_inline_rows == 100)
    assert rows(actual_df.select("id", sort_array("found.n"))) == [
        (1, [1, 1, 2, 2]),
        (2, [3, 4]),
        (3, []),
        (4, []),
        (5, [None]),
        (None, [1, 2]),
        (None, [1, 2]),
        (None, [4]),
    ]


@pytest.mark.parametrize("max_edges_in_one_task", [10_000, 40])
def test_connected_components_handle_long_chains(spark, max_edges_in_one_task):
    chain = [(f"chain {n}", f"chain {n + 1}") for n in range(200)]
    star = [("star hub", f"star {n}") for n in range(150)]
    pairs = [(f"pair{n} a", f"pair{n} b") for n in range(60)]
    edges = [*chain, *star, *pairs, *pairs, ("pair0 b", "pair0 a"), ("loop", "loop")]
    edges_df = make_df(spark, "a STRING, b STRING", edges)
    node_labels = rows(connected_components(edges_df, max_edges_in_one_task))
    assert len(node_labels) == 201 + 151 + 120
    assert all(node.split()[0] == label.split()[0] for node, label in node_labels)
    assert len({label for _, label in node_labels}) == 62


def test_equal_counts_share_a_rank(spark):
    counts_df = make_df(
        spark, "name STRING, n BIGINT", [("a", 5), ("b", 9), ("c", 5), ("d", 1)]
    )
    ranked_df = ranking.with_rank_by_count(counts_df, "n")
    assert rows(ranked_df, "name", "place") == [("a", 2), ("b", 1), ("c", 2), ("d", 4)]


def test_union_all_accepts_dataframe_without_columns(spark):
    union_df = union_all(
        [make_df(spark, "a INT", [(1,), (1,)]), spark.range(0).select()]
    )
    assert rows(union_df) == [(1,), (1,)]
