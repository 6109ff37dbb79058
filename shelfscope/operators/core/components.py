"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import sys
from collections.abc import Hashable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shelfscope.operators.core.skew import salted_join
from shelfscope.storage.scratch import Interim

# Pickle the union-find UDF by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EDGES_IN_ONE_TASK = 250_000


def connected_components(
    edges: DataFrame, max_edges_in_one_task: int = MAX_EDGES_IN_ONE_TASK
) -> DataFrame:
    """Find the connected components of an undirected graph with edge endpoints `a` and `b`.

    Returns `node` and `label` (a node ID) for every node with an edge to another node. Two nodes
    share a label if and only if a path connects them.

    Each iteration merges every node into its neighbour with the lowest hash. This shrinks any
    graph by a constant factor, so even a long path needs only O(log n) iterations, each on less
    data. Overhead would dominate the final iterations, so once the remaining edge count is small
    enough, a single task finishes with union-find.
    """
    graph = _materialize_simple_graph(edges)
    merge_history: list[Interim] = []
    while graph.rows.count() > max_edges_in_one_task:
        merges = Interim(
            _lowest_neighbours(graph.rows, seed=len(merge_history)), "merges"
        )
        merge_history.append(merges)
        partly_relabelled = Interim(_relabel(graph.rows, "a", merges.rows), "edges")
        graph.release()
        graph = _materialize_simple_graph(
            _relabel(partly_relabelled.rows, "b", merges.rows)
        )
        partly_relabelled.release()

    schema = graph.rows.toDF("node", "label").schema
    labels = Interim(graph.rows.coalesce(1).mapInPandas(_union_find, schema), "labels")
    graph.release()
    for merges in reversed(merge_history):
        previous_labels = labels
        labels = Interim(_relabel(merges.rows, "label", labels.rows), "labels")
        previous_labels.release()
        merges.release()
    return labels.rows


def _materialize_simple_graph(edges: DataFrame) -> Interim:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return Interim(ordered.where(col("a") != col("b")).distinct(), "edges")


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), name), col(name).alias("label")) for name in "ab"
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("lower_end")
        )
        .groupBy("node")
        .agg(F.min("lower_end")["label"].alias("label"))
    )


def _relabel(pairs: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    replacements = labels.select(
        col("node").alias(column), col("label").alias("replacement")
    )
    joined = salted_join(pairs, replacements, column, pairs.columns, how="left")
    return joined.withColumn(column, coalesce("replacement", column)).select(
        pairs.columns
    )


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parents: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"]):
            lower_root, higher_root = sorted((find_root(a), find_root(b)))
            parents[higher_root] = lower_root
    yield pd.DataFrame(
        [(node, find_root(node)) for node in parents], columns=["node", "label"]
    )
