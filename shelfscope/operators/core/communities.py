"""Community detection by weighted label propagation (Raghavan, Albert and Kumara, 2007)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least, max_by, struct

from shelfscope.operators.core.skew import salted_join
from shelfscope.storage.scratch import Interim

MAX_SWEEPS = 20
# Round summed weights so that floating-point summation order does not affect comparisons.
_DECIMALS = 9


def detect_weighted_communities(
    edges: DataFrame, max_iterations: int = MAX_SWEEPS
) -> DataFrame:
    """Detect communities in a graph of edges from `node` to `neighbour` with a positive `weight`.

    Returns `node` and `label` (a node ID) for both endpoints of every edge. Undirected edges must
    be supplied in both directions. Each node adopts the label with the highest total weight among
    its neighbours, keeping its current label in a tie. Unlike connected components, dense clusters
    stay separate even if a few edges connect them. Runs until convergence or `max_iterations`.

    Updates are synchronous, so two neighbours could swap labels indefinitely. To prevent this,
    iterations alternate between allowing only higher labels and allowing only lower labels.
    """
    graph = Interim(edges.select("node", "neighbour", "weight"), "edges")
    nodes = graph.rows.select(
        explode(array("node", "neighbour")).alias("node")
    ).distinct()
    labels = Interim(nodes.withColumn("label", col("node")), "labels")
    has_converged = labels.rows.isEmpty()
    for iteration in range(max_iterations):
        if has_converged:
            break
        choose_label = least if iteration % 2 else greatest
        updated = _propose_labels(graph.rows, labels.rows).withColumn(
            "label", choose_label("own", "wished")
        )
        previous_labels = labels
        labels = Interim(updated, "labels")
        previous_labels.release()
        has_converged = labels.rows.filter("own != wished").isEmpty()
    graph.release()
    return labels.rows.select("node", "label")


def _propose_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    neighbour_labels = labels.selectExpr("node AS neighbour", "label")
    labelled_edges = salted_join(edges, neighbour_labels, "neighbour", ["node"])
    votes = labelled_edges.selectExpr(
        "node", "label", "weight", "false AS is_own"
    ).union(labels.selectExpr("node", "label", "0", "true"))
    return (
        votes.groupBy("node", "label")
        .agg(
            F.round(F.sum("weight"), _DECIMALS).alias("weight"),
            F.max("is_own").alias("is_own"),
        )
        .groupBy("node")
        .agg(
            max_by("label", "is_own").alias("own"),
            F.max(struct("weight", "is_own", "label"))["label"].alias("wished"),
        )
    )
