"""Mine hard negatives: rows with a different label that score close to an anchor's positives.

Rows are hash-partitioned by ID into blocks, and anchors into groups, so frequent labels and
duplicate vectors do not cause skew. Each task takes one block and one group and runs the threshold
algorithm for each anchor. Spark then merges the per-block top-k results. The search runs twice:
first for the positives, then for the score range below each positive.
"""

from collections.abc import Callable, Iterable
from functools import partial
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
)

from shelfscope.llm.sorted_lists import SortedLists
from shelfscope.llm.vectors import (
    as_matrix,
    has_finite_embedding,
    quantize_embedding,
    max_abs_value,
)
from shelfscope.storage.scratch import materialize

# Target number of vector components per block or group. A task needs about 60 bytes per component.
BLOCK_COMPONENTS = 1 << 21

_MAX_TASKS = 100_000
_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_NEGATIVE_COLUMNS = (*_POSITIVE_COLUMNS, "negative_id", "negative_score")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    band: tuple[int, int] = (80, 100),
    scale: int = 256,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Mine training triplets by exact search over rows with `vec_id`, `embedding` and `label`.

    Components are multiplied by `scale` and rounded down. Rows are ranked by descending inner
    product with the anchor, with ties broken by the smaller ID. An anchor's positives are the top
    `n_positives` other rows with the same label. A positive's negatives are the top `n_negatives`
    rows with a different label that score between `band[0]` and `band[1]` percent of its score, so
    a positive that scores below zero has none.

    Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and
    `negative_score`, which must fit in 64 bits. `block_components` bounds per-task memory and does
    not affect the result.

    Rows with a null ID, label or vector, or a null or non-finite component, are excluded. Short and
    empty vectors are zero-padded. Rows are deduplicated by ID, keeping the smallest (label, vector).
    Empty input produces no triplets, and extra columns are only used to evaluate `is_anchor`.
    """
    if min(n_positives, n_negatives) < 1 or band[0] > band[1]:
        raise ValueError(
            "at least one positive and one negative are needed, and a rising band"
        )
    valid_vectors = _prepare_vectors(vectors, is_anchor, scale)
    block_join = _BlockJoin(valid_vectors, block_components)
    anchors = valid_vectors.filter("is_anchor")

    positive_candidates = block_join.search(
        anchors, partial(_find_block_positives, k=n_positives), _POSITIVE_COLUMNS
    )
    positives = (
        _select_top_k(positive_candidates, ["anchor_id"], "positive", n_positives)
        .groupBy(col("anchor_id").alias("vec_id"))
        .agg(collect_list(array("positive_id", "positive_score")).alias("positives"))
    )
    find_negatives = partial(_find_block_negatives, k=n_negatives, band=band)
    negative_candidates = block_join.search(
        anchors.join(positives, "vec_id"), find_negatives, _NEGATIVE_COLUMNS
    )
    return _select_top_k(
        negative_candidates, ["anchor_id", "positive_id"], "negative", n_negatives
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _prepare_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    row = struct("label", quantize_embedding(scale), is_anchor.alias("is_anchor"))
    valid = vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL").filter(
        has_finite_embedding()
    )
    keyed = valid.select(col("vec_id").cast("long").alias("vec_id"), row.alias("row"))
    deduplicated = keyed.groupBy("vec_id").agg(F.min("row").alias("row"))
    return materialize(deduplicated.select("vec_id", "row.*"), "vectors")


class _BlockJoin:
    """A block nested-loop join that pairs every vector block with every anchor group."""

    def __init__(self, vectors: DataFrame, block_components: int):
        size_aggs = count("*"), count_if("is_anchor"), F.max(size("vector"))
        n_rows, n_anchors, width = vectors.agg(*size_aggs).first()
        self._rows = vectors.drop("is_anchor")
        self._width = width or 1
        self._n_blocks = max(1, ceil(n_rows * self._width / block_components))
        self._n_groups = max(1, ceil(n_anchors * self._width / block_components))
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        self._n_blocks = max(self._n_blocks, parallelism // self._n_groups)

    def search(
        self,
        anchors: DataFrame,
        search_fn: Callable[..., pa.Table],
        columns: Iterable[str],
    ) -> DataFrame:
        """Apply `search_fn(block, group, width)` to every pair, with each block sorted by ID."""
        n_blocks = self._n_blocks
        n_tiles = self._n_blocks * self._n_groups
        width = self._width

        def group_by_tile(df: DataFrame, tile_ids: Column) -> GroupedData:
            # toDF assigns new expression IDs, which avoids Spark's ambiguous self-join error.
            replicated = df.toDF(*df.columns).withColumn("tile", explode(tile_ids))
            return replicated.repartitionById(min(n_tiles, _MAX_TASKS), "tile").groupBy(
                "tile"
            )

        def search_tile(block: pa.Table, group: pa.Table) -> pa.Table:
            return search_fn(block.sort_by("vec_id"), group, width)

        block_id = pmod(F.hash("vec_id"), lit(n_blocks))
        first_tile = pmod(F.hash("vec_id"), lit(self._n_groups)) * n_blocks
        blocks = group_by_tile(
            self._rows, sequence(block_id, lit(n_tiles - 1), lit(n_blocks))
        )
        groups = group_by_tile(
            anchors, sequence(first_tile, first_tile + (n_blocks - 1))
        )
        schema = ", ".join(f"{name} BIGINT" for name in columns)
        return blocks.cogroup(groups).applyInArrow(search_tile, schema)


def _select_top_k(
    candidates: DataFrame, partition_cols: list[str], prefix: str, k: int
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(
        desc(f"{prefix}_score"), f"{prefix}_id"
    )
    return candidates.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )


def _find_block_positives(
    block: pa.Table, group: pa.Table, width: int, k: int
) -> pa.Table:
    """Find each anchor's top `k` positives in a block, indexing by label to skip other labels."""
    ids = block["vec_id"].to_numpy()
    anchor_ids = group["vec_id"].to_numpy()
    vectors = as_matrix(block["vector"], width)
    anchors = as_matrix(group["vector"], width)
    labels, anchor_labels = _encode_labels(block, group)
    max_weight, results = max_abs_value(anchors), []
    for label in np.intersect1d(labels, anchor_labels):
        index = SortedLists(vectors[labels == label], max_weight)
        candidate_ids = ids[labels == label]
        for i in np.flatnonzero(anchor_labels == label):
            top_k = index.search(
                anchors[i], [(-inf, inf)], k, candidate_ids != anchor_ids[i]
            )
            results.append(
                (
                    anchor_ids[i].repeat(len(top_k.rows)),
                    candidate_ids[top_k.rows],
                    top_k.scores,
                )
            )
    return _table(results, _POSITIVE_COLUMNS)


def _find_block_negatives(
    block: pa.Table, group: pa.Table, width: int, k: int, band: tuple[int, int]
) -> pa.Table:
    """Find each positive's top `k` negatives in a block, using one index scan per anchor."""
    ids = block["vec_id"].to_numpy()
    anchor_ids = group["vec_id"].to_numpy()
    anchors = as_matrix(group["vector"], width)
    index = SortedLists(as_matrix(block["vector"], width), max_abs_value(anchors))
    labels, anchor_labels = _encode_labels(block, group)
    results = []
    for i, positives in enumerate(group["positives"].to_pylist()):
        score_ranges = [
            (-(-band[0] * score // 100), band[1] * score // 100)
            for _, score in positives
        ]
        top_k = index.search(anchors[i], score_ranges, k, labels != anchor_labels[i])
        pairs = (
            anchor_ids[i].repeat(len(top_k.rows)),
            *np.array(positives)[top_k.windows].T,
        )
        results.append((*pairs, ids[top_k.rows], top_k.scores))
    return _table(results, _NEGATIVE_COLUMNS)


def _encode_labels(block: pa.Table, group: pa.Table) -> list[np.ndarray]:
    labels = pa.concat_arrays(
        [block["label"].combine_chunks(), group["label"].combine_chunks()]
    )
    return np.split(labels.dictionary_encode().indices.to_numpy(), [len(block)])


def _table(results: list[tuple[np.ndarray, ...]], names: tuple[str, ...]) -> pa.Table:
    empty_columns = np.zeros((len(names), 0), np.int64)
    columns = [
        pa.array(np.concatenate(chunks), pa.int64())
        for chunks in zip(empty_columns, *results)
    ]
    return pa.table(columns, names=names)
