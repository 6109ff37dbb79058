"""Set clustering by an exact Jaccard similarity join with prefix, position and length filters.

Tokens are sorted by ascending frequency. The first token shared by two similar sets must then be
in a short prefix of both (Chaudhuri, Ganti and Kaushik, 2006), so sets are bucketed by prefix token
and only compared within a bucket. The later the token appears in a set, the smaller a match must
be, so a set is pruned from buckets with no small enough candidate. Oversized buckets are handled
without losing matches:

1. The bucket is split by the second shared token, then the third, which must also appear early.
2. If it is still oversized, sets similar to a pivot are linked to it and not compared with each
   other. This handles large clusters of near-duplicates in one pass.
3. The remaining sets are split into blocks, and each task compares a pair of blocks.

A task only emits edges that merge two of its groups, so it outputs fewer edges than it has sets.
"""

import json
import sys
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    from_json,
    get,
    greatest,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfscope.operators.core.components import connected_components
from shelfscope.operators.core.frames import union_all
from shelfscope.operators.core.skew import salted_join
from shelfscope.storage.scratch import materialize

# Pickle the comparison UDF by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BUCKET_SETS = 200
MAX_RANKED_TOKENS = 1_000_000

_MAX_SPLIT_TOKENS = 3
_LINKS_PER_BATCH = 10_000


def find_similarity_groups(
    sets: DataFrame, threshold: float, max_bucket_sets: int = MAX_BUCKET_SETS
) -> DataFrame:
    """Group sets transitively, linking pairs whose Jaccard similarity is at least `threshold`.

    `sets` has a unique `node` (preferably numeric), its distinct `tokens`, and a string blocking
    key `block`. Sets only match within a block, and empty sets never match. Returns `node` and
    `label` like `connected_components`. `max_bucket_sets` bounds the work per task and does not
    affect the groups.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**9)
    oversized = _sort_tokens_by_frequency(sets)
    small_buckets = []
    for n_shared in range(_MAX_SPLIT_TOKENS):
        entries = _with_bucket_sizes(
            _bucket_by_next_token(oversized, n_shared, min_similarity)
        )
        small_buckets.append(entries.where(col("n_sets") <= max_bucket_sets))
        oversized = entries.where(col("n_sets") > max_bucket_sets)
        if oversized.isEmpty():
            return connected_components(
                _compared(union_all(small_buckets), min_similarity)
            )
    pivot_edges, block_pairs = _split_buckets_by_pivot(
        oversized, min_similarity, max_bucket_sets
    )
    return connected_components(
        _compared(union_all([*small_buckets, block_pairs]), min_similarity).union(
            pivot_edges
        )
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's `size` and sorted `tokens`, as JSON since it is smaller than an array.

    Any token order finds all matches as long as every set uses it, so only frequent tokens are
    ranked and the rest are treated as equally rare. Fewer than `MAX_RANKED_TOKENS` tokens can be
    frequent, so their counts are broadcast, which avoids shuffling the exploded tokens.
    """
    n_tokens = sets.agg(F.sum(array_size("tokens"))).first()[0] or 0
    key = xxhash64("block", "token")
    counts = (
        sets.withColumn("token", explode("tokens")).groupBy(key.alias("key")).count()
    )
    frequent_tokens = counts.where(col("count") > max(1, n_tokens // MAX_RANKED_TOKENS))
    sorted_tokens = sort_array(collect_list(struct("count", "token")))["token"]
    sorted_sets = (
        sets.select("node", "block", to_json("tokens").alias("tokens"))
        .repartition("node")
        .withColumn("token", explode(_parse_token_array("tokens")))
        .join(broadcast(frequent_tokens), key == col("key"), "left")
        .groupBy("node", "block")
        .agg(
            to_json(sorted_tokens).alias("tokens"), count("*").cast("int").alias("size")
        )
        .select(to_json(array("block")).alias("bucket"), "node", "tokens", "size")
    )
    return materialize(sorted_sets, "sorted-sets").withColumn("n_passed", lit(0))


def _parse_token_array(tokens_col: str) -> Column:
    return from_json(tokens_col, "ARRAY<STRING>")


def _bucket_by_next_token(
    entries: DataFrame, n_shared: int, least: Fraction
) -> DataFrame:
    """Bucket each set by every token that could be the next one it shares with a match.

    A set whose overlap can already meet the Jaccard threshold `least` may share no more tokens, so
    it also goes into a null-token bucket. Skipped tokens are not shared, which limits the size of
    a matching set to `max_partner`.
    """
    numerator, denominator = least.as_integer_ratio()
    size, first_pos = col("size"), col("n_passed")
    max_unshared = expr(f"int(size * {denominator - numerator}L DIV {denominator})")
    last_pos = F.least(max_unshared + n_shared, size)
    positions = when(first_pos <= last_pos, sequence(first_pos, last_pos))
    max_combined_size = (
        f"(size - place + {n_shared}) * {numerator + denominator}L DIV {numerator}"
    )
    parsed = entries.withColumn("listed", _parse_token_array("tokens"))
    return parsed.withColumn("place", explode(positions)).select(
        concat("bucket", to_json(array(get("listed", "place")))).alias("bucket"),
        "node",
        "tokens",
        "size",
        F.least(col("place") + 1, size).alias("n_passed"),
        expr(f"{max_combined_size} - size AS max_partner"),
    )


def _with_bucket_sizes(entries: DataFrame) -> DataFrame:
    """Add the bucket size `n_sets` and prune entries that cannot have a match in their bucket.

    The smaller set of a matching pair satisfies `max_partner >= size`. Both sets must therefore
    allow a match as large as the smallest set in the bucket that satisfies this condition.
    """
    min_match_size = expr("min(size) FILTER (WHERE max_partner >= size) AS min_partner")
    sizes = entries.groupBy("bucket").agg(count("*").alias("n_sets"), min_match_size)
    sizes = materialize(
        sizes.where("n_sets > 1 AND min_partner IS NOT NULL"), "bucket-sizes"
    )
    joined = salted_join(entries, sizes, "bucket", ["node"], key_count="n_sets")
    candidates = joined.where("max_partner >= min_partner").drop(
        "min_partner", "max_partner"
    )
    return materialize(candidates, "buckets")


def _split_buckets_by_pivot(
    oversized: DataFrame, least: Fraction, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return edges to each bucket's pivot (smallest set) and remaining block pairs as buckets."""
    smallest_set = min_by(struct("node", "tokens", "size"), struct("size", "node"))
    pivots = oversized.groupBy("bucket").agg(smallest_set.alias("pivot"))
    overlap = F.size(
        array_intersect(
            _parse_token_array("tokens"), _parse_token_array("pivot.tokens")
        )
    ).cast("long")
    union_size = col("size") + col("pivot.size") - overlap
    matches_pivot = (overlap * least.denominator >= union_size * least.numerator).alias(
        "is_near"
    )
    flagged = salted_join(oversized, pivots, "bucket", ["node"]).select(
        "bucket",
        "node",
        "tokens",
        "size",
        col("pivot.node").alias("pivot"),
        matches_pivot,
    )
    flagged = materialize(flagged, "crowded-buckets")

    block_counts = flagged.groupBy("bucket").agg(
        ceil(count_if(~col("is_near")) / block_size).alias("n_far"),
        ceil(count_if("is_near") / block_size).alias("n_near"),
    )
    block_id_sql = "if(is_near, n_far + pmod(xxhash64(node), n_near), pmod(xxhash64(node), n_far)) AS own"
    paired_blocks_sql = (
        "explode(sequence(0, if(is_near, n_far, n_far + n_near) - 1)) AS other"
    )
    block_pair_key = concat_ws(
        " ", "bucket", F.least("own", "other"), greatest("own", "other")
    )
    block_pairs = (
        salted_join(flagged, block_counts.where("n_far > 0"), "bucket", ["node"])
        .selectExpr("bucket", "node", "tokens", "size", block_id_sql, paired_blocks_sql)
        .withColumn("bucket", block_pair_key)
    )
    return flagged.where("is_near").select("node", "pivot"), block_pairs


def _compared(entries: DataFrame, least: Fraction) -> DataFrame:
    node_type = entries.schema["node"].dataType
    arrow_type = to_arrow_type(node_type)

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        buckets = (members for _, members in groupby(rows, key=itemgetter(0)))
        edges = (
            edge
            for members in buckets
            for edge in _generate_spanning_links(members, least)
        )
        while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
            endpoints = [pa.array(nodes, arrow_type) for nodes in zip(*edge_batch)]
            yield pa.record_batch(endpoints, names=["a", "b"])

    partitioned = entries.select("bucket", "node", "tokens", "size").repartition(
        "bucket"
    )
    sorted_entries = partitioned.sortWithinPartitions("bucket", "size", "node").drop(
        "size"
    )
    return sorted_entries.mapInArrow(
        generate_edges, StructType().add("a", node_type).add("b", node_type)
    )


def _generate_spanning_links(
    members: Iterable[tuple], least: Fraction
) -> Iterator[tuple[str, str]]:
    """Link each set to one similar set per existing group. Expects sets in ascending size order."""
    numerator, denominator = least.as_integer_ratio()

    def is_similar(smaller: frozenset, larger: frozenset) -> bool:
        if len(smaller) * denominator < len(larger) * numerator:
            return False
        overlap = len(smaller & larger)
        return (
            overlap * denominator >= (len(smaller) + len(larger) - overlap) * numerator
        )

    groups: list[list[tuple[str, frozenset]]] = []
    for _, node, tokens_json in members:
        tokens = frozenset(json.loads(tokens_json))
        merged_group = [(node, tokens)]
        unmatched_groups = []
        for group in groups:
            matched_node = next(
                (
                    other
                    for other, other_tokens in group
                    if is_similar(other_tokens, tokens)
                ),
                None,
            )
            if matched_node is None:
                unmatched_groups.append(group)
            else:
                yield matched_node, node
                merged_group += group
        groups = [merged_group, *unmatched_groups]
