"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

All documents in a source have the same expected copy count, usually fractional. They are rounded in
pairs: allocated words are randomly transferred between two documents, preserving both expectations,
until one has an integer copy count. The other is then paired with the next document. Each node of
the reduction tree passes at most one unresolved document to the next level, and the root resolves
the last one with a Bernoulli trial. Each source thus misses its target by less than one document.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from shelfscope.llm.corpus import (
    WORD_PATTERN,
    document_key,
    deduplicate_by_key,
    text_or_empty,
)
from shelfscope.operators.core.frames import union_all, unique_column_name
from shelfscope.operators.core.skew import ROWS_PER_SALT_BUCKET, salted_join
from shelfscope.storage.scratch import materialize

FAN_IN = 512
# `monotonically_increasing_id` stores the row number within a partition in its low 33 bits.
_ROW_BITS = 33


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute each document's copy count so that every `source` gets its weighted share of words.

    `budget` times the corpus word count is split across sources by their `weight` in `weights`.
    Targets are capped at `max_copies` times the source size; any excess is redistributed by weight.
    Returns one row per input row: `doc_id`, `size` in words, the source's `source_size` and
    `target`, `taken` (sampled words), `copies` and `source`. The result depends on the seed, but
    not on the partitioning.

    Null is treated as a regular source. Documents with no words and sources without a positive
    weight get no copies. Duplicate rows are separate documents, and IDs may be null. Empty input
    produces empty output, and other columns are ignored.
    """
    return _build_sampling_plan(docs, weights, budget, max_copies, seed, fan_in).select(
        col("key.doc_id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
        col("origin.source").alias("source"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the documents unchanged, each replicated by its copy count from `plan_mix`."""
    key_col, repeat_col, copies_col = (
        unique_column_name(name, docs) for name in ("key", "repeat", "copies")
    )
    plan = _build_sampling_plan(docs, weights, budget, max_copies, seed, FAN_IN).filter(
        "copies > 0"
    )
    copy_counts = plan.select("key", "repeat", col("copies").cast("int")).toDF(
        key_col, repeat_col, copies_col
    )
    unique_docs = deduplicate_by_key(docs, key_col, document_key("source"), plan)
    # Salting shuffles the text a second time, so only use it when a key is skewed.
    if plan.filter(col("repeat") >= ROWS_PER_SALT_BUCKET).isEmpty():
        sampled = unique_docs.join(copy_counts, key_col)
    else:
        sampled = salted_join(copy_counts, unique_docs, key_col, [repeat_col])
    sampled = sampled.withColumn(copies_col, explode(array_repeat(lit(0), copies_col)))
    return sampled.drop(key_col, repeat_col, copies_col)


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` to sources round-robin, in code point order with nulls last."""
    ordered = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed = materialize(
        ordered.withColumn("id", monotonically_increasing_id()), "sources"
    )
    partition_id = shiftright("id", _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    rank = lit(list(offsets))[partition_id] + col("id") % (1 << _ROW_BITS)
    weight = lit([float(weight) for weight in weights])[
        (rank % len(weights)).cast("int")
    ]
    return indexed.select("source", weight.alias("weight"))


def _build_sampling_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    if budget < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "budget must be at least 0, max_copies at least 1 and fan_in at least 2"
        )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("origin")
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    sizes = docs.select(document_key("source").alias("key"), source_key, size)
    sizes = materialize(
        sizes.groupBy(sizes.columns).agg(count("*").alias("n")), "sizes"
    )
    sources = (
        sizes.groupBy("origin")
        .agg(
            F.sum(col("size") * col("n")).alias("source_size"),
            F.sum("n").alias("n_docs"),
        )
        .join(
            weights.groupBy(source_key).agg(F.sum("weight").alias("weight")),
            "origin",
            "left",
        )
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    sources = materialize(sources, "sources")
    n_words, max_source_docs = sources.agg(
        F.sum("source_size"), F.max("n_docs")
    ).first()
    sources = sources.withColumn(
        "target", _target(sources, budget * (n_words or 0), max_copies)
    )

    expected_copies = when(
        col("size") > 0, col("target") / col("source_size")
    ).otherwise(0.0)
    df = _replicate_rows(sizes)
    df = salted_join(df, sources, "origin", ["key", "repeat"], key_count="n_docs")
    df = df.withColumns(
        {
            "copies": floor(expected_copies),
            "chance": expected_copies - floor(expected_copies),
        }
    )
    rounded = _round_probabilities(df, max_source_docs or 0, seed, fan_in)
    return rounded.withColumn("copies", col("copies") + col("chance").cast("long"))


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Replicate each row `n` times, with a `repeat` index when `n` is greater than 1.

    The index keeps identical rows from all hashing to the same tree node. Indices are generated in
    chunks, so no single task has to produce every copy of a row either.
    """
    n, chunk_start = col("n"), col("first")
    n_tasks = df.sparkSession.sparkContext.defaultParallelism
    replicated = (
        df.filter(n > 1)
        .withColumn(
            "first", explode(sequence(lit(0), n - 1, lit(ROWS_PER_SALT_BUCKET)))
        )
        .repartition(n_tasks, "key", "first")
        .withColumn(
            "repeat",
            explode(
                sequence(chunk_start, least(chunk_start + ROWS_PER_SALT_BUCKET, n) - 1)
            ),
        )
    )
    return union_all([df.filter(n == 1), replicated]).drop("n", "first")


def _target(sources: DataFrame, word_budget: float, max_copies: int) -> Column:
    """Compute targets by water-filling: raise words per unit weight until no new source is capped."""
    weight = col("weight")
    cap = (col("source_size") * max_copies).cast("double")
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= rate * weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            return when(weight > 0, cap).otherwise(0.0)
        if n_capped <= prev_n_capped:
            return least(cap, rate * weight)
        rate = (word_budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _round_probabilities(
    df: DataFrame, max_source_docs: int, seed: int, fan_in: int
) -> DataFrame:
    """Round every `chance` to 0 or 1, one level of the reduction tree at a time."""
    is_fractional = (col("chance") > 0) & (col("chance") < 1)
    resolved = [df.filter(~is_fractional)]
    df = df.filter(is_fractional)
    docs_per_node = 1
    while docs_per_node < max(max_source_docs, 2):
        docs_per_node *= fan_in
        row_hash = xxhash64("key", "repeat", lit(seed), lit(docs_per_node))
        n_nodes = ceil(col("n_docs") / docs_per_node)
        assigned = df.withColumns(
            {"lot": row_hash, "node": pmod(row_hash, n_nodes), "root": n_nodes == 1}
        )
        level = assigned.groupBy("origin", "node").applyInArrow(
            _round_node_probabilities, df.schema
        )
        level = materialize(level, "rounding")
        resolved.append(level.filter(~is_fractional))
        df = level.filter(is_fractional)
    return union_all(resolved)


def _round_node_probabilities(node: pa.Table) -> pa.Table:
    node = node.sort_by("lot")
    sizes = node["size"].to_pylist()
    allocations = [prob * size for prob, size in zip(node["chance"].to_pylist(), sizes)]
    rng = np.random.default_rng(abs(node["lot"][0].as_py()))
    pivot = None
    for i, draw in enumerate(rng.random(len(sizes)).tolist()):
        if pivot is not None:
            allocations[pivot], allocations[i] = _round_pair(
                allocations[pivot], allocations[i], sizes[pivot], sizes[i], draw
            )
        if pivot is None or not 0 < allocations[pivot] < sizes[pivot]:
            pivot = i if 0 < allocations[i] < sizes[i] else None
    if node["root"][0].as_py() and pivot is not None:
        allocations[pivot] = sizes[pivot] * (
            rng.random() * sizes[pivot] < allocations[pivot]
        )
    probs = pa.array(np.divide(allocations, sizes))
    return node.drop_columns(["lot", "node", "root", "chance"]).append_column(
        "chance", probs
    )


def _round_pair(
    a: float, b: float, size_a: int, size_b: int, draw: float
) -> tuple[float, float]:
    """Randomly maximize one of two word allocations, preserving their sum and expected values."""
    total = a + b
    max_a = min(total, size_a)
    max_b = min(total, size_b)
    min_a = min(total - max_b, size_a)
    min_b = min(total - max_a, size_b)
    return (max_a, min_b) if draw * (max_a - min_a) < a - min_a else (min_a, max_b)
