"""Documents stored in size-bounded bundles, for operators that make multiple passes over the texts.

Bundles are kept in a bucketed table in shared storage. Corpus-wide counts are shuffled to the
bundles, so the texts themselves are never shuffled. Bundles are split by size rather than by a
column, so they are unaffected by hot keys and by null or duplicate ids.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.types import StructType

from shelfscope.llm.buckets import MAX_BUCKETS, BucketedTable
from shelfscope.llm.corpus import (
    pack_passthrough_columns,
    text_or_empty,
    unpack_passthrough_columns,
)
from shelfscope.llm.counting import CountTable, KeyCounts
from shelfscope.llm.words import as_texts, slice_bounds, to_buffers

BUNDLE_BYTES = 8 << 20

# Maps each text to one binary value.
Digest = Callable[[pa.Array], pa.Array]


class BundleStore:
    """Documents stored as bundles: Arrow tables with `text` and the given extra `columns`.

    If all passes need only a `digest` of each text, the digest is stored instead of the text.
    """

    def __init__(
        self,
        docs: DataFrame,
        bundle_bytes: int = BUNDLE_BYTES,
        digest: Digest | None = None,
        **columns: Column,
    ):
        df = docs.select(
            pack_passthrough_columns(),
            text_or_empty().alias("text"),
            octet_length(text_or_empty()).alias("n_bytes"),
            *(column.alias(name) for name, column in columns.items()),
        )
        bundled = _assign_bundle_ids(df, bundle_bytes, digest)
        self.rows = BucketedTable(bundled, "bundles", _n_buckets(docs), ["bundle"]).rows
        sizes = self.rows.groupBy("bundle").agg(F.sum("n_bytes").alias("n_bytes"))
        self.n_bundles, self.n_bytes = sizes.selectExpr(
            "count(*)", "nvl(sum(n_bytes), 0)"
        ).first()

    def expand(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `func` to each bundle, also passing its rows from `side_input` if given."""
        return _apply_per_bundle(self.rows.drop("carried"), side_input, func, schema)

    def tally(
        self,
        table: CountTable,
        func: Callable[..., KeyCounts],
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Return per-bundle key counts as rows of `table`, with the bundle id as `sender`.

        `func` receives a bundle and, if `side_input` holds earlier counts, that bundle's rows.
        """

        def emit_counts(bundle: pa.Table, *totals: pa.Table) -> pa.Table:
            return table.to_rows(func(bundle, *totals), bundle["bundle"][0].as_py())

        return self.expand(emit_counts, table.schema, side_input)

    def annotate(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        side_input: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Return the document columns except `text`, then the `schema` columns from `func`."""

        def annotate_bundle(bundle: pa.Table, totals: pa.Table) -> pa.Table:
            return func(bundle, totals).append_column("carried", bundle["carried"])

        result_schema = StructType.fromDDL(schema)
        full_schema = StructType([*result_schema, self.rows.schema["carried"]])
        return unpack_passthrough_columns(
            _apply_per_bundle(self.rows, side_input, annotate_bundle, full_schema),
            result_schema.names,
        )


def _assign_bundle_ids(
    df: DataFrame, bundle_bytes: int, digest: Digest | None
) -> DataFrame:
    def assign_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for start, end in slice_bounds(
                to_buffers(as_texts(batch["text"]))[1], bundle_bytes
            ):
                bundle = batch[start:end]
                if digest:
                    bundle = bundle.append_column("digest", digest(bundle["text"]))
                    bundle = bundle.drop_columns("text")
                yield bundle.append_column(
                    "bundle", pa.array(np.full(len(bundle), next(ids)))
                )

    schema = StructType(list(df.schema))
    if digest:
        schema = StructType(list(df.drop("text").schema)).add("digest", "binary")
    return df.mapInArrow(assign_ids, schema.add("bundle", "long"))


def _n_buckets(docs: DataFrame) -> int:
    """Choose a bucket count of at least the input partition count, as each bucket is one task."""
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(shuffle_partitions, docs.select().rdd.getNumPartitions()), MAX_BUCKETS
    )


def _apply_per_bundle(
    df: DataFrame,
    side_input: DataFrame | None,
    func: Callable[..., pa.Table],
    schema: StructType | str,
) -> DataFrame:
    def map_group(bundle: pa.Table) -> pa.Table:
        return func(bundle)

    def map_cogroup(bundle: pa.Table, totals: pa.Table) -> pa.Table:
        return func(bundle, totals)

    if side_input is None:
        return _group_by_bundle(df).applyInArrow(map_group, schema)
    return (
        _group_by_bundle(df)
        .cogroup(side_input.groupBy("sender"))
        .applyInArrow(map_cogroup, schema)
    )


def _group_by_bundle(df: DataFrame) -> GroupedData:
    """Group by bundle, re-aliasing columns to avoid an ambiguous self-join between two passes."""
    return df.toDF(*df.columns).groupBy("bundle")
