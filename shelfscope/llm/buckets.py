"""Intermediate results written to shared storage as bucketed tables to preserve partitioning."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfscope.storage.files import ManagedFolder, join_path
from shelfscope.storage.scratch import get_checkpoint_dir

# Spark's default maximum number of buckets per table.
MAX_BUCKETS = 100_000


class BucketedTable:
    """A stored DataFrame bucketed by `keys`, so that grouping `rows` by them needs no shuffle.

    The write does not shuffle either: each task writes one file per bucket it has rows for.
    Bucketing requires a catalog table, but the scan stays bucketed after the table is dropped.
    """

    def __init__(self, df: DataFrame, label: str, n_buckets: int, keys: Sequence[str]):
        spark = df.sparkSession
        name = f"shelfscope_{label}_{uuid.uuid4().hex}"
        self._folder = ManagedFolder(
            spark, get_checkpoint_dir(spark), f"shelfscope-{label}"
        )
        self._folder.remove_at_exit()
        writer = df.write.bucketBy(n_buckets, *keys).options(compression="zstd")
        writer.saveAsTable(
            name, format="parquet", path=join_path(self._folder.path, "rows")
        )
        try:
            self.rows = spark.table(name)
        finally:
            spark.sql(f"DROP TABLE {name}")

    def release(self) -> None:
        """Delete the files now; anything derived from `rows` must already be materialized."""
        self._folder.remove()
