"""Export resampled series as CSV, each under a file name derived from its term and region.

One file per series would create millions of small files. Instead, the name is stored as a column
and rows are sharded by its hash, so a lookup by name reads a single shard.

An export writes the affected shards to a new folder in `exports`, then publishes a file in
`commits` that maps each shard to its folder. Existing files are never modified, so a failed export
loses no data. Shards not referenced by the latest commit may be deleted between runs.
"""

import zlib
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, crc32, format_string

from shelfscope.functions.text import null_if_empty, fill_null, slug
from shelfscope.operators.core.frames import create_literal_frame
from shelfscope.operators.core.skew import salted_join
from shelfscope.operators.series.resampling import SERIES_COLUMNS, SERIES_SCHEMA
from shelfscope.session import run_concurrently
from shelfscope.storage import files
from shelfscope.storage.csv_folders import read_csv, write_csv
from shelfscope.storage.files import join_path
from shelfscope.storage.scratch import store

WORLDWIDE = "WW"
SERIES_PER_SHARD = 100
MIN_SHARDS, MAX_SHARDS = 8, 4_096
_ROW_SCHEMA = f"file_name STRING, {SERIES_SCHEMA}"


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    n_shards: int = 0
    # Maps each non-empty shard to the export that contains it.
    exports: dict[str, str] = field(default_factory=dict)


def with_file_names(requests: DataFrame) -> DataFrame:
    """Add each request's `slug` and `file_name`."""
    region = fill_null(null_if_empty("geo"), WORLDWIDE)
    file_name = format_string("trends_%s_%s.csv", "slug", region)
    return requests.withColumn("slug", slug("term")).withColumn("file_name", file_name)


def with_name_clashes(named_requests: DataFrame) -> DataFrame:
    """Add `name_shared`: whether another request has the same `file_name`."""
    file_names = named_requests.groupBy("file_name").agg(
        (count("*") > 1).alias("name_shared")
    )
    return salted_join(named_requests, file_names, "file_name", spread_by=["series_id"])


def export_series(
    series: DataFrame,
    named_requests: DataFrame,
    path: str,
    initial_shard_count: int | None = None,
) -> None:
    """Upsert the requested series into the export, leaving other series unchanged.

    Series that share a file name are distinguished by `series_id`. The first export fixes the
    number of shards, using `initial_shard_count` if given or else the number of requests.
    """
    spark = series.sparkSession
    last_commit = _last_commit(spark, path)
    n_shards = (
        last_commit.n_shards
        or initial_shard_count
        or _choose_shard_count(named_requests.count())
    )
    shard = (crc32("file_name") % n_shards).cast("string")
    file_names = named_requests.select("series_id", "file_name")
    rows = series.join(file_names, "series_id").select("file_name", *SERIES_COLUMNS)
    members, affected_shards = (
        file_names.select("series_id", shard.alias("shard")),
        set(),
    )
    if last_commit.exports:
        # A series whose term has changed must also be removed from the shard of its old file name.
        folders = {
            join_path(path, "exports", name, "members")
            for name in last_commit.exports.values()
        }
        existing_members = spark.read.parquet(*folders)
        affected_members = members.union(
            existing_members.join(file_names, "series_id", "left_semi")
        )
        affected_shards = set(affected_members.agg(collect_set("shard")).first()[0])
        unchanged_rows = _read_shards(spark, path, last_commit, affected_shards).join(
            file_names, "series_id", "left_anti"
        )
        rows = rows.unionByName(unchanged_rows)
        members = members.union(unchanged_rows.select("series_id", shard).distinct())

    export = files.ManagedFolder(spark, join_path(path, "exports"), "export")
    sharded = (
        rows.withColumn("shard", shard)
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard", "file_name", "series_id", "period_date")
    )
    run_concurrently(
        spark,
        lambda: write_csv(
            sharded, join_path(export.path, "rows"), partition_by=["shard"]
        ),
        lambda: store(members, join_path(export.path, "members")),
    )
    exports = {
        shard_id: name
        for shard_id, name in last_commit.exports.items()
        if shard_id not in affected_shards
    }
    for folder in files.list_names(spark, join_path(export.path, "rows")):
        exports[folder.removeprefix("shard=")] = export.name
    commit = _Commit(last_commit.number + 1, n_shards, exports)
    files.publish_commit(spark, join_path(path, "commits"), asdict(commit))


def read_series(
    spark: SparkSession, path: str, file_name: str | None = None
) -> DataFrame:
    """Read the exported rows, optionally filtered by `file_name`."""
    files.require_path(spark, join_path(path, "commits"), "series export")
    last_commit = _last_commit(spark, path)
    if file_name is None or not last_commit.exports:
        return _read_shards(spark, path, last_commit, last_commit.exports)
    shard_id = str(zlib.crc32(file_name.encode()) % last_commit.n_shards)
    return _read_shards(spark, path, last_commit, [shard_id]).filter(
        col("file_name") == file_name
    )


def _choose_shard_count(n_series: int) -> int:
    return min(max(n_series // SERIES_PER_SHARD, MIN_SHARDS), MAX_SHARDS)


def _last_commit(spark: SparkSession, path: str) -> _Commit:
    return _Commit(**files.latest_commit(spark, join_path(path, "commits")))


def _read_shards(
    spark: SparkSession, path: str, commit: _Commit, shard_ids: Iterable[str]
) -> DataFrame:
    folders = [
        join_path(
            path, "exports", commit.exports[shard_id], "rows", f"shard={shard_id}"
        )
        for shard_id in shard_ids
        if shard_id in commit.exports
    ]
    if not folders:
        return create_literal_frame(spark, [], _ROW_SCHEMA)
    return read_csv(spark, folders, _ROW_SCHEMA)
