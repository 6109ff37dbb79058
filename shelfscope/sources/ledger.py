"""Import tracking: ledgers of imported files, and reconciliation of rows with duplicate keys.

An import appends rows to its table before recording their files in the ledger. If it fails between
the two steps, the next run rereads those files and skips the existing rows, so it is idempotent.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    sha2,
    struct,
    to_json,
    unix_micros,
    when,
)

from shelfscope.operators.core.frames import (
    conform_to_schema,
    create_literal_frame,
    union_all,
)
from shelfscope.operators.core.skew import salted_join
from shelfscope.sources.tables import column_names, read_or_empty, table_path
from shelfscope.storage.files import exists, full_uri, join_path
from shelfscope.storage.landing import IndexedLanding, open_landing, relative_path
from shelfscope.storage.scratch import materialize

# Maximum number of modification times in an IN filter; above this, filter from the earliest onward.
MAX_LISTED_TIMESTAMPS = 1000

_FILE_STATE_SCHEMA = "folder STRING, path STRING, size BIGINT, modified_at TIMESTAMP"
_ENTRY_SCHEMA = f"{_FILE_STATE_SCHEMA}, digest STRING"
_LANDED_FILE_SCHEMA = (
    f"{_ENTRY_SCHEMA}, text STRING, was_read BOOLEAN, was_imported BOOLEAN"
)


class Ledger:
    """Tracks the files imported into an input table by path and SHA-256 content digest.

    The ledger is a hidden subfolder of the table, so it is moved, copied and deleted with it.
    """

    def __init__(self, spark: SparkSession, input_dir: str, table: str):
        self._spark = spark
        self._path = join_path(table_path(input_dir, table), "_ledger", "files")

    def entries(self) -> DataFrame:
        """Return one row for each time a file was read and recorded as imported."""
        return read_or_empty(self._spark, self._path, _ENTRY_SCHEMA)

    def scan(self, folder: str) -> DataFrame:
        """List the files under a folder, if it exists, with their `digest` and `was_imported` flag.

        Recorded files with an unchanged size and modification time are not reopened. All others
        are flagged `was_read` and have `text` if they are valid UTF-8. A file that was only touched
        or moved to another landing folder still counts as imported; one with new content does not.
        """
        if not exists(self._spark, folder):
            return create_literal_frame(self._spark, [], _LANDED_FILE_SCHEMA).limit(0)
        landing = open_landing(self._spark, folder)
        entries = self.entries()
        listed = landing.files().withColumn(
            "folder", lit(full_uri(self._spark, folder))
        )
        recorded = entries.groupBy(*listed.columns).agg(F.max("digest").alias("digest"))
        listed = materialize(listed.join(recorded, listed.columns, "left"), "landed")

        changed = landing.with_content(listed.filter("digest IS NULL")).withColumns(
            {
                "digest": sha2("content", 256),
                "text": expr("try_validate_utf8(string(content))"),
            }
        )
        known_digests = entries.select(
            "path", "digest", lit(True).alias("is_known")
        ).distinct()
        changed = changed.drop("content").join(
            known_digests, ["path", "digest"], "left"
        )
        unchanged = listed.filter("digest IS NOT NULL")
        files = [
            conform_to_schema(
                changed,
                _LANDED_FILE_SCHEMA,
                {"was_read": "true", "was_imported": "nvl(is_known, false)"},
            ),
            conform_to_schema(
                unchanged,
                _LANDED_FILE_SCHEMA,
                {"was_read": "false", "was_imported": "true"},
            ),
        ]
        return materialize(union_all(files), "landed")

    def note(self, files: DataFrame, incomplete: DataFrame) -> None:
        """Record the files from a `scan` as imported, unless their `path` is in `incomplete`."""
        completed = files.filter("was_read").join(
            incomplete.select("path").distinct(), "path", "anti"
        )
        conform_to_schema(completed, _ENTRY_SCHEMA, {}).write.mode("append").parquet(
            self._path
        )


class BundleLedger:
    """Tracks which bundles (multi-record files) in a landing `folder` are `pending` or imported.

    A bundle is read by many tasks and may grow, so it is identified by size and modification time,
    and `reconcile` deduplicates its lines. Rereading is therefore safe. The ledger only makes
    imports incremental: each reads what has landed since the last one instead of the full history.
    """

    def __init__(self, spark: SparkSession, input_dir: str, table: str, folder: str):
        self._spark, self.folder = spark, folder
        self._path = join_path(table_path(input_dir, table), "_ledger", "bundles")
        self.pending = create_literal_frame(spark, [], _FILE_STATE_SCHEMA).limit(0)
        if exists(spark, folder):
            # Use Spark's file index so modification times exactly match those seen by its scans.
            landed = IndexedLanding(spark, folder).files().filter("size > 0")
            landed = landed.withColumn("folder", lit(full_uri(spark, folder)))
            unrecorded = landed.join(
                read_or_empty(spark, self._path, _FILE_STATE_SCHEMA),
                landed.columns,
                "anti",
            )
            self.pending = materialize(
                conform_to_schema(unrecorded, _FILE_STATE_SCHEMA, {}), "bundles"
            )

    def may_be_pending(self, max_timestamps: int = MAX_LISTED_TIMESTAMPS) -> Column:
        """Return a predicate on `modified_at` that every pending file satisfies.

        Spark applies it to the file listing, so non-matching files are pruned without being opened.
        """
        timestamps = self.pending.select(
            unix_micros("modified_at").alias("time")
        ).distinct()
        earliest = [
            micros for (micros,) in timestamps.orderBy("time").take(max_timestamps + 1)
        ]
        mtime = unix_micros("modified_at")
        return (
            mtime >= earliest[0]
            if len(earliest) > max_timestamps
            else mtime.isin(earliest)
        )

    def note(self, incomplete: DataFrame) -> None:
        """Record the pending files as imported, unless they match a `list_path` in `incomplete`."""
        if not self.pending.isEmpty():
            paths = incomplete.select(
                relative_path(self._spark, self.folder, col("list_path"))
            )
            completed = self.pending.join(paths.distinct(), "path", "anti")
            completed.write.mode("append").parquet(self._path)


class ReconciliationResult(NamedTuple):
    """The new rows to insert, one per key, and the conflicting rows to reject."""

    new: DataFrame
    conflicting: DataFrame


def reconcile(incoming: DataFrame, existing: DataFrame) -> ReconciliationResult:
    """Compare `incoming` rows with each other and with `existing` rows by `key` and `version`.

    Rows with the same key and version are deduplicated, and are new unless the key already exists.
    Differing versions are never merged and none takes precedence: all conflict except the one
    already stored. An existing key with a null version matches any single incoming version.
    """
    min_version = F.min("version")
    max_version = F.max("version")
    incoming_keys = incoming.groupBy("key").agg(
        min_version.alias("lowest"), max_version.alias("highest")
    )
    existing_keys = existing.groupBy("key").agg(
        min_version.alias("stored"), lit(True).alias("is_stored")
    )
    keys = materialize(incoming_keys.join(existing_keys, "key", "left"), "keys")
    new_keys = keys.filter("lowest = highest AND is_stored IS NULL")
    conflicting_keys = keys.filter("lowest != highest OR lowest != stored").select(
        "key", "stored"
    )
    conflict_candidates = salted_join(incoming, conflicting_keys, "key", ["version"])
    return ReconciliationResult(
        new=incoming.dropDuplicates(["key"]).join(new_keys, "key", "left_semi"),
        conflicting=conflict_candidates.filter("NOT version <=> stored").drop("stored"),
    )


def row_version(*columns: Column | str) -> Column:
    """Hash the given columns into a `version`, with timestamps at microsecond precision."""
    json_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return sha2(to_json(struct(*columns), json_options), 256).alias("version")


def with_key_and_version(df: DataFrame, table: str) -> DataFrame:
    """Add `key` (the input table's first column) and `version` (a hash of all its columns)."""
    columns = column_names(table)
    return df.withColumns({"key": col(columns[0]), "version": row_version(*columns)})


def missing_column_reason(*columns: str) -> Column:
    """Return `missing_<name>` for the first null column, or null if all are populated."""
    return coalesce(*(when(col(name).isNull(), f"missing_{name}") for name in columns))
