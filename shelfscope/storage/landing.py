"""Distributed listing, reading and writing of landing folders with many small files.

Tasks access the folder through Arrow file systems, so the file listing is an ordinary DataFrame
and only the requested files are opened. If Arrow cannot access the folder, Spark's file index is
the fallback, and every file is read. Both ignore names that start with `.` or `_`.
"""

import sys
import uuid
from collections.abc import Iterator
from math import ceil
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    pmod,
    regexp_replace,
    substr,
    xxhash64,
)

from shelfscope.functions.text import percent_decode
from shelfscope.operators.core.frames import create_literal_frame, union_all
from shelfscope.storage.files import full_uri, indexed_files
from shelfscope.storage.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# After listing this many subfolders, a task returns the rest to be repartitioned for the next pass.
FOLDERS_PER_BATCH = 1000

_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "millis": pa.int64()}
)
_BYTES_PER_TASK = 32 << 20
_OPENING_BYTES = 64 << 10
# New files are hashed into this many subfolders so that they can be listed in parallel.
_SUBFOLDERS = 16 * FOLDERS_PER_BATCH


def open_landing(spark: SparkSession, folder: str) -> "ArrowLanding | IndexedLanding":
    """Open an existing folder with Arrow if possible, falling back to Spark's file index."""
    uri = full_uri(spark, folder)
    parts = urlsplit(uri)
    try:
        encoded_uri = f"{parts.scheme}://{parts.netloc}{quote(unquote(parts.path))}"
        file_system, root = FileSystem.from_uri(encoded_uri)
        is_accessible = file_system.get_file_info(root).type == FileType.Directory
    except (pa.ArrowException, OSError):
        is_accessible = False
    return (
        ArrowLanding(spark, file_system, root)
        if is_accessible
        else IndexedLanding(spark, folder)
    )


def relative_path(spark: SparkSession, folder: str, decoded_uri: Column) -> Column:
    """Convert a percent-decoded file URI to a `path` column relative to `folder`."""
    root = unquote(urlsplit(full_uri(spark, folder)).path).rstrip("/")
    absolute_path = regexp_replace(decoded_uri, "^[^/]*(//[^/]*)?", "")
    subpath = nullif(substr(absolute_path, lit(len(root) + 1)), lit(""))
    return coalesce(subpath, absolute_path).alias("path")


class ArrowLanding:
    """A landing folder that tasks access directly through an Arrow file system."""

    def __init__(self, spark: SparkSession, file_system: FileSystem, root: str):
        self._spark = spark
        self._file_system = file_system
        self._root = root.rstrip("/")

    def files(self, folders_per_visit: int = FOLDERS_PER_BATCH) -> DataFrame:
        """List each file's relative `path` (with a leading `/`), `size` and `modified_at`."""
        file_system, root = self._file_system, self._root

        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                folders = batch["path"].to_pylist()
                yield from _entries(
                    file_system, root, folders, len(folders) + folders_per_visit
                )

        parallelism = self._spark.sparkContext.defaultParallelism
        entry_dfs = []
        pending_df = create_literal_frame(self._spark, [{"path": ""}], "path STRING")
        n_pending = 1
        while n_pending:
            n_tasks = max(min(n_pending, parallelism), n_pending // FOLDERS_PER_BATCH)
            repartitioned_df = pending_df.select("path").repartition(n_tasks, "path")
            entries = repartitioned_df.mapInArrow(
                list_partition, "path STRING, size BIGINT, millis BIGINT"
            )
            entry_dfs.append(materialize(entries, "listing"))
            pending_df = entry_dfs[-1].filter("size IS NULL")
            n_pending = pending_df.count()
        files = union_all(entry_dfs).filter("size IS NOT NULL")
        return files.selectExpr(
            "path", "size", "timestamp_millis(millis) AS modified_at"
        )

    def with_content(self, files: DataFrame) -> DataFrame:
        """Read the given `files` and add their bytes as a `content` column."""
        file_system, root = self._file_system, self._root

        def read_file(path: str) -> bytes:
            with file_system.open_input_stream(root + path, compression=None) as stream:
                return stream.read()

        @arrow_udf("binary")
        def read_files(paths: pa.Array) -> pa.Array:
            return pa.array(map(read_file, paths.to_pylist()), pa.binary())

        cost_bytes = files.agg(F.sum(col("size") + _OPENING_BYTES)).first()[0] or 1
        repartitioned_df = files.repartition(ceil(cost_bytes / _BYTES_PER_TASK), "path")
        return repartitioned_df.withColumn(
            "content", read_files.asNondeterministic()("path")
        )

    def add(self, files: DataFrame, suffix: str = "") -> None:
        """Write each `text` to a UTF-8 file whose path contains its `name`, which must be new.

        Spark's writer would create a folder per file and move each into place on the driver. Here
        each task commits its own files, and a retried task overwrites them in full.
        """
        file_system, root = self._file_system, self._root

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            temp_name = f"_draft-{uuid.uuid4().hex}"
            for batch in batches:
                for bucket, name, content in zip(*batch.columns):
                    folder = f"{root}/{bucket}"
                    file_system.create_dir(folder)
                    with file_system.open_output_stream(
                        f"{folder}/{temp_name}"
                    ) as stream:
                        stream.write(content.as_buffer())
                    file_system.move(
                        f"{folder}/{temp_name}", f"{folder}/{name}{suffix}"
                    )
                yield batch.select(["name"])

        bucket = pmod(xxhash64("name"), lit(_SUBFOLDERS)).alias("lot")
        bucketed_df = files.select(bucket, "name", col("text").cast("binary"))
        bucketed_df.mapInArrow(write_partition, "name STRING").write.format(
            "noop"
        ).mode("append").save()


class IndexedLanding:
    """A landing folder that only Spark can access, with the same methods as `ArrowLanding`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._scan = spark.read.format("binaryFile").load(
            folder, recursiveFileLookup=True
        )
        self._path = relative_path(spark, folder, percent_decode(col("uri")))
        self._filled = self._scan.withColumn("uri", col("_metadata.file_path"))

    def files(self) -> DataFrame:
        """List each file's relative `path`, `size` and `modified_at`.

        The scan skips empty files, so they come from the file index and have a null `modified_at`.
        """
        non_empty_files = self._filled.select(self._path, "length", "modificationTime")
        files = (
            indexed_files(self._scan)
            .select(self._path)
            .join(non_empty_files, "path", "left")
        )
        return files.selectExpr(
            "path", "nvl(length, 0) AS size", "modificationTime AS modified_at"
        )

    def with_content(self, files: DataFrame) -> DataFrame:
        """Read the given `files` and add their bytes as a `content` column."""
        joined_df = files.join(
            self._filled.select(self._path, "content"), "path", "left"
        )
        return joined_df.withColumn("content", coalesce("content", lit(b"")))

    def add(self, files: DataFrame, suffix: str = "") -> None:
        """Write each `text` to a partition folder for its `name`, as Spark picks the file names."""
        parallelism = files.sparkSession.sparkContext.defaultParallelism
        # Strip the trailing newline because Spark's text writer appends its own.
        text = regexp_replace("text", r"\n\z", "")
        output_df = files.select(concat("name", lit(suffix)).alias("name"), text)
        repartitioned_df = output_df.repartition(parallelism, "name")
        repartitioned_df.write.mode("append").partitionBy("name").text(self._folder)


def _entries(
    file_system: FileSystem, root: str, folders: list[str], max_folders: int
) -> Iterator[pa.RecordBatch]:
    """Yield the files in up to `max_folders` folders, then the pending folders with a null size."""
    for i, folder in enumerate(folders):
        if i == max_folders:
            break
        files = []
        for entry in file_system.get_file_info(FileSelector(root + folder)):
            path = f"{folder}/{entry.base_name}"
            if entry.base_name.startswith((".", "_")) or path.endswith("._COPYING_"):
                continue
            if entry.is_file:
                files.append(
                    {
                        "path": path,
                        "size": entry.size,
                        "millis": entry.mtime_ns // 10**6,
                    }
                )
            elif entry.type == FileType.Directory:
                folders.append(path)
        yield pa.RecordBatch.from_pylist(files, _ENTRY_SCHEMA)
    yield pa.RecordBatch.from_pylist(
        [{"path": path} for path in folders[max_folders:]], _ENTRY_SCHEMA
    )
