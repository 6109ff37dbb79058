"""Utilities for small files and folders on any Hadoop file system: local, HDFS or object store."""

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from shelfscope.errors import MissingInputError, OutputConflictError

# Match the data, marker and checksum files that Spark writes, and the staging folders left
# behind by an incomplete write.
_SPARK_FILE_PATTERN = re.compile(r"\.?(part-[0-9]{5,}[-._a-z0-9]*|_SUCCESS(\.crc)?)")
_SPARK_FOLDER_PATTERN = re.compile(r"_temporary|\.spark-staging-[-0-9a-f]{36}")


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, target = _resolve_path(spark, path)
    return file_system.exists(target)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise `MissingInputError`, with `description` in the message, if `path` does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{description} not found at {path}")


def require_finished(spark: SparkSession, path: str, description: str) -> None:
    """Like `require_path`, but also raise if a Spark write is in progress or was interrupted."""
    require_path(spark, path, description)
    if exists(spark, join_path(path, "_temporary")):
        raise MissingInputError(f"{description} at {path} is only partly written")


def replacing_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer whose `save()` overwrites any previous output at `path`.

    Raises `OutputConflictError` if `path` contains anything other than Spark's own files and the
    partition folders for `partition_by`, so that a mistyped path cannot delete unrelated files.
    """
    file_system, target = _resolve_path(df.sparkSession, path)
    non_spark_entries = _find_non_spark_entries(file_system, target, partition_by)
    if file_system.exists(target) and (name := next(non_spark_entries, None)):
        raise OutputConflictError(f"will not replace {path}, which holds {name}")
    return df.write.mode("overwrite").partitionBy(*partition_by).option("path", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries; empty if it does not exist."""
    file_system, target = _resolve_path(spark, folder)
    if not file_system.exists(target):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(target))
    return sorted(name for name in names if not name.startswith((".", "_")))


def total_size(spark: SparkSession, uris: Iterable[str]) -> int:
    """Return the total file size in bytes, given URIs as returned by `DataFrame.inputFiles`."""
    return sum(status.getLen() for status in _get_file_statuses(spark, uris))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, target = _resolve_path(spark, path)
    stream = file_system.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including its scheme."""
    file_system, target = _resolve_path(spark, path)
    return file_system.makeQualified(target).toUri().toString()


def indexed_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of each input file. Unlike `inputFiles`, this keeps the list in the JVM."""
    return df.sparkSession.tvf.explode(lit(df._jdf.inputFiles())).toDF("uri")


def publish_file(
    spark: SparkSession, folder: str, name: str, content: str | bytes
) -> None:
    """Atomically create a small file; raise `FileExistsError` if it already exists."""
    file_system, target = _resolve_path(spark, join_path(folder, name))
    _, temp_path = _resolve_path(spark, join_path(folder, f"_draft-{uuid.uuid4().hex}"))
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()
    if file_system.exists(target) or not file_system.rename(temp_path, target):
        raise FileExistsError(
            f"{name} appeared in {folder}; is another run writing there?"
        )


def latest_commit(spark: SparkSession, folder: str) -> dict:
    """Return the latest commit written by `publish_commit`, or an empty dict if there is none."""
    names = list_names(spark, folder)
    return json.loads(read_text(spark, join_path(folder, names[-1]))) if names else {}


def publish_commit(spark: SparkSession, folder: str, commit: dict) -> None:
    """Write a commit file named after its `number`; fail if another run has used that number."""
    publish_file(
        spark, folder, f"{commit['number']:012d}.json", json.dumps(commit, indent=2)
    )


def copy_file(spark: SparkSession, source: str, destination: str) -> str:
    """Copy a file, possibly across file systems, and return the copy's fully qualified URI."""
    file_system, target = _resolve_path(spark, destination)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_resolve_path(spark, source), file_system, target, False, hadoop_conf
    )
    return full_uri(spark, destination)


class ManagedFolder:
    """A newly created, uniquely named folder; the only kind of path that this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = join_path(parent, self.name)
        self._file_system, self._target = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._target)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._target, True)

    def remove_at_exit(self) -> None:
        """Delete the folder and its contents when the application exits."""
        self._file_system.deleteOnExit(self._target)


def _find_non_spark_entries(
    file_system: JavaObject, folder: JavaObject, partition_by: Sequence[str]
) -> Iterator[str]:
    for status in file_system.listStatus(folder):
        name = status.getPath().getName()
        is_folder = status.isDirectory()
        if is_folder and partition_by and name.startswith(f"{partition_by[0]}="):
            yield from _find_non_spark_entries(
                file_system, status.getPath(), partition_by[1:]
            )
        elif not (
            _SPARK_FOLDER_PATTERN if is_folder else _SPARK_FILE_PATTERN
        ).fullmatch(name):
            yield name


def _get_file_statuses(
    spark: SparkSession, uris: Iterable[str]
) -> Iterator[JavaObject]:
    resolved = (_resolve_path(spark, unquote(uri)) for uri in uris)
    return (file_system.getFileStatus(target) for file_system, target in resolved)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    target = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        target,
    )
