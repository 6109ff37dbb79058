"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfscope.errors import NoSharedFolderError
from shelfscope.storage.files import ManagedFolder, join_path, replacing_writer

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory configured by `spark.checkpoint.dir`.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise NoSharedFolderError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfscope-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder in the checkpoint directory that is deleted when the application exits."""
    return _create_managed_folder(spark, label).path


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once and return a scan of the stored result, truncating its lineage.

    Parquet is used rather than `checkpoint()` because later passes mostly benefit from column
    pruning, and because the file sizes let Spark choose join strategies.
    """
    spark = frame.sparkSession
    return store(frame, join_path(create_scratch_folder(spark, label), "rows"))


class Interim:
    """An intermediate result, stored as in `materialize`, that can be released once superseded."""

    def __init__(self, frame: DataFrame, label: str):
        self._folder = _create_managed_folder(frame.sparkSession, label)
        self.rows = store(frame, join_path(self._folder.path, "rows"))

    def release(self) -> None:
        """Delete the stored files; anything derived from `rows` must already be materialized."""
        self._folder.remove()


def store(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any previous output, and return a scan of it."""
    replacing_writer(frame, path, partition_by).format("parquet").save()
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _create_managed_folder(spark: SparkSession, label: str) -> ManagedFolder:
    folder = ManagedFolder(spark, get_checkpoint_dir(spark), f"shelfscope-{label}")
    folder.remove_at_exit()
    return folder
