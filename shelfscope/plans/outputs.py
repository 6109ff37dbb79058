"""Helpers for resolving job output folders and quarantining rejected rows."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfscope.storage.files import join_path
from shelfscope.storage.scratch import create_scratch_folder, store

logger = logging.getLogger(__name__)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if provided, otherwise a new scratch folder.

    Jobs write to subfolders with fixed names and never overwrite the folder itself.
    """
    return str(output_dir) if output_dir else create_scratch_folder(spark, "output")


def quarantine_rows(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write rejected rows to the subfolder `name` and log the row count if it is nonzero."""
    path = join_path(folder, name)
    quarantined = store(rows, path)
    if count := quarantined.count():
        logger.warning("%s: %d, set aside in %s", name.replace("_", " "), count, path)
    return quarantined
