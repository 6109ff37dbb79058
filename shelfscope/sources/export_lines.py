"""Idempotent appends of CSV export lines to an input table.

A large export is read by many tasks and may have grown since the last import, so it is not tracked
by a file digest. Instead, lines are deduplicated against the target table. A line with an id is
keyed by that id. Any other is keyed by its file, its values, and its occurrence number among the
identical lines in that file. Only the rows are written, so an import that fails at any point is
safe to retry.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from shelfscope.sources.ledger import with_key_and_version, reconcile, row_version
from shelfscope.sources.tables import (
    append_to_table,
    column_names,
    next_free_id,
    read_existing_rows,
)
from shelfscope.storage.scratch import materialize
from shelfscope.storage.text_files import ORIGIN_COLUMN, with_position

# Column that stores the source file URI of rows whose id was generated on import.
EXPORT_URI = "export_uri"


def append_lines_with_ids(lines: DataFrame, input_dir: str, table: str) -> DataFrame:
    """Append lines with new ids; return lines that conflict with another row with the same id."""
    if lines.isEmpty():
        return lines
    existing = with_key_and_version(
        read_existing_rows(lines.sparkSession, input_dir, table), table
    )
    new_lines, conflicts = reconcile(with_key_and_version(lines, table), existing)
    append_to_table(new_lines, input_dir, table)
    return conflicts.select(lines.columns)


def append_lines_without_ids(lines: DataFrame, input_dir: str, table: str) -> None:
    """Append lines not yet imported from their file, continuing the table's ids in file order."""
    spark, (id_column, *value_columns) = lines.sparkSession, column_names(table)
    lines = lines.withColumn(EXPORT_URI, col(ORIGIN_COLUMN)["uri"])
    existing = read_existing_rows(spark, input_dir, table, [EXPORT_URI]).join(
        lines.select(EXPORT_URI).distinct(), EXPORT_URI, "left_semi"
    )
    # Skip the deduplication shuffle when every file is imported for the first time.
    if not existing.isEmpty():
        version = row_version(EXPORT_URI, *value_columns)
        new_lines = _exclude_stored_copies(
            lines.select("*", version), existing.select(version)
        )
        lines = materialize(new_lines, "new-lines")
    if not lines.isEmpty():
        new_id = col("position") + (next_free_id(spark, input_dir, table) - 1)
        lines_with_ids = with_position(lines, "position").withColumn(id_column, new_id)
        append_to_table(lines_with_ids, input_dir, table, [EXPORT_URI])


def _exclude_stored_copies(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop the first k occurrences of each `version` that appears k times in `existing`.

    A prefix sum distributes k across the file splits, then duplicates are ranked within each split.
    This limits skew: a heavily duplicated line sends at most one split's rows to a task.
    """
    with_split = lines.withColumn("split", col(ORIGIN_COLUMN)["split"])
    keys = ["version", "split"]
    n_preceding = F.sum("n").over(Window.partitionBy("version").orderBy("split")) - col(
        "n"
    )
    skip_counts = (
        with_split.groupBy(keys)
        .agg(count("*").alias("n"))
        .join(existing.groupBy("version").agg(count("*").alias("n_stored")), "version")
        .select(*keys, (col("n_stored") - n_preceding).alias("n_known"))
    )
    row_num = row_number().over(
        Window.partitionBy(keys).orderBy(col(ORIGIN_COLUMN)["number"])
    )
    ranked = with_split.join(skip_counts, keys, "left").withColumn("copy_no", row_num)
    return (
        ranked.filter("copy_no > nvl(n_known, 0)").select(lines.columns).drop("version")
    )
