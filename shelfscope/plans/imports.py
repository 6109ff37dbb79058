"""Ingestion jobs that populate an input folder from collector output and exported files.

Imports are append-only. Invalid records are quarantined in `output_dir` with a `problem` column
and re-evaluated by the next import, so the report always lists every unresolved record.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from shelfscope.errors import ChangedInputError
from shelfscope.functions.text import percent_decode
from shelfscope.operators.core.frames import conform_to_schema, union_all
from shelfscope.plans.outputs import resolve_output_folder, quarantine_rows
from shelfscope.session import run_concurrently
from shelfscope.sources import interest_files, saved_calls
from shelfscope.sources.analyst_lists import read_request_list, read_watch_list
from shelfscope.sources.export_lines import (
    append_lines_with_ids,
    append_lines_without_ids,
)
from shelfscope.sources.feed import read_feed_csv
from shelfscope.sources.ledger import (
    BundleLedger,
    Ledger,
    missing_column_reason,
    with_key_and_version,
    reconcile,
)
from shelfscope.sources.review_files import read_review_exports
from shelfscope.sources.tables import (
    SCHEMAS,
    append_to_table,
    column_names,
    require_columns,
    read_existing_rows,
    table_path,
)
from shelfscope.storage.csv_exports import PARSE_ERROR_COLUMN, read_layouts
from shelfscope.storage.files import exists, join_path, require_path
from shelfscope.storage.scratch import materialize
from shelfscope.storage.text_files import ORIGIN_COLUMN, origin, with_position

CONFLICT = "conflict"


def import_feed_csv(
    spark: SparkSession, csv_path: str, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append marketplace CSV files to the input table `listing_feed`, and return that table.

    The import is idempotent. Without a `scraped_at` column, lines get their file's modification
    time, so re-saving a file creates new observations. Malformed records, lines with an empty
    `scraped_at`, and conflicting lines with the same `row_id` go to `rejected_feed_lines`.
    """
    lines = read_feed_csv(spark, csv_path, [ORIGIN_COLUMN, PARSE_ERROR_COLUMN])
    rejected = _import_lines(lines, input_dir, "listing_feed", ["scraped_at"])
    quarantine_rows(
        rejected, resolve_output_folder(spark, output_dir), "rejected_feed_lines"
    )
    return read_existing_rows(spark, input_dir, "listing_feed")


def import_review_csv(
    spark: SparkSession, csv_path: str, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a review CSV export to the input table `raw_reviews`, and return that table.

    Previously imported lines are skipped, so an export that has grown adds only its new reviews.
    Malformed records and conflicting lines with the same `review_id` go to `rejected_reviews`.
    """
    lines = read_review_exports(spark, [csv_path], [ORIGIN_COLUMN, PARSE_ERROR_COLUMN])
    rejected = _import_lines(lines, input_dir, "raw_reviews", ["text"])
    quarantine_rows(
        rejected, resolve_output_folder(spark, output_dir), "rejected_reviews"
    )
    return read_existing_rows(spark, input_dir, "raw_reviews")


def import_brand_rules(
    spark: SparkSession, csv_path: str, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a CSV file of `brand_pattern` and `brand` to the input table `brand_rules`.

    Without a `rule_no` column, new rules are evaluated in file order, after the existing rules.
    Malformed or incomplete rules, and conflicting rules with the same number, go to
    `rejected_rules`.
    """
    require_path(spark, csv_path, "brand rule file")
    table = "brand_rules"
    required = ["brand_pattern", "brand"]
    layouts = read_layouts(spark, [csv_path])
    rule_dfs = [layout.typed(SCHEMAS[table], report_faults=True) for layout in layouts]
    for rules in rule_dfs:
        require_columns(rules, required, f"brand rule file {csv_path}")
    rejected = _import_lines(union_all(rule_dfs), input_dir, table, required)
    quarantine_rows(
        rejected, resolve_output_folder(spark, output_dir), "rejected_rules"
    )
    return read_existing_rows(spark, input_dir, table)


def import_saved_calls(
    spark: SparkSession, landing_dir: str, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append saved FX responses, API responses and store pages to their tables; return all calls.

    `landing_dir` has a folder for any of `fx_snapshots`, `catalog_responses`, `review_responses`
    and `store_pages`, with individual responses in `bodies` or JSON Lines files in `calls`. All
    four tables are created if missing. Bodies are stored unmodified, and the import is idempotent.
    Unparseable lines, calls missing a required column, and conflicting calls with the same id go
    to `rejected_calls`.

    A JSON Lines file that was imported without rejections is skipped until it changes.
    """
    require_path(spark, landing_dir, "landing folder")
    tables = saved_calls.CALL_TABLES
    tasks = (
        partial(_import_calls, spark, join_path(landing_dir, t), input_dir, t)
        for t in tables
    )
    rejected = union_all(run_concurrently(spark, *tasks))
    quarantine_rows(
        rejected, resolve_output_folder(spark, output_dir), "rejected_calls"
    )
    return union_all(
        saved_calls.to_call_schema(read_existing_rows(spark, input_dir, t), t)
        for t in tables
    )


def import_interest_csv(
    spark: SparkSession, landing_dir: str, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append search-interest exports to the input table `interest_points`; return it with terms.

    An export is named `<series id>_<UTC time>`, like `17_20250801T120000Z.csv`, and is imported
    only once. Exports that are empty, invalid, or conflict with another for the same series and
    timestamp are listed in `skipped_exports`. Lines with an unparseable date, value or flag go to
    `rejected_points`; to backfill them, land the corrected export with a later timestamp.
    """
    require_path(spark, landing_dir, "folder of search-interest exports")
    table = "interest_points"
    extra_columns = interest_files.EXTRA_COLUMNS
    ledger = Ledger(spark, input_dir, table)
    folder = resolve_output_folder(spark, output_dir)
    files = ledger.scan(landing_dir)
    exports = materialize(
        interest_files.parse_exports(files.filter("NOT was_imported")), "exports"
    )
    existing = read_existing_rows(spark, input_dir, table, extra_columns).select(
        interest_files.export_key(), col("export_digest").alias("version")
    )
    accepted, skipped = _split_accepted_and_rejected(
        exports, existing, ["path", "key.series_id"]
    )
    points = interest_files.extract_points(accepted).filter("problem IS NULL")
    lines = interest_files.extract_points(exports.filter("problem IS NULL"))
    invalid = lines.filter("problem IS NOT NULL").select(
        "path", "series_id", "line", "problem"
    )
    *quarantined, imported = run_concurrently(
        spark,
        lambda: quarantine_rows(skipped, folder, "skipped_exports"),
        lambda: quarantine_rows(invalid, folder, "rejected_points"),
        lambda: append_to_table(points, input_dir, table, extra_columns),
    )
    ledger.note(files, union_all(quarantined))
    return imported.select(*interest_files.POINT_COLUMNS)


def import_watched_products(
    spark: SparkSession,
    list_paths: list[str],
    input_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Populate the input table `watched_products` from a JSON Lines watch list.

    An entry has `source`, `brand`, `product_name`, `category`, `url`, `price_patterns` and an
    optional `currency_original` (default `USD`). Files are read in name order, and `watch_id` is
    an entry's position among the valid entries. Unparseable lines, incomplete entries and patterns
    that are invalid or have no capture group go to `rejected_products`.

    The list is append-only. Stored listings reference its ids, so if an imported entry has been
    modified, moved or removed, the import fails and leaves the table unchanged.
    """
    table = "watched_products"
    lines = read_watch_list(spark, list_paths)
    path = percent_decode(col("uri")).alias("path")
    invalid = lines.filter("problem IS NOT NULL").select(path, "line", "problem")
    quarantine_rows(
        invalid, resolve_output_folder(spark, output_dir), "rejected_products"
    )
    origin_col = origin(col("split"), monotonically_increasing_id())
    valid = lines.filter("problem IS NULL").select(*column_names(table)[1:], origin_col)
    entries = with_key_and_version(
        with_position(materialize(valid, "watched"), "watch_id"), table
    )

    existing = with_key_and_version(read_existing_rows(spark, input_dir, table), table)
    changed_id = (
        existing.join(entries, ["key", "version"], "left_anti")
        .agg(F.min("key"))
        .first()[0]
    )
    if changed_id is not None:
        raise ChangedInputError(
            f"entry {changed_id} of the list is not the imported one; to start anew, "
            f"move {table}.parquet out of {input_dir}"
        )
    return append_to_table(entries.join(existing, "key", "left_anti"), input_dir, table)


def import_trend_requests(
    spark: SparkSession,
    csv_paths: list[str],
    input_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Append CSV lists of search terms to the input table `trend_requests`, and return that table.

    Every file needs `series_id`, `term`, `start_date`, `end_date` and `freq`, in any order; without
    `geo`, its requests are worldwide. The import is idempotent. Lines with an unparseable id or
    date, and conflicting lines with the same id, go to `rejected_requests`.
    """
    table = "trend_requests"
    lines = materialize(
        with_key_and_version(read_request_list(spark, csv_paths), table), "requests"
    )
    existing = with_key_and_version(read_existing_rows(spark, input_dir, table), table)
    accepted, rejected = _split_accepted_and_rejected(
        lines, existing, ["path", "series_id", "line"]
    )
    quarantine_rows(
        rejected, resolve_output_folder(spark, output_dir), "rejected_requests"
    )
    return append_to_table(accepted, input_dir, table)


def read_import_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ledger of individual response files and exports imported into each input table."""
    return union_all(
        Ledger(spark, input_dir, table)
        .entries()
        .select(lit(table).alias("input_table"), "*")
        for table in (*saved_calls.CALL_TABLES, "interest_points")
    )


def _import_calls(
    spark: SparkSession, folder: str, input_dir: str, table: str
) -> DataFrame:
    """Import one table's calls, and return those that were rejected."""
    ledger = Ledger(spark, input_dir, table)
    files = ledger.scan(join_path(folder, "bodies"))
    bundles = BundleLedger(spark, input_dir, table, join_path(folder, "calls"))
    listed_calls = saved_calls.read_listed_calls(
        spark, bundles.folder, table, bundles.may_be_pending()
    )
    calls = materialize(
        saved_calls.build_candidate_calls(listed_calls, files, table), "calls"
    )
    existing = saved_calls.stored_versions(
        read_existing_rows(spark, input_dir, table), table
    )
    accepted, rejected = _split_accepted_and_rejected(
        calls, existing, ["key AS call_id", "path", "list_path", "line"]
    )
    append_to_table(accepted, input_dir, table)
    if not files.isEmpty():
        ledger.note(files, rejected)
    bundles.note(rejected.select("list_path"))
    return rejected.select(lit(table).alias("input_table"), "*")


def _split_accepted_and_rejected(
    candidates: DataFrame, existing: DataFrame, report_exprs: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates to append, and the rejected ones as `report_exprs` plus `problem`."""
    accepted, conflicting = reconcile(candidates.filter("problem IS NULL"), existing)
    invalid = candidates.filter("problem IS NOT NULL").selectExpr(
        *report_exprs, "problem"
    )
    return accepted, invalid.union(
        conflicting.selectExpr(*report_exprs, f"'{CONFLICT}'")
    )


def _import_lines(
    lines: DataFrame, input_dir: str, table: str, required: Sequence[str]
) -> DataFrame:
    """Import CSV lines into a table, creating it if missing, and return the rejected lines.

    Lines with explicit ids are appended first so that generated ids cannot collide with them.
    """
    columns = column_names(table)
    lines = conform_to_schema(
        lines, SCHEMAS[table], {}, [ORIGIN_COLUMN, PARSE_ERROR_COLUMN]
    )
    problem = coalesce(
        col(PARSE_ERROR_COLUMN)["problem"], missing_column_reason(*required)
    )
    lines = materialize(lines, "lines").withColumn("problem", problem)
    if not exists(lines.sparkSession, table_path(input_dir, table)):
        append_to_table(lines.limit(0), input_dir, table)
    valid = lines.filter("problem IS NULL")
    has_id = col(columns[0]).isNotNull()
    conflicting = append_lines_with_ids(valid.filter(has_id), input_dir, table)
    append_lines_without_ids(valid.filter(~has_id), input_dir, table)
    invalid = lines.filter("problem IS NOT NULL")
    rejected = invalid.union(conflicting.withColumn("problem", lit(CONFLICT)))
    path = percent_decode(col(ORIGIN_COLUMN)["uri"]).alias("path")
    return rejected.select(path, *columns, f"{PARSE_ERROR_COLUMN}.line", "problem")
