"""Row counts, metrics and journal events for auditing a dataset build."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from shelfscope.operators.core.frames import (
    conform_to_schema,
    explode_records,
    union_all,
)
from shelfscope.operators.listings.cleaning import Fences, is_valid
from shelfscope.sources.fx import ExchangeRates

# Minimum number of combined rows required for a market study.
MIN_COMBINED_ROWS = 2_500
JOURNAL_SCHEMA = """
    event STRING, call_id BIGINT, step_no INT, n_rows BIGINT, called_at TIMESTAMP, reason STRING,
    logged_at TIMESTAMP"""
# Run metadata columns added to the build metrics.
RUN_COLUMNS = (
    "snapshot_id",
    "rates_fetched_at",
    "started_at",
    "combined_at",
    "cleaned_at",
)


def input_count_aggregates(source_names: Sequence[str]) -> list[Column]:
    """Return row count aggregates for the cleaning input; `source_names` aliases each `source_rank`'s count."""
    return [
        *(
            expr(f"count_if(source_rank = {i}) AS {name}")
            for i, name in enumerate(source_names)
        ),
        F.count("*").alias("combined_rows"),
        (F.count("*") - count_if(is_valid())).alias("invalid_rows"),
    ]


def with_run_metadata(
    metrics: DataFrame,
    rates: ExchangeRates,
    started_at: datetime,
    combined_at: datetime,
) -> DataFrame:
    """Add `RUN_COLUMNS`. Call this right after cleaning, as `cleaned_at` is set to the current time."""
    values = (
        rates.snapshot_id,
        rates.fetched_at,
        started_at,
        combined_at,
        datetime.now(UTC),
    )
    dtypes = ["long"] + ["timestamp"] * 4
    return metrics.withColumns(
        {
            name: lit(value).cast(dtype)
            for name, value, dtype in zip(RUN_COLUMNS, values, dtypes)
        }
    )


def build_run_journal(
    metrics: DataFrame, failures: dict[str, DataFrame | None]
) -> DataFrame:
    """Convert build metrics to timestamped events, numbered in the order they were recorded.

    `failures` maps each source's row count column to that source's failed calls.
    """
    timestamp_cols = dict.fromkeys([*failures, "combined_rows"], "combined_at")
    timestamp_cols |= dict.fromkeys(
        ["duplicate_rows", "outlier_rows", "clean_rows"], "cleaned_at"
    )
    step_numbers = {
        name: step_no for step_no, name in enumerate(timestamp_cols, start=2)
    }
    rates_event = {"event": "'rates'", "call_id": "snapshot_id", "step_no": "1"}
    rates_event |= {"called_at": "rates_fetched_at", "logged_at": "started_at"}
    count_events = [
        {
            "event": name,
            "step_no": step_numbers[name],
            "n_rows": col(name),
            "logged_at": col(timestamp_col),
        }
        for name, timestamp_col in timestamp_cols.items()
    ]
    events = [
        conform_to_schema(metrics, JOURNAL_SCHEMA, rates_event),
        conform_to_schema(
            metrics.select(explode_records(count_events)),
            JOURNAL_SCHEMA,
            {"call_id": "0"},
        ),
    ]
    for name, failed_calls in failures.items():
        if failed_calls is not None:
            timestamped_calls = failed_calls.withColumn(
                "logged_at", metrics.select("combined_at").scalar()
            )
            failure_event = {
                "event": "'call_failed'",
                "step_no": str(step_numbers[name]),
            }
            events.append(
                conform_to_schema(timestamped_calls, JOURNAL_SCHEMA, failure_event)
            )
    return union_all(events)


def compute_build_metrics(
    dataset: DataFrame,
    rates: ExchangeRates,
    input_counts: dict[str, int],
    fences: Fences,
) -> DataFrame:
    """Return one row of exchange rates, row counts per stage, a minimum size flag and IQR fences.

    Every combined row is counted as invalid, duplicate or clean.
    """
    valid_rows = input_counts["combined_rows"] - input_counts["invalid_rows"]
    return dataset.selectExpr(
        f"{rates.kzt_per_usd}D AS kzt_per_usd",
        f"{rates.inr_per_usd}D AS inr_per_usd",
        *(f"{count}L AS {name}" for name, count in input_counts.items()),
        f"{valid_rows} - count(*) AS duplicate_rows",
        "count(*) AS clean_rows",
        "count_if(price_outlier_iqr) AS outlier_rows",
        f"{input_counts['combined_rows']} >= {MIN_COMBINED_ROWS} AS enough_rows",
    ).withColumns(fences.columns)
