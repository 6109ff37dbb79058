"""Exchange rates parsed from landed FX API responses, in units per US dollar."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    map_filter,
    transform_values,
    unix_micros,
)

from shelfscope.errors import NoExchangeRatesError
from shelfscope.functions.json_bodies import parse_json_object, variant_to_double
from shelfscope.operators.core.frames import with_computed_columns
from shelfscope.sources.calls import (
    failed_calls,
    invalid_json,
    filter_valid_json_responses,
)


@dataclass(frozen=True)
class ExchangeRates:
    """Exchange rates from a single snapshot, used for all price conversions in a run."""

    kzt_per_usd: float
    inr_per_usd: float
    snapshot_id: int | None = None
    fetched_at: datetime | None = None

    @property
    def kzt_per_inr(self) -> float:
        """Cross rate in KZT per INR."""
        return self.kzt_per_usd / self.inr_per_usd


def valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return snapshots that quote both KZT and INR, with all positive rates in the `rates` map."""
    parsed = with_computed_columns(
        filter_valid_json_responses(snapshots), rates=_positive_rates()
    )
    return parsed.filter(_has_required_rates()).select(
        "snapshot_id", "fetched_at", "rates"
    )


def current_rates(snapshots: DataFrame) -> ExchangeRates:
    """Return the latest valid snapshot's rates; raise `NoExchangeRatesError` if there is none."""
    columns = "rates.KZT", "rates.INR", "snapshot_id", unix_micros("fetched_at")
    latest = _latest_valid_snapshot(snapshots).select(*columns).first()
    if latest is None:
        raise NoExchangeRatesError(
            "no exchange-rate snapshot has status 200 and positive KZT and INR rates"
        )
    *fields, epoch_micros = latest
    return ExchangeRates(
        *fields, datetime.fromtimestamp(0, UTC) + timedelta(microseconds=epoch_micros)
    )


def current_rate_table(snapshots: DataFrame) -> DataFrame:
    """Return every currency in the snapshot used by `current_rates`, with its value in KZT."""
    kzt_per_usd = current_rates(snapshots).kzt_per_usd
    return (
        _latest_valid_snapshot(snapshots)
        .select("*", explode("rates").alias("currency", "per_usd"))
        .withColumn("kzt_per_unit", kzt_per_usd / col("per_usd"))
        .select("currency", "per_usd", "kzt_per_unit", "snapshot_id", "fetched_at")
    )


def failed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return invalid snapshots; a well-formed response that lacks KZT or INR is `missing_rate`."""
    parsed = snapshots.withColumn("rates", _positive_rates())
    content_error = invalid_json().when(~_has_required_rates(), "missing_rate")
    return failed_calls(
        parsed, "fx_snapshots", "snapshot_id", "fetched_at", content_error
    )


def _latest_valid_snapshot(snapshots: DataFrame) -> DataFrame:
    return (
        valid_snapshots(snapshots)
        .orderBy(desc("fetched_at"), desc("snapshot_id"))
        .limit(1)
    )


def _positive_rates() -> Column:
    raw_rates = parse_json_object("body", "rates MAP<STRING, VARIANT>")["rates"]
    numeric_rates = transform_values(raw_rates, lambda _, rate: variant_to_double(rate))
    return map_filter(numeric_rates, lambda _, rate: rate > 0)


def _has_required_rates() -> Column:
    return col("rates.KZT").isNotNull() & col("rates.INR").isNotNull()
