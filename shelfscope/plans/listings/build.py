"""Cleaning steps and outputs shared by all dataset builds."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, Observation

from shelfscope.operators.listings import audit, cleaning
from shelfscope.operators.listings.assortment import build_breakdowns
from shelfscope.session import run_concurrently
from shelfscope.sources.fx import ExchangeRates
from shelfscope.sources.listing import LISTING_ID
from shelfscope.storage.csv_folders import store_csv, write_csv
from shelfscope.storage.files import join_path
from shelfscope.storage.scratch import materialize, store

logger = logging.getLogger(__name__)

DATASET_FOLDER = "dataset"
# The only columns the outlier fences and cleaning log need. Full rows are shuffled once, later.
_COUNTED_COLUMNS = (*LISTING_ID, "brand", "category", "price_kzt")


@dataclass(frozen=True)
class Build:
    """Materialized results of one cleaning run, from which every output is cheap to derive."""

    rates: ExchangeRates
    intake: dict[str, int]
    combined: DataFrame
    firsts: DataFrame
    started_at: datetime
    combined_at: datetime

    @classmethod
    def run(
        cls,
        feed: DataFrame,
        combined: DataFrame,
        source_count_names: Sequence[str],
        rates: ExchangeRates,
        quick: bool,
    ) -> Self:
        """Parse the `combined` sources and find the first listing per deduplication key.

        `source_count_names` are the metric names for the per-source listing counts. Logs a warning
        if there are too few listings, unless this is a `quick` build of a sample.
        """
        started_at = datetime.now(UTC)
        counts = Observation()
        observed = combined.observe(
            counts, *audit.input_count_aggregates(source_count_names)
        )
        materialized = materialize(observed, "combined")
        combined_at = datetime.now(UTC)
        first_listings, feed_rows = run_concurrently(
            feed.sparkSession,
            lambda: materialize(
                cleaning.get_first_listing_per_key(materialized, _COUNTED_COLUMNS),
                "listings",
            ),
            feed.count,
        )
        input_counts = {"feed_rows": feed_rows} | counts.get
        if input_counts["combined_rows"] < audit.MIN_COMBINED_ROWS and not quick:
            logger.warning(
                "only %d rows were collected; a market study needs at least %d",
                input_counts["combined_rows"],
                audit.MIN_COMBINED_ROWS,
            )
        return cls(
            rates, input_counts, materialized, first_listings, started_at, combined_at
        )

    @cached_property
    def fences(self) -> cleaning.Fences:
        """Outlier fences computed from this build's prices."""
        return cleaning.compute_fences(self.firsts)

    def publish(self, folder: str) -> tuple[DataFrame, DataFrame]:
        """Write the dataset and its audit outputs, and return the dataset and build metrics."""
        dataset, metrics, _ = run_concurrently(
            self.firsts.sparkSession,
            lambda: self._write_listings(folder),
            lambda: self.log_figures(folder),
            lambda: self.log_breakdowns(folder),
        )
        return dataset, metrics

    def log_figures(self, folder: str) -> DataFrame:
        """Write and return the build metrics: rates, stage counts, fences, snapshot and times."""
        flagged = cleaning.flag_and_segment(self.firsts, self.fences)
        metrics = audit.compute_build_metrics(
            flagged, self.rates, self.intake, self.fences
        )
        metrics = audit.with_run_metadata(
            metrics, self.rates, self.started_at, self.combined_at
        )
        return store_csv(metrics, join_path(folder, "cleaning_log", "figures"))

    def log_breakdowns(self, folder: str) -> None:
        """Write listing counts by segment, top brand, top category and source to the log."""
        counts = build_breakdowns(cleaning.with_segment(self.firsts))
        write_csv(counts, join_path(folder, "cleaning_log", "breakdowns"))

    def _write_listings(self, folder: str) -> DataFrame:
        n_duplicate_keys = self.firsts.filter("copies > 1").count()
        labelled = cleaning.label_duplicates(
            self.combined, self.firsts, n_duplicate_keys
        )
        deduplicated = cleaning.filter_kept_listings(
            store(labelled, join_path(folder, "listings"), ["status"])
        )
        dataset = cleaning.flag_and_segment(deduplicated, self.fences)
        outliers = cleaning.get_price_outliers(deduplicated, self.fences)
        run_concurrently(
            deduplicated.sparkSession,
            lambda: write_csv(dataset, join_path(folder, DATASET_FOLDER)),
            lambda: write_csv(outliers, join_path(folder, "outliers")),
        )
        return dataset
