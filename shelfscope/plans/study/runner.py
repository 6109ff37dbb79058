"""Entry point for running the full market study and resuming interrupted runs."""

import json
import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfscope.errors import ShelfscopeError
from shelfscope.operators.core.frames import create_literal_frame
from shelfscope.plans.listings.build import DATASET_FOLDER
from shelfscope.plans.listings.dataset import listing_dataset_build
from shelfscope.plans.listings.market import SUMMARY_FOLDER, publish_market_report
from shelfscope.plans.outputs import resolve_output_folder
from shelfscope.plans.reviews.collection import REVIEWS_FOLDER, review_collection
from shelfscope.plans.reviews.scoring import SCORED_FOLDER, review_sentiment_scoring
from shelfscope.plans.series.study import OVERVIEW_FOLDER, trend_study
from shelfscope.session import run_concurrently
from shelfscope.sources.tables import check_inputs
from shelfscope.storage.csv_folders import read_csv
from shelfscope.storage.files import exists, join_path, publish_file, read_text

logger = logging.getLogger(__name__)

MANIFEST_SCHEMA = "job STRING, status STRING, n_rows BIGINT, location STRING"
STUDY_INPUTS = (
    "listing_feed",
    "catalog_responses",
    "fx_snapshots",
    "brand_rules",
    "review_responses",
    "raw_reviews",
    "sentiment_weights",
    "trend_requests",
    "interest_points",
)


@dataclass(frozen=True)
class _Job:
    name: str
    run: Callable[[SparkSession, str, str], DataFrame]
    result_folder: str
    result_format: str


# Chains run concurrently. Within a chain, each job reads the previous job's output.
_CHAINS = (
    (
        _Job("listing_dataset_build", listing_dataset_build, DATASET_FOLDER, "csv"),
        _Job("market_report", publish_market_report, SUMMARY_FOLDER, "csv"),
    ),
    (_Job("review_collection", review_collection, REVIEWS_FOLDER, "csv"),),
    (
        _Job(
            "review_sentiment_scoring",
            review_sentiment_scoring,
            SCORED_FOLDER,
            "parquet",
        ),
    ),
    (_Job("trend_study", trend_study, OVERVIEW_FOLDER, "parquet"),),
)
JOB_NAMES = tuple(job.name for chain in _CHAINS for job in chain)


def market_study_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the price, review and trend jobs with a shared output folder; return the manifest.

    The price dataset is the analysts' priority, so a first run builds only that. A second run
    resumes in the same folder, as it would after any interruption, to finish the remaining jobs.
    """
    folder = resolve_output_folder(spark, output_dir)
    run_study(spark, input_dir, folder, only="listing_dataset_build")
    return run_study(spark, input_dir, folder)


def run_study(
    spark: SparkSession, input_dir: str, output_dir: str, only: str | None = None
) -> DataFrame:
    """Run the jobs pending in `output_dir`, optionally limited to `only`; return the manifest.

    Each job writes to a subfolder named after it and is marked done only once its main output has
    been read back. Partial output is therefore never treated as complete; a rerun overwrites it.
    """
    if only not in (None, *JOB_NAMES):
        raise ShelfscopeError(
            f"{only} is not one of the study's jobs: {', '.join(JOB_NAMES)}"
        )
    check_inputs(spark, input_dir, STUDY_INPUTS)
    run_chain = partial(
        _run_chain, spark, input_dir, output_dir, [only] if only else JOB_NAMES
    )
    run_concurrently(spark, *(partial(run_chain, chain) for chain in _CHAINS))
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per job: `pending`, or `done` with its main output's row count and path."""
    records = [
        _read_job_record(spark, output_dir, name) or {"job": name, "status": "pending"}
        for name in JOB_NAMES
    ]
    return create_literal_frame(spark, records, MANIFEST_SCHEMA)


def _run_chain(
    spark: SparkSession,
    source: str,
    output_dir: str,
    wanted: Collection[str],
    chain: tuple[_Job, ...],
) -> None:
    for job in chain:
        if _read_job_record(spark, output_dir, job.name):
            logger.info("%s is already done", job.name)
        elif job.name in wanted:
            _run_and_record(spark, job, source, output_dir)
        else:
            return
        source = join_path(output_dir, job.name, job.result_folder)


def _run_and_record(
    spark: SparkSession, job: _Job, source: str, output_dir: str
) -> None:
    schema = job.run(spark, source, join_path(output_dir, job.name)).schema
    location = join_path(output_dir, job.name, job.result_folder)
    if not exists(spark, location):
        n_rows = 0
    elif job.result_format == "csv":
        n_rows = read_csv(spark, location, schema).count()
    else:
        n_rows = spark.read.schema(schema).parquet(location).count()
    record = {"job": job.name, "status": "done", "n_rows": n_rows, "location": location}
    publish_file(
        spark, join_path(output_dir, "manifest"), f"{job.name}.json", json.dumps(record)
    )


def _read_job_record(
    spark: SparkSession, output_dir: str, job_name: str
) -> dict | None:
    path = join_path(output_dir, "manifest", f"{job_name}.json")
    return json.loads(read_text(spark, path)) if exists(spark, path) else None
