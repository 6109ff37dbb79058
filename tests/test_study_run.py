"""Test full study runs: input validation, and resuming from completed and partial outputs."""

from pathlib import Path

import pytest

from shelfscope.errors import MissingColumnError, MissingInputError
from shelfscope.plans.statements import build_query
from shelfscope.plans.study.runner import JOB_NAMES, market_study_run, run_study
from tests.support import awkward
from tests.support.compare import rows, run_sql


def _get_file_mtimes(root_dir):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


def test_restart_skips_completed_jobs_and_reruns_incomplete_jobs(
    spark, awkward_dir, output_dir
):
    partial_manifest_df = run_study(
        spark, awkward_dir, output_dir, only="listing_dataset_build"
    )
    assert rows(partial_manifest_df.filter("status = 'done'"), "job") == [
        ("listing_dataset_build",)
    ]
    initial_mtimes = _get_file_mtimes(output_dir)
    # Simulate the partial output left by a run that crashed mid-write.
    partial_output_dir = Path(output_dir, "review_collection", "reviews")
    partial_output_dir.mkdir(parents=True)
    (partial_output_dir / "part-00000.csv").write_text("response_id,item_no\n1,")

    manifest = rows(run_study(spark, awkward_dir, output_dir))
    counts = {
        name: len(run_sql(build_query(name), awkward_dir)) for name in JOB_NAMES[:-1]
    }
    counts["trend_study"] = len(awkward.REQUESTS)
    assert [row[:3] for row in manifest] == sorted(
        (name, "done", n) for name, n in counts.items()
    )
    assert all(Path(location).is_dir() for *_, location in manifest)
    final_mtimes = _get_file_mtimes(output_dir)
    assert initial_mtimes.items() <= final_mtimes.items()

    assert rows(market_study_run(spark, awkward_dir, output_dir)) == manifest
    assert _get_file_mtimes(output_dir) == final_mtimes


def test_report_stays_pending_until_dataset_is_built(spark, empty_dir, output_dir):
    manifest_df = run_study(spark, empty_dir, output_dir, only="market_report")
    assert rows(manifest_df.select("status").distinct()) == [("pending",)]


def test_all_inputs_are_validated_before_any_job_starts(spark, make_inputs, output_dir):
    input_dir = make_inputs()
    points_path = Path(input_dir, "interest_points.parquet")
    points_path.unlink()
    with pytest.raises(MissingInputError, match="interest_points"):
        market_study_run(spark, input_dir, output_dir)
    spark.range(1).toDF("series_id").write.parquet(str(points_path))
    with pytest.raises(MissingColumnError, match="point_date, interest"):
        market_study_run(spark, input_dir, output_dir)
    assert not Path(output_dir).exists()
