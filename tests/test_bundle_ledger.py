"""Tests that incremental imports read only pending call bundles. All calls are synthetic."""

import json
import os

import pytest

from shelfscope.plans.imports import import_saved_calls
from shelfscope.sources.ledger import BundleLedger
from shelfscope.sources.saved_calls import read_listed_calls
from tests.support.compare import rows

TABLE = "fx_snapshots"


@pytest.fixture
def calls_dir(tmp_path):
    (folder := tmp_path / "saved 100%" / TABLE / "calls").mkdir(parents=True)
    return folder


def _write_bundle(path, call_ids, mtime, *extra_lines):
    calls = (
        {"snapshot_id": call_id, "fetched_at": "2025-08-01T12:00:00"}
        for call_id in call_ids
    )
    path.write_text("\n".join([*map(json.dumps, calls), *extra_lines]))
    os.utime(path, (mtime, mtime))


def _import_calls(spark, calls_dir, input_dir):
    calls_df = import_saved_calls(spark, str(calls_dir.parents[1]), input_dir)
    return [call_id for (call_id,) in rows(calls_df, "call_id")]


def test_reads_only_new_modified_and_incomplete_files(spark, calls_dir, output_dir):
    _write_bundle(calls_dir / "done.jsonl", [1], 500)
    _write_bundle(calls_dir / "growing.jsonl", [2], 600)
    _write_bundle(calls_dir / "cut off+%.jsonl", [3], 100, '{"snapshot_id": 4, "fet')
    assert _import_calls(spark, calls_dir, output_dir) == [1, 2, 3]

    # The file size and mtime are unchanged, so call 9 would appear only if the file were reread.
    _write_bundle(calls_dir / "done.jsonl", [9], 500)
    _write_bundle(calls_dir / "growing.jsonl", [2, 5], 600)
    _write_bundle(calls_dir / "late.jsonl", [6], 50)
    pending_df = BundleLedger(spark, output_dir, TABLE, str(calls_dir)).pending
    assert rows(pending_df, "path") == [
        ("/cut off+%.jsonl",),
        ("/growing.jsonl",),
        ("/late.jsonl",),
    ]
    assert _import_calls(spark, calls_dir, output_dir) == [1, 2, 3, 5, 6]


def test_reads_all_pending_files_when_mtime_count_exceeds_limit(
    spark, calls_dir, output_dir
):
    for call_id in range(5):
        _write_bundle(calls_dir / f"{call_id}.jsonl", [call_id], 900 - call_id)
    pending_filter = BundleLedger(
        spark, output_dir, TABLE, str(calls_dir)
    ).may_be_pending(2)
    assert read_listed_calls(spark, str(calls_dir), TABLE, pending_filter).count() == 5


def test_does_not_open_files_recorded_in_ledger(spark, calls_dir, output_dir):
    (calls_dir / "old.jsonl.gz").write_text(
        "deliberately not gzip, so opening it fails"
    )
    empty_df = spark.sql("SELECT '' AS list_path").limit(0)
    BundleLedger(spark, output_dir, TABLE, str(calls_dir)).note(empty_df)
    _write_bundle(calls_dir / "new.jsonl", [1], 700)
    assert _import_calls(spark, calls_dir, output_dir) == [1]
