"""Test CSV round trips, the shared checkpoint directory and incremental MergeTable loads."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from shelfscope.errors import NoSharedFolderError, OutputConflictError
from shelfscope.storage import csv_folders, files, scratch
from shelfscope.storage.merge_table import MergeTable
from tests.support.compare import rows
from tests.support.inputs import parse_utc, make_df

COUNTS_SCHEMA = "key STRING, n BIGINT"


def test_csv_round_trip_preserves_arbitrary_text(spark, output_dir):
    # Generate random strings from characters that CSV dialects treat specially.
    rng = random.Random(3)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\xa0",
        "я",
        "🔥",
        "a",
    ]
    tokens += ["\0", "\x85", "\N{LINE SEPARATOR}", "\N{ZERO WIDTH NO-BREAK SPACE}"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(4000)]
    timestamp = parse_utc("2025-07-31T23:59:59.000001")
    input_rows = [
        (a, i / 7, timestamp, b) for i, (a, b) in enumerate(zip(texts, reversed(texts)))
    ]
    df = make_df(spark, "a STRING, x DOUBLE, t TIMESTAMP, b STRING", input_rows)
    assert rows(csv_folders.store_csv(df, output_dir)) == rows(df)


def test_writers_do_not_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for write in (csv_folders.write_csv, scratch.store):
        with pytest.raises(OutputConflictError, match="notes.txt"):
            write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize(
    "name",
    [".env", "_notes", "a=b.txt", "year=2025/data", "part-time.csv", "id=0/notes.txt"],
)
def test_unmanaged_files_with_spark_like_names_are_not_overwritten(
    spark, tmp_path, name
):
    df = spark.range(1).withColumn("value", lit(1))
    for _ in range(2):
        csv_folders.write_csv(df, str(tmp_path), partition_by=["id"])
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("mine")
    with pytest.raises(OutputConflictError):
        csv_folders.write_csv(df, str(tmp_path), partition_by=["id"])
    assert (tmp_path / name).read_text() == "mine"


def test_releasing_intermediate_result_deletes_its_files(spark):
    interim = scratch.Interim(spark.range(3), "numbers")
    paths = interim.rows.inputFiles()
    interim.release()
    assert paths and not any(files.exists(spark, path) for path in paths)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())


def test_cluster_without_shared_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(NoSharedFolderError):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_publish_file_does_not_overwrite_existing_file(spark, output_dir):
    files.publish_file(spark, output_dir, "note.txt", "первый")
    with pytest.raises(FileExistsError):
        files.publish_file(spark, output_dir, "note.txt", "second")
    assert files.read_text(spark, f"{output_dir}/note.txt") == "первый"
    assert files.list_names(spark, output_dir) == ["note.txt"]


def _create_counts_table(spark, path):
    return MergeTable(
        spark,
        path,
        COUNTS_SCHEMA,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )


def test_merge_is_idempotent_after_reopening_table(spark, output_dir):
    table = _create_counts_table(spark, output_dir)
    assert rows(table.read()) == []
    batch_df = make_df(spark, COUNTS_SCHEMA, [("a", 1), ("a", 1), ("b", 5)])
    assert table.merge(batch_df, "monday", 0)
    assert not _create_counts_table(spark, output_dir).merge(batch_df, "monday", 0)
    assert _create_counts_table(spark, output_dir).merge(batch_df, "tuesday", 0)
    assert rows(_create_counts_table(spark, output_dir).read()) == [("a", 4), ("b", 10)]


def test_repeated_merges_limit_directory_count_without_rewriting_old_files(
    spark, output_dir
):
    table = _create_counts_table(spark, output_dir)
    files_after_merge = []
    for batch_id in range(7):
        table.merge(
            make_df(spark, COUNTS_SCHEMA, [("all", 1), (f"own {batch_id}", 1)]),
            "stream",
            batch_id,
        )
        files_after_merge.append(set(table.read().inputFiles()))
    assert dict(rows(table.read())) == {"all": 7} | {
        f"own {batch_id}": 1 for batch_id in range(7)
    }
    assert files_after_merge[3] < files_after_merge[6]
    assert len(list(Path(output_dir, "parts").iterdir())) == 3

    rows_before_compaction = rows(table.read())
    table.compact()
    assert (
        rows(_create_counts_table(spark, output_dir).read_uncombined())
        == rows_before_compaction
    )
    assert table.positions == {"stream": 6}


def test_failed_merge_preserves_last_committed_state(spark, output_dir):
    batch_df = make_df(spark, COUNTS_SCHEMA, [("a", 1)])
    _create_counts_table(spark, output_dir).merge(batch_df, "stream", 0)
    failing_df = batch_df.withColumn("n", raise_error("made-up failure").cast("long"))
    with pytest.raises(PySparkException):
        _create_counts_table(spark, output_dir).merge(failing_df, "stream", 1)
    table = _create_counts_table(spark, output_dir)
    assert (rows(table.read()), table.positions) == ([("a", 1)], {"stream": 0})
    table.merge(batch_df, "stream", 1)
    assert rows(table.read()) == [("a", 2)]


def test_concurrent_writer_fails_instead_of_losing_update(spark, output_dir):
    writer_a = _create_counts_table(spark, output_dir)
    writer_b = _create_counts_table(spark, output_dir)
    writer_a.merge(make_df(spark, COUNTS_SCHEMA, [("a", 1)]), "monday", 0)
    with pytest.raises(FileExistsError):
        writer_b.merge(make_df(spark, COUNTS_SCHEMA, [("b", 1)]), "tuesday", 0)
    assert rows(_create_counts_table(spark, output_dir).read()) == [("a", 1)]
