"""Tests for reading a single CSV file in parallel splits. All file contents are synthetic."""

import csv
import io
import random

import pytest

from shelfscope.errors import CorruptInputError
from shelfscope.plans.imports import import_feed_csv
from shelfscope.session import clone_session
from shelfscope.storage import csv_folders
from shelfscope.storage.csv_exports import read_layouts
from shelfscope.storage.text_files import ORIGIN_COLUMN
from tests.support.compare import rows
from tests.support.inputs import parse_utc, make_df

PIECES = [
    '"',
    '""',
    ",",
    "\\",
    "\n",
    "\n\n",
    "\r",
    "\r\n",
    " ",
    "#",
    "я",
    "🔥",
    "a",
    "\0",
    "\ufeff",
]


def _session_with_split_size(spark, n_bytes):
    settings = {
        "spark.sql.files.maxPartitionBytes": str(n_bytes),
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.files.maxPartitionNum": "6",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    return clone_session(spark, settings)


def _read(spark, path, schema):
    (layout,) = read_layouts(spark, [str(path)])
    return layout.typed(schema)


def test_multi_split_read_matches_single_task_read(spark, output_dir):
    rng = random.Random(5)
    schema = "a STRING, n BIGINT, t TIMESTAMP, b STRING"
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 8))) for _ in range(1500)]
    texts[700] = "a cell that spans several splits\n" * 100
    timestamp = parse_utc("2025-07-31T23:59:59.000001")
    input_rows = [
        (a, index, timestamp, b)
        for index, (a, b) in enumerate(zip(texts, reversed(texts)))
    ]
    csv_folders.write_csv(make_df(spark, schema, input_rows).coalesce(1), output_dir)
    split_df = _read(_session_with_split_size(spark, 600), output_dir, schema)
    assert rows(split_df.drop(ORIGIN_COLUMN)) == rows(
        csv_folders.read_csv(spark, output_dir, schema)
    )
    assert split_df.select(f"{ORIGIN_COLUMN}.split").distinct().count() > 100


def test_preserves_quotes_in_unquoted_fields_and_row_order(spark, tmp_path, output_dir):
    rng = random.Random(6)
    names = [
        '15" laptop',
        '"two\nlines"',
        '"a ""b""\n\n,c"',
        'a"b"c"',
        "plain\uffff",
        '"""\n"""',
    ]
    lines = [f"{rng.choice(names)},{index},{rng.choice(names)}" for index in range(300)]
    content = "\n".join(["", "name,link,main_category", *lines[:99], "", *lines[99:]])
    (tmp_path / "feed.csv").write_text(content)
    feed_df = import_feed_csv(
        _session_with_split_size(spark, 90), str(tmp_path / "feed.csv"), output_dir
    )
    _, *expected = filter(None, csv.reader(io.StringIO(content)))
    assert rows(feed_df, "row_id", "name", "link", "main_category") == [
        (row_id, *fields) for row_id, fields in enumerate(expected, 1)
    ]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_maps_columns_by_header_regardless_of_bom_or_line_ending(
    spark, tmp_path, encoding, line_end
):
    lines = ['"n",note,key', '1,N/A," N/A"', "2,,null", ""]
    (tmp_path / "export.csv").write_bytes(line_end.join(lines).encode(encoding))
    export_df = _read(
        spark, tmp_path, "key STRING, absent DATE, note STRING, n BIGINT"
    ).drop(ORIGIN_COLUMN)
    cleaned_df = csv_folders.nullify_missing_markers(export_df)
    assert cleaned_df.dtypes == [("key", "string"), ("note", "string"), ("n", "bigint")]
    assert rows(cleaned_df) == [(" N/A", None, 1), (None, None, 2)]


def test_malformed_files_raise_instead_of_misaligning_columns(spark, tmp_path):
    (tmp_path / "open.csv").write_text('a,b\n1,"never closed\n2,x\n')
    with pytest.raises(CorruptInputError, match="open.csv ends inside a quoted cell"):
        _read(spark, tmp_path / "open.csv", "a INT")
    (tmp_path / "wide.csv").write_text("a,b\n1,2,3\n")
    with pytest.raises(Exception, match="wide.csv does not have 2 cells: 1,2,3"):
        _read(spark, tmp_path / "wide.csv", "a INT").collect()
