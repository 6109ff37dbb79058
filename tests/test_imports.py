"""Test imports of saved calls, exports and manually maintained lists. All files are synthetic."""

import json
import os
from datetime import date
from pathlib import Path

import pytest

from shelfscope.errors import ChangedInputError, MissingColumnError
from shelfscope.plans.imports import (
    import_interest_csv,
    import_saved_calls,
    import_trend_requests,
    import_watched_products,
    read_import_ledger,
)
from shelfscope.session import clone_session
from shelfscope.sources.ledger import Ledger
from shelfscope.sources.tables import read_table
from shelfscope.storage.landing import ArrowLanding, IndexedLanding, open_landing
from tests.support.compare import assert_same_rows, rows
from tests.support.inputs import parse_utc, make_df, watched_product


def _write_landing_files(root_dir, files):
    for name, content in files.items():
        (root_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(root_dir)


def _read_rejected_rows(spark, output_dir, table_name, *columns):
    return rows(spark.read.parquet(f"{output_dir}/{table_name}"), *columns, "problem")


def _watch_list_line(url, *patterns, **overrides):
    fields = (
        watched_product(0, url, *patterns)
        | {"watch_id": None, "currency_original": None}
        | overrides
    )
    return (
        json.dumps({name: value for name, value in fields.items() if value is not None})
        + "\n"
    )


def test_import_of_body_files_and_call_logs_is_idempotent(spark, tmp_path, output_dir):
    line = '{"fetch_id": %d, "url": "u", "http_status": %s, "fetched_at": "2025-08-01T12:00:00"}'
    landing_dir = _write_landing_files(
        tmp_path / "saved files",
        {
            "store_pages/calls/log.jsonl": "\n".join(
                [line % (1, 404), line % (2, "null")] * 2
            ),
            "store_pages/bodies/1.html": ' <p>"Жоқ"\\</p>\r\n',
            "store_pages/bodies/url=v/3.html": "",
            "store_pages/bodies/url=https%3A%2F%2Fa.example%2Fx+y/today.html": "<b>",
        },
    )
    for _ in range(2):
        calls_df = import_saved_calls(spark, landing_dir, output_dir)
        assert_same_rows(
            rows(calls_df, "url", "http_status", "body"),
            [
                ("u", 404, ' <p>"Жоқ"\\</p>\r\n'),
                ("u", None, None),
                ("v", 200, ""),
                ("https://a.example/x+y", 200, "<b>"),
            ],
        )
    assert rows(calls_df.filter("call_id = 1"), "called_at") == [
        (parse_utc("2025-08-01T12:00"),)
    ]
    assert read_table(spark, output_dir, "fx_snapshots").isEmpty()


def test_interest_exports_are_parsed_with_per_file_headers(spark, tmp_path, output_dir):
    landing_dir = _write_landing_files(
        tmp_path / "saved",
        {
            "1_20250801T120000Z.csv": '\ufeffdate," a,""b""\n",isPartial\r\n2025-01-05,,True\r\n',
            "2_20250801T120000.25Z/export.csv": "date,чехол\n" + "2025-01-05,7\n" * 2,
            "3_20250801T120000Z.csv": "date,term\n",
            "4_20250801T120000Z.csv": "",
            "5_20250801T120000Z.csv": "date\n2025-01-05\n",
            "6_20250801T120000Z.csv": "date,isPartial\n2025-01-05,False\n",
            "unnamed.csv": "date,term\n2025-01-05,1\n",
        },
    )
    for _ in range(2):
        points_df = import_interest_csv(
            spark, landing_dir, str(tmp_path / "inputs"), output_dir
        )
        assert_same_rows(
            rows(points_df),
            [
                (
                    1,
                    ' a,"b"\n',
                    date(2025, 1, 5),
                    None,
                    True,
                    parse_utc("2025-08-01T12:00"),
                )
            ]
            + [
                (
                    2,
                    "чехол",
                    date(2025, 1, 5),
                    7,
                    False,
                    parse_utc("2025-08-01T12:00:00.25"),
                )
            ]
            * 2,
        )
    skipped = rows(
        spark.read.parquet(f"{output_dir}/skipped_exports"), "path", "problem"
    )
    assert [(Path(path).name[0], reason) for path, reason in skipped] == [
        ("3", "empty"),
        ("4", "empty"),
        ("5", "no_value_column"),
        ("6", "no_value_column"),
        ("u", "unreadable_name"),
    ]


def test_distinct_files_are_not_merged_and_invalid_calls_are_rejected(
    spark, tmp_path, output_dir
):
    line = (
        '{"snapshot_id": %s, "body": "%s", "fetched_at": "2025-08-01T12:00:00.00000%d"}'
    )
    lines = [
        line % (1, "a", 0),
        line % (1, "a", 1),
        line % (2, "b", 0),
        line % (3, "c", 0),
    ]
    lines += [
        line % ('"x"', "d", 0),
        line % (4, "e", 0) * 2,
        "{cut",
        " ",
        '{"snapshot_id": 5}',
    ]
    landing_dir = _write_landing_files(
        tmp_path / "saved",
        {
            "fx_snapshots/calls/log.jsonl": "\ufeff" + "\n".join(lines),
            "fx_snapshots/bodies/3.json": "not c",
            "fx_snapshots/bodies/2025.07.01.json": "july",
            "fx_snapshots/bodies/2025.07.02.json": "july",
            "fx_snapshots/bodies/6.json": b"\xff",
            "catalog_responses/bodies/api=flat_api/endpoint=e/1.json": "flat",
            "catalog_responses/bodies/api=paged_api/endpoint=e/1.json": "paged",
            "store_pages/bodies/7.html": "nowhere",
        },
    )
    calls_df = import_saved_calls(
        spark, landing_dir, str(tmp_path / "inputs"), output_dir
    )
    assert rows(calls_df, "body") == [
        ("b",),
        ("flat",),
        ("july",),
        ("july",),
        ("paged",),
    ]
    assert _read_rejected_rows(spark, output_dir, "rejected_calls", "call_id") == [
        *[(1, "conflict")] * 2,
        (3, "two_bodies"),
        (5, "missing_fetched_at"),
        (6, "not_utf8"),
        (7, "missing_url"),
        *[(None, "unreadable_line")] * 3,
    ]


def test_ledger_identifies_files_by_path_and_content(spark, tmp_path, output_dir):
    bodies_dir = tmp_path / "saved/fx_snapshots/bodies"
    input_dir = str(tmp_path / "inputs")
    _write_landing_files(
        bodies_dir,
        {"kept.json": "k", "touched.json": "t", "today.json": "old", "8.json": "first"},
    )
    import_saved_calls(spark, str(tmp_path / "saved"), input_dir)
    _write_landing_files(bodies_dir, {"today.json": "newer", "8.json": "second"})
    os.utime(bodies_dir / "touched.json", (0, 0))
    files_df = Ledger(spark, input_dir, "fx_snapshots").scan(str(bodies_dir))
    assert rows(files_df, "path", "was_read", "was_imported") == [
        ("/8.json", True, False),
        ("/kept.json", False, True),
        ("/today.json", True, False),
        ("/touched.json", True, True),
    ]
    calls_df = import_saved_calls(spark, str(tmp_path / "saved"), input_dir, output_dir)
    assert [body for (body,) in rows(calls_df, "body")] == [
        "first",
        "k",
        "newer",
        "old",
        "t",
    ]
    assert _read_rejected_rows(spark, output_dir, "rejected_calls", "path") == [
        ("/8.json", "conflict")
    ]
    assert (
        read_import_ledger(spark, input_dir).select("path", "digest").distinct().count()
        == 5
    )


def test_arrow_and_indexed_landings_list_same_files(spark, tmp_path):
    visible = {
        "a b+c%2F.txt": "ж",
        "empty": "",
        **{f"{n}/x={n}/deep/f": str(n) for n in range(5)},
    }
    landing_dir = _write_landing_files(
        tmp_path / "land ing", visible | {".hidden": "h", "_drafts/f": "h"}
    )
    viewfs_session = spark.newSession()
    viewfs_session.conf.set("fs.viewfs.mounttable.landed.link./in", tmp_path.as_uri())
    arrow = open_landing(spark, landing_dir)
    indexed = open_landing(viewfs_session, "viewfs://landed/in/land ing")
    assert (type(arrow), type(indexed)) == (ArrowLanding, IndexedLanding)
    for landing, df in (
        (arrow, arrow.files(folders_per_visit=1)),
        (indexed, indexed.files()),
    ):
        assert rows(landing.with_content(df), "path", "size", "content") == sorted(
            (f"/{name}", len(text.encode()), text.encode())
            for name, text in visible.items()
        )


def test_invalid_points_and_conflicting_exports_are_reported_after_crash(
    spark, tmp_path, output_dir, monkeypatch
):
    invalid_lines = [
        "01/02/2025,1,False",
        "2025-01-12,<1,False",
        "2025-01-19,2,perhaps",
    ]
    landing_dir = _write_landing_files(
        tmp_path / "saved",
        {
            "1_20250801T120000Z.csv": "\n".join(
                ["date,a,isPartial", "2025-01-05,1,", *invalid_lines]
            ),
            "2_20250801T120000Z.csv": "date,b\n2025-01-05,2\n",
            "copy/2_20250801T120000Z.csv": "date,b\n2025-01-05,2\n",
            "3_20250801T120000Z.csv": "date,c\n2025-01-05,3\n",
            "other/3_20250801T120000Z.csv": "date,c\n2025-01-05,4\n",
        },
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Ledger, "note", lambda *_: 1 / 0)
        import_interest_csv(spark, landing_dir, str(tmp_path / "inputs"))
    points_df = import_interest_csv(
        spark, landing_dir, str(tmp_path / "inputs"), output_dir
    )
    assert rows(points_df, "series_id", "interest") == [(1, 1), (2, 2)]
    assert (
        _read_rejected_rows(spark, output_dir, "skipped_exports", "series_id")
        == [(3, "conflict")] * 2
    )
    assert _read_rejected_rows(spark, output_dir, "rejected_points", "line") == list(
        zip(invalid_lines, ["unreadable_date", "unreadable_value", "unreadable_flag"])
    )


def test_watched_products_get_sequential_ids_across_files_and_splits(
    spark, tmp_path, output_dir
):
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "700"})
    entries = [
        _watch_list_line(f"u{i // 2}", r"(?P<amount>\d+)", r"(\d)\Q$")
        for i in range(20)
    ]
    rejected = {
        "[1]\n": "unreadable_line",
        _watch_list_line("x", brand=None): "missing_brand",
        _watch_list_line("x", r"(\d)", "(unclosed"): "invalid_pattern",
        _watch_list_line("x", None): "invalid_pattern",
        _watch_list_line("x", r"[(]\((?:\d)|"): "groupless_pattern",
    }
    files = {
        "z/1.jsonl": "\ufeff" + "".join(entries[:3]) + "\n",
        "a/2.jsonl": "".join([*entries[3:9], *rejected, *entries[9:]]),
    }
    source_dirs = [_write_landing_files(tmp_path / "list", files)]
    input_dir = str(tmp_path / "inputs")
    import_watched_products(session, source_dirs, input_dir)
    _write_landing_files(
        tmp_path / "list", {"3.jsonl": _watch_list_line(" Ж\n", currency_original="")}
    )
    products_df = import_watched_products(session, source_dirs, input_dir, output_dir)
    assert rows(products_df, "watch_id", "url", "currency_original") == [
        *((i + 1, f"u{i // 2}", "USD") for i in range(20)),
        (21, " Ж\n", ""),
    ]
    assert _read_rejected_rows(
        spark, output_dir, "rejected_products", "line"
    ) == sorted((line.strip(), reason) for line, reason in rejected.items())
    _write_landing_files(tmp_path / "list", {"z/1.jsonl": "".join(entries[:2])})
    with pytest.raises(ChangedInputError, match="entry 4 "):
        import_watched_products(spark, source_dirs, input_dir)


def test_trend_requests_are_parsed_by_header_and_conflicts_rejected(
    spark, tmp_path, output_dir
):
    span = "2025-02-01,2024-01-31"
    regional = ["\ufeffseries_id,term,geo,start_date,end_date,freq"]
    regional += [f'1," a,""b""\n",NA,{span},', f"2,007,,{span},M", f"3,one,KZ,{span},M"]
    regional += [
        f"1.5,x,KZ,{span},M",
        "4,x,KZ,2025-02-30,2025-03-01,M",
        f"5,x,y,KZ,{span},M",
    ]
    worldwide = [
        "freq,start_date,end_date,term,series_id",
        f"M,{span},007,2",
        f"M,{span},two,3",
    ]
    files = {
        "regional.csv": "\r\n".join(regional),
        "worldwide.csv": "\n".join(worldwide),
    }
    source_dirs = [_write_landing_files(tmp_path / "lists", files)]
    input_dir = str(tmp_path / "inputs")
    dates = date(2025, 2, 1), date(2024, 1, 31)
    for _ in range(2):
        requests_df = import_trend_requests(spark, source_dirs, input_dir, output_dir)
        assert rows(requests_df) == [
            (1, ' a,"b"\n', "NA", *dates, ""),
            (2, "007", "", *dates, "M"),
        ]
    assert _read_rejected_rows(spark, output_dir, "rejected_requests", "series_id") == [
        *[(3, "conflict")] * 2,
        (4, "unreadable_date"),
        (5, "wrong_number_of_cells"),
        (None, "unreadable_id"),
    ]
    _write_landing_files(
        tmp_path / "lists", {"short.csv": "series_id,term,start_date,end_date\n"}
    )
    with pytest.raises(MissingColumnError, match="lacks the column.s. freq"):
        import_trend_requests(spark, source_dirs, input_dir)


@pytest.mark.parametrize("opened", [open_landing, IndexedLanding])
def test_landing_round_trip_preserves_file_names_and_content(spark, tmp_path, opened):
    exports = [
        (f"{i}_export", f'date,"чай ""{i}"""\r\n2025-01-01,{i}\n') for i in range(30)
    ]
    opened(spark, str(tmp_path)).add(
        make_df(spark, "name STRING, text STRING", exports), ".csv"
    )
    landing = opened(spark, str(tmp_path))
    df = landing.with_content(landing.files())
    name_expr = "regexp_extract(path, '([0-9]+_export)[.]csv')"
    assert rows(
        df.selectExpr(f"{name_expr} AS name", "string(content) AS text")
    ) == sorted(exports)
