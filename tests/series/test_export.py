"""Tests that exported series can be read by file name and are overwritten per series ID."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from shelfscope.plans.series.study import series_export, trend_study
from shelfscope.sources.series_files import export_series, read_series
from tests.support.compare import rows
from tests.support.inputs import request, weekly_points


def test_reexport_overwrites_only_requested_series(spark, make_inputs, output_dir):
    requests = [
        request(1, term="Чехол"),
        request(2, term="чехол!"),
        request(3, term="tv", geo=""),
    ]
    points = [*weekly_points(1, [1, 2]), *weekly_points(2, [3]), *weekly_points(3, [4])]
    series_export(
        spark, make_inputs(trend_requests=requests, interest_points=points), output_dir
    )

    def read_export(file_name):
        return rows(
            read_series(spark, f"{output_dir}/series", file_name),
            "series_id",
            "interest",
        )

    assert read_export("trends_чехол_KZ.csv") == [(1, 1), (1, 2), (2, 3)]
    assert read_export("trends_tv_WW.csv") == [(3, 4)]

    new_inputs = make_inputs(
        trend_requests=requests[::2], interest_points=weekly_points(1, [9])
    )
    series_export(spark, new_inputs, output_dir)
    assert read_export("trends_чехол_KZ.csv") == [(1, 9), (2, 3)]
    assert read_export("trends_tv_WW.csv") == []
    assert rows(
        spark.read.parquet(f"{output_dir}/requests_without_data"), "series_id"
    ) == [(3,)]


def _export(
    spark, path, start_id, end_id, interest_expr, name_expr="concat('name ', id)"
):
    ids_df = spark.range(start_id, end_id)
    series_df = ids_df.selectExpr(
        "id AS series_id",
        "DATE '2025-01-05' AS period_date",
        f"double({interest_expr}) AS interest",
        "1L AS n_points",
    )
    export_series(
        series_df,
        ids_df.selectExpr("id AS series_id", f"{name_expr} AS file_name"),
        path,
    )


def test_failed_export_preserves_existing_series(spark, output_dir):
    _export(spark, output_dir, 0, 50, "1")
    rows_before = rows(read_series(spark, output_dir))
    with pytest.raises(PySparkException):
        _export(
            spark, output_dir, 40, 90, "if(id = 89, raise_error('made-up failure'), 2)"
        )
    assert rows(read_series(spark, output_dir)) == rows_before

    _export(spark, output_dir, 40, 90, "2")
    actual = rows(read_series(spark, output_dir), "series_id", "interest")
    assert actual == [
        (series_id, 1 if series_id < 40 else 2) for series_id in range(90)
    ]


def test_export_rewrites_only_affected_shards(spark, output_dir):
    _export(spark, output_dir, 0, 50, "1")
    before = set(read_series(spark, output_dir).inputFiles())
    _export(spark, output_dir, 7, 8, "2")
    after = set(read_series(spark, output_dir).inputFiles())
    assert (len(before), len(before - after), len(after - before)) == (8, 1, 1)
    assert len(list(Path(output_dir).rglob("*.csv"))) == 9


def test_renaming_series_removes_rows_under_old_name(spark, output_dir):
    _export(spark, output_dir, 0, 50, "1")
    for name in ("other", "third"):
        _export(spark, output_dir, 3, 4, "2", f"'{name}'")
    assert rows(read_series(spark, output_dir), "series_id") == [
        (i,) for i in range(50)
    ]
    assert rows(read_series(spark, output_dir, "third"), "series_id", "interest") == [
        (3, 2)
    ]


def test_study_without_points_reports_all_requests_as_empty(spark, make_inputs):
    overview_df = trend_study(
        spark, make_inputs(trend_requests=[request(1), request(2, "M")])
    )
    assert rows(overview_df, "series_id", "status", "n_periods") == [
        (1, "empty", 0),
        (2, "empty", 0),
    ]
