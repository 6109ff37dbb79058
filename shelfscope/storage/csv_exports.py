"""Parallel reader for CSV files of any size and header, including files with multiline cells.

A task that starts in the middle of a file cannot know whether it is inside a quoted cell, so it
tracks the quote state of its split for both possible initial states. A prefix scan over one row
per split then resolves the actual state, and only the lines of multiline records are shuffled.

In a well-formed file, the state is the parity of the quote count. As in other readers, a stray
quote in an unquoted cell, such as `15" laptop`, is literal text and does not affect the state.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    format_string,
    from_csv,
    get,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from shelfscope.errors import CorruptInputError
from shelfscope.functions.text import null_if_empty
from shelfscope.operators.core.frames import with_computed_columns
from shelfscope.storage.scratch import materialize
from shelfscope.storage.text_files import ORIGIN_COLUMN, origin, read_lines

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The column that holds a malformed record's parse error; see `Layout.typed`.
PARSE_ERROR_COLUMN = "_fault"

# Arrow regexes: match a line that ends inside quotes, starting outside or inside them respectively.
_QUOTED = '(?:[^"]|"")*'
_PLAIN = '(?:[^",][^,]*)?'
_UNCLOSED_QUOTE_PATTERN = f'(?:(?:"{_QUOTED}")?{_PLAIN},)*"{_QUOTED}'
_ENDS_IN_QUOTES_PATTERNS = (
    f"^{_UNCLOSED_QUOTE_PATTERN}$",
    f'^{_QUOTED}(?:"{_PLAIN},{_UNCLOSED_QUOTE_PATTERN})?$',
)
# JVM regex: matches a cell and its leading comma.
_CELL_PATTERN = ',((?:"(?:[^"]++|"")*+")?+[^,]*+)'
_PARSE_STATE_TYPE = "STRUCT<n_begun: BIGINT, is_whole: BOOLEAN, is_open: BOOLEAN>"


class Layout(NamedTuple):
    """A header's `columns` and the raw `records`, with origins, of all files that share it."""

    columns: list[str]
    records: DataFrame

    def with_cells(self) -> DataFrame:
        """Split each record into raw `cells` and flag whether their count matches the header."""
        cells_df = with_computed_columns(
            self.records, cells=_split_cells(col("record"))
        )
        return cells_df.withColumn("fits_header", size("cells") == len(self.columns))

    def cell(self, name: str) -> Column:
        """Return a column's unquoted text from `with_cells`; empty cells are empty strings."""
        return _unquote(get("cells", self.columns.index(name)))

    def typed(self, schema: str, report_faults: bool = False) -> DataFrame:
        """Parse the columns present in both `schema` and the header, and append `ORIGIN_COLUMN`.

        Empty cells become null. A malformed record fails the read rather than silently shifting
        values. With `report_faults`, the record is kept with nulls for unparseable values, and
        `PARSE_ERROR_COLUMN` holds its raw `line` and its `problem`: `missing_cells`,
        `surplus_cells`, or `unreadable_<column>` for the first column with a type mismatch.
        """
        error_message = format_string(
            f"a record of %s does not have {len(self.columns)} cells: %.200s",
            col(ORIGIN_COLUMN)["uri"],
            "record",
        )

        def parse_field(field: StructField) -> Column:
            text = when(col("fits_header"), null_if_empty(self.cell(field.name)))
            if not report_faults:
                text = text.otherwise(raise_error(error_message))
            if field.dataType == StringType():
                return text.alias(field.name)
            mode = "PERMISSIVE" if report_faults else "FAILFAST"
            options = {
                "timeZone": "UTC",
                "mode": mode,
                "columnNameOfCorruptRecord": "misfit",
            }
            cell_schema = f"value {field.dataType.simpleString()}, misfit STRING"
            parsed = array(from_csv(text, cell_schema, options))
            valid = F.filter(parsed, lambda cell: cell["misfit"].isNull())
            return get(valid, 0)["value"].alias(field.name)

        fields = [
            field for field in StructType.fromDDL(schema) if field.name in self.columns
        ]
        names = [field.name for field in fields]
        cells_df = self.with_cells()
        if not report_faults:
            return cells_df.select(*map(parse_field, fields), ORIGIN_COLUMN)
        parsed_df = cells_df.select(
            *map(parse_field, fields), ORIGIN_COLUMN, "cells", "record"
        )
        validated_df = with_computed_columns(parsed_df, _problem=self._problem(fields))
        parse_error = struct(
            col("_problem").alias("problem"), col("record").alias("line")
        )
        parse_error = when(col("_problem").isNotNull(), parse_error)
        return validated_df.select(
            *names, ORIGIN_COLUMN, parse_error.alias(PARSE_ERROR_COLUMN)
        )

    def _problem(self, fields: Sequence[StructField]) -> Column:
        n_cells = size("cells")
        n_columns = len(self.columns)
        error_code = when(n_cells < n_columns, "missing_cells")
        error_code = error_code.when(n_cells > n_columns, "surplus_cells")
        for name in (field.name for field in fields if field.dataType != StringType()):
            parse_failed = col(name).isNull() & (self.cell(name) != "")
            error_code = error_code.when(parse_failed, f"unreadable_{name}")
        return error_code


def read_layouts(
    spark: SparkSession, paths: Sequence[str], line_sep: str = "\n"
) -> list[Layout]:
    """Read the UTF-8 CSV files under `paths` and return one layout per distinct header.

    Blank lines are skipped. If no header is found, the result is a single empty layout.
    """
    lines = materialize(
        _with_parse_states(read_lines(spark, paths, line_sep)), "csv-lines"
    )
    continuation_splits = _splits_inside_quotes(lines)
    header_lines = lines.filter("split = 0 AND outside.n_begun = 1")
    headers = _assemble_records(
        header_lines, continuation_splits.limit(0), line_sep
    ).select(f"{ORIGIN_COLUMN}.uri", "record")
    column_names = transform(_split_cells(col("record")), _unquote)
    distinct_headers = sorted(
        headers.select("record").distinct().select("record", column_names).collect()
    )
    if line_sep == "\n" and any(
        "\r" in re.sub('"[^"]*"', "", header) for header, _ in distinct_headers
    ):
        return read_layouts(spark, paths, "\r")

    is_data_record = f"{ORIGIN_COLUMN}.split > 0 OR {ORIGIN_COLUMN}.number > 1"
    records = _assemble_records(lines, continuation_splits, line_sep).filter(
        is_data_record
    )
    if len(distinct_headers) < 2:
        return [Layout(distinct_headers[0][1] if distinct_headers else [], records)]

    def filter_by_header(header: str) -> DataFrame:
        files = materialize(
            headers.filter(col("record") == header).select("uri"), "csv-files"
        )
        return records.join(
            files, col(ORIGIN_COLUMN)["uri"] == files["uri"], "left_semi"
        )

    return [
        Layout(columns, filter_by_header(header))
        for header, columns in distinct_headers
    ]


def _with_parse_states(lines: DataFrame) -> DataFrame:
    """Add each line's parse state for both cases: its split starts `outside` or `inside` quotes.

    A parse state holds the number of records started so far in the split, whether the line is a
    complete record, and whether it ends inside quotes.
    """
    scan_udf = arrow_udf(
        _scan_quote_states,
        f"STRUCT<outside: {_PARSE_STATE_TYPE}, inside: {_PARSE_STATE_TYPE}>",
    )
    udf_input = struct(xxhash64("uri", "split"), col("line").cast("binary"))
    numbered_df = lines.withColumn("line_no", monotonically_increasing_id())
    states_df = numbered_df.withColumn(
        "readings", scan_udf.asNondeterministic()(udf_input)
    )
    return states_df.select(*numbered_df.columns, "readings.*")


def _scan_quote_states(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    current_split, running_states = None, []
    for batch in batches:
        split_ids = batch.field(0).to_numpy()
        all_lines = batch.field(1)
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(split_ids)) + 1, len(split_ids)]
        ):
            if split_ids[start] != current_split:
                current_split = split_ids[start]
                running_states = [(0, False), (0, True)]
            lines = all_lines[start:end]
            *transitions, is_blank = (
                pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
                for pattern in (*_ENDS_IN_QUOTES_PATTERNS, "^\r?$")
            )
            parse_states = []
            for i, (n_before, starts_open) in enumerate(running_states):
                is_open = _in_quotes_after_each_line(*transitions, starts_open)
                was_open = np.append(starts_open, is_open[:-1])
                n_started = n_before + np.cumsum(~was_open & ~is_blank)
                running_states[i] = n_started[-1], is_open[-1]
                fields = {
                    "n_begun": n_started,
                    "is_whole": ~was_open & ~is_open,
                    "is_open": is_open,
                }
                parse_states.append(
                    pa.StructArray.from_arrays(list(fields.values()), list(fields))
                )
            yield pa.StructArray.from_arrays(parse_states, ["outside", "inside"])


def _in_quotes_after_each_line(
    from_outside: np.ndarray, from_inside: np.ndarray, initial_state: bool
) -> np.ndarray:
    """Return whether each line ends inside quotes.

    Each line preserves, toggles or resets the quote state, so the result follows from the last
    reset and the parity of the toggles since then.
    """
    toggles = np.cumsum(from_outside & ~from_inside)
    reset_indices = np.where(from_outside == from_inside, np.arange(len(toggles)), -1)
    parity_offsets = np.append(from_outside + toggles, initial_state)[
        np.maximum.accumulate(reset_indices)
    ]
    return (parity_offsets + toggles) % 2 == 1


def _splits_inside_quotes(lines: DataFrame) -> DataFrame:
    """Return the splits that start inside quotes, with the position of the record they continue.

    Applies the same prefix scan as `_in_quotes_after_each_line` to the splits of each file.
    """
    end_states = lines.groupBy("uri", "split").agg(
        max_by(struct("outside", "inside"), "line_no").alias("last")
    )
    from_outside = col("last.outside.is_open")
    from_inside = col("last.inside.is_open")
    file_window = Window.partitionBy("uri").orderBy("split")
    toggles = count_if(from_outside & ~from_inside).over(file_window)
    reset_offset = when(
        from_outside == from_inside, from_outside.cast("int") + col("flips")
    )
    parity_offset = coalesce(
        last(reset_offset, ignorenulls=True).over(file_window), lit(0)
    )
    n_started = expr("if(starts_open, last.inside, last.outside).n_begun")
    last_record_position = when(
        n_started > 0, struct("split", n_started.alias("number"))
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    open_quote_splits = materialize(
        end_states.withColumn("flips", toggles)
        .withColumn("ends_open", (parity_offset + col("flips")) % 2 == 1)
        .withColumn("starts_open", lag("ends_open", default=False).over(file_window))
        .withColumn("continued", F.max(last_record_position).over(preceding_window))
        .withColumn(
            "never_closes", col("ends_open") & lead("split").over(file_window).isNull()
        )
        .filter("starts_open OR never_closes")
        .select("uri", "split", "continued", "never_closes"),
        "csv-splits",
    )
    if unterminated := open_quote_splits.filter("never_closes").first():
        raise CorruptInputError(f"{unterminated['uri']} ends inside a quoted cell")
    return open_quote_splits


def _assemble_records(
    lines: DataFrame, continuation_splits: DataFrame, line_sep: str
) -> DataFrame:
    parse_state = expr("if(continued IS NULL, outside, inside)")
    local_position = struct("split", parse_state["n_begun"].alias("number"))
    position = when(parse_state["n_begun"] > 0, local_position).otherwise(
        col("continued")
    )
    fragments = lines.join(continuation_splits, ["uri", "split"], "left").select(
        origin(position["split"], position["number"]),
        parse_state["is_whole"].alias("is_whole"),
        struct("split", "line_no", "line").alias("piece"),
    )
    multiline_record = array_join(
        sort_array(collect_list("piece"))["line"], line_sep
    ).alias("record")
    records = (
        fragments.filter("is_whole")
        .select(ORIGIN_COLUMN, col("piece.line").alias("record"))
        .filter(~col("record").isin("", "\r"))
        .union(
            fragments.filter("NOT is_whole")
            .groupBy(ORIGIN_COLUMN)
            .agg(multiline_record)
        )
    )
    record = col("record")
    without_trailing_cr = when(record.endswith("\r"), left(record, length(record) - 1))
    return records.withColumn("record", without_trailing_cr.otherwise(record))


def _split_cells(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(_CELL_PATTERN))


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)
