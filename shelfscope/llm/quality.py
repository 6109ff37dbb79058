"""Quality filtering by fixed base rules and a learned decision list, in built-in functions only.

Every statistic is computed within its row, so judging a corpus takes one scan and no shuffle.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from shelfscope.llm.corpus import (
    WORD_PATTERN,
    sample_labelled_documents,
    text_or_empty,
    with_computed_column,
)
from shelfscope.llm.decision_list import DecisionList, learn_decision_list
from shelfscope.operators.core.frames import unique_column_name

MAX_TRAINING_ROWS = 20_000
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WIDTH = 3


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DecisionList:
    """Learn rules for the documents that pass the base rules although `labels` has `quality` 0.

    The statistics of at most `max_rows` labelled documents are collected for the fit. Null ids and
    labels are ignored. Without labels of both kinds the list is empty and rejects nothing.
    """
    sample = _with_counts(
        sample_labelled_documents(docs, labels, "quality", max_rows), "counts"
    )
    counts = col("counts")
    passing = sample.filter(~_fails_base_rules(counts))
    table = passing.select(
        F.hash("doc_id"), "label", _rule_features(counts).alias("statistics")
    )
    rows = sorted(table.collect())
    layout = [(name, float) for name in table.schema["statistics"].dataType.names]
    statistics = np.array([tuple(row["statistics"]) for row in rows], layout)
    return learn_decision_list(
        statistics, np.array([not row["label"] for row in rows], bool)
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the `COUNTS`, `base_failed`, `kept`, and as `rejected_by` the first rule that matches.

    `word_chars` counts code points in words, `n_symbols` the characters #*$%&|<>, `n_dup_lines` the
    lines with a word that equal an earlier line, and `n_repeat_words` the words in three-word
    windows that the text has twice or more. The base rules fail a text of under `MIN_WORDS` words,
    or with over `MAX_REPEAT_PERCENT` percent of them in such windows.

    A null or empty text counts 0 of everything and fails. Rows are judged one by one on their text
    alone, so other nulls, repeated rows and empty tables need no care. Result columns replace input
    columns of the same name.
    """
    name = unique_column_name("counts", docs)
    counts = col(name)
    failed = _fails_base_rules(counts)
    reason = when(failed, "base rules").otherwise(
        rules.first_match(_rule_features(counts))
    )
    verdict = {"base_failed": failed, "kept": reason.isNull(), "rejected_by": reason}
    results = {count: counts[count] for count in COUNT_COLUMNS} | verdict
    return _with_counts(docs, name).withColumns(results).drop(name)


def _with_counts(docs: DataFrame, name: str) -> DataFrame:
    text = text_or_empty()
    words = col(name)["words"]
    lines = col(name)["lines"]
    parts = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_digits": regexp_count(text, lit("[0-9]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    record = struct(*(count.cast("long").alias(key) for key, count in counts.items()))
    return with_computed_column(with_computed_column(docs, name, parts), name, record)


def _count_repeated_words(words: Column) -> Column:
    """Sorting puts equal windows side by side, which keeps very long texts affordable."""
    n_windows = size(words) - _REPEAT_WIDTH + 1

    def window(start: Column) -> Column:
        members = (get(words, start + offset) for offset in range(_REPEAT_WIDTH))
        return struct(concat_ws(" ", *members).alias("words"), start.alias("start"))

    def n_covered(windows: Column) -> Column:
        def is_repeated(this: Column, place: Column) -> Column:
            neighbours = (get(windows, place + step)["words"] for step in (-1, 1))
            return this["words"].isin(*neighbours)

        starts = F.filter(windows, is_repeated)["start"]
        spans = transform(
            starts, lambda start: sequence(start, start + _REPEAT_WIDTH - 1)
        )
        return size(array_distinct(flatten(spans)))

    in_order = sort_array(transform(sequence(lit(0), n_windows - 1), window))
    # As the argument of a lambda, the sorted array is computed once and not once per mention.
    return when(n_windows > 0, transform(array(in_order), n_covered)[0]).otherwise(0)


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _rule_features(counts: Column) -> Column:
    """What learned rules may test."""
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
        "digit_share": ("n_digits", "word_chars"),
        "capital_share": ("n_capitals", "word_chars"),
    }
    shares = (
        try_divide(counts[a], counts[b]).alias(key) for key, (a, b) in ratios.items()
    )
    return struct(counts["n_words"].alias("n_words"), *shares)
