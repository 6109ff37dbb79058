"""Corpus table readers, column expressions and DataFrame helpers shared by the operators."""

import os
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    make_valid_utf8,
    regexp_replace,
    xxhash64,
)

from shelfscope.errors import MissingInputError
from shelfscope.operators.core.frames import unique_column_name
from shelfscope.sources.tables import table_path
from shelfscope.storage.files import require_path, total_size
from shelfscope.storage.scratch import materialize

DEFAULT_TOKENIZER = "piece_bpe_32k.model"
# In the JVM, \s matches exactly the ASCII whitespace characters.
WORD_PATTERN = r"\S+"
_IRREGULAR_WHITESPACE_PATTERN = r"\s{2,}|[\x09-\x0D]"
# Spark reads a file smaller than this in a single task.
_SMALL_FILE_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the input directory."""
    path = table_path(input_dir, name)
    require_path(spark, path, f"input table {name}")
    return spark.read.parquet(path)


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read `documents`, repartitioning across all cores if it is only a few small files."""
    docs = read_corpus_table(spark, input_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    files = docs.inputFiles()
    if len(files) < cores and total_size(spark, files) < cores * _SMALL_FILE_BYTES:
        return docs.repartition(cores, "doc_id")
    return docs


def tokenizer_path(path: str | os.PathLike | None) -> Path:
    """Resolve the tokenizer path, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.

    Only the submitting machine needs the file.
    """
    path = Path(path or Path(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_TOKENIZER))
    if not path.is_file():
        raise MissingInputError(f"tokenizer not found at {path}")
    return path


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes converted to the replacement character."""
    return make_valid_utf8(text_or_empty())


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def document_key(*extra_columns: str) -> Column:
    """Build a key from the id and a text hash, distinguishing documents with null or duplicate ids.

    Keys are never null and sort by id, nulls last. Any `extra_columns` are included in the hash.
    """
    return F.struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id"),
        xxhash64("text", *extra_columns).alias("content"),
    )


def deduplicate_by_key(
    docs: DataFrame, name: str, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Add `key` as the column `name` and deduplicate on it, ready for a join with `keys_df`.

    The key is cast to the exact key type of `keys_df`. Otherwise the join would add an implicit
    cast and shuffle the texts again.
    """
    return docs.withColumn(
        name, key.cast(keys_df.schema["key"].dataType)
    ).dropDuplicates([name])


def is_held_out() -> Column:
    """Return whether the id is in the fixed 25% holdout set, used only for model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def hash_to_fraction(hash_value: Column) -> Column:
    """Scale a 64-bit hash to the range [0, 1]."""
    return hash_value / 2.0**64 + 0.5


def with_computed_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like `withColumn`, but evaluate the value once per row regardless of downstream use.

    Catalyst inlines an expression into the filters and lambdas that reference it, but never
    across a generator.
    """
    return df.withColumn(name, explode(array(value)))


def with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Compute a struct once per row and add the fields listed in `names` as columns."""
    temp_column = unique_column_name("record", df)
    fields = {name: col(temp_column)[name] for name in names}
    return (
        with_computed_column(df, temp_column, struct)
        .withColumns(fields)
        .drop(temp_column)
    )


def pack_passthrough_columns() -> Column:
    """Pack all columns except the text into a `carried` struct to avoid name collisions."""
    # Blank the text rather than drop it: a struct needs a field, and `text` may be the only one.
    return F.struct("*").withField("text", lit("")).alias("carried")


def unpack_passthrough_columns(
    df: DataFrame, result_columns: Sequence[str]
) -> DataFrame:
    """Select the `carried` fields, excluding `text` and name collisions, then `result_columns`."""
    excluded = {"text", *result_columns}
    names = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in excluded
    ]
    return df.select(
        *(col("carried")[name].alias(name) for name in names), *result_columns
    )


def filter_documents_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose `document_key` is in `keys_df.key`."""
    key = unique_column_name("key", docs)
    deduplicated = deduplicate_by_key(docs, key, document_key(), keys_df)
    return deduplicated.join(
        keys_df.select(col("key").alias(key)), key, "left_semi"
    ).drop(key)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by hash, returning `doc_id`, `text` and a boolean `label`.

    Null ids and null labels are ignored. An id with several labels is true if any of them is true.
    """
    valid_labels = (
        labels.select("doc_id", col(label_column).cast("boolean").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    valid_labels = materialize(valid_labels, "labels")
    # Filter before the limit, otherwise every task would send `max_rows` rows to the final task.
    approx_rank = hash_to_fraction(xxhash64("doc_id")) * valid_labels.count()
    sample = (
        valid_labels.filter(approx_rank < 2 * max_rows)
        .orderBy(approx_rank, "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
