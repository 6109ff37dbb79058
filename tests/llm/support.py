"""Test data builders and assertions for the corpus tests. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from math import floor, inf, isfinite, nan
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.compare import assert_same_rows, rows

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EMBEDDINGS = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ("ka", "ki", "to", "na", "mu", "shi", "ro"),
    "vö": ("sch", "ung", "vö", "ber", "eit", "lich", "zu"),
    "жи": ("жи", "ло", "ва", "ни", "ст", "ое", "ра"),
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  Two\twords\n",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00nul",
    "ÄÖÜ İ ß 😀 𝐀𝐁 漢字。かな",
    "12 345 ... #$%",
    "x" * 5000,
    "again " * 120,
)
EDGE_CASE_VECTORS = (
    None,
    [],
    [0.25],
    [0.0, -0.0, 0.0, 0.0],
    [-1e-9, 1e-9, -1e-9, 1e-9],
    [40.0, -40.0, 40.0, 40.0],
    [0.5, None, 0.5, 0.5],
    [0.5, nan, 0.5, 0.5],
    [inf, 0.5, 0.5, 0.5],
    [0.5, 0.5, 0.5, -inf],
)
# Output and intermediate column names used by the operators, plus names that need quoting.
CLASHING_NAMES = """
    key kept score size count copies chance target weight origin fingerprint recipe n_words counts
    matches record language label word bundle carried counted salt hashed slices lot match capture
    verdict rule token_ids Predicted a.b""".split()


def generate_text(seed: int, n_words: int, language: str = "ka") -> str:
    """Generate reproducible sentences of random words in a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_documents_table(documents: Iterable[Sequence | str | None]) -> pa.Table:
    """Build an Arrow table from tuples of leading columns, or from texts given IDs from 0."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(documents)
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in records], DOCUMENTS
    )


def make_corpus_df(
    spark: SparkSession, documents: Iterable[Sequence | str | None]
) -> DataFrame:
    """Build a multi-partition DataFrame from the output of `make_documents_table`."""
    return spark.createDataFrame(make_documents_table(documents)).repartition(3)


def make_embeddings_df(
    spark: SparkSession, embeddings: Iterable[Sequence]
) -> DataFrame:
    """Build a multi-partition DataFrame from (vec_id, embedding, label) rows."""
    records = [dict(zip(EMBEDDINGS.names, row)) for row in embeddings]
    return spark.createDataFrame(pa.Table.from_pylist(records, EMBEDDINGS)).repartition(
        3
    )


def quantize_valid_rows(
    embeddings: Iterable[Sequence], scale: int, n_dims: int
) -> list[tuple]:
    """Keep rows with a finite vector, then scale, floor and zero-pad each vector to `n_dims`."""
    return [
        (
            vec_id,
            [floor(scale * x) for x in vector] + [0] * (n_dims - len(vector)),
            label,
        )
        for vec_id, vector, label in embeddings
        if vector is not None and all(x is not None and isfinite(x) for x in vector)
    ]


def write_corpus(directory: Path, documents: Iterable[Sequence | str | None]) -> str:
    """Write the documents and an empty labels table as Parquet and return the directory path."""
    labels_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(make_documents_table(documents), directory / "documents.parquet")
    pq.write_table(labels_schema.empty_table(), directory / "labels.parquet")
    return str(directory)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal string column for each name in `CLASHING_NAMES`."""
    return df.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def assert_input_columns_preserved(result_df: DataFrame, *overwritten: str) -> None:
    """Assert that each clashing column appears once and is unchanged unless in `overwritten`."""
    names = [name.lower() for name in result_df.columns]
    assert len(names) == len(set(names))
    first_row = result_df.first()
    assert {
        first_row[name] for name in CLASHING_NAMES if name.lower() not in overwritten
    } == {"mine"}


def assert_matches_sql(
    df: DataFrame, sql: str, input_dir: str, table: str = "documents"
) -> None:
    """Assert that `df` matches the result of running `sql` in DuckDB on a table in `input_dir`."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql)
        assert_same_rows(rows(df, *expected.columns), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
