"""Pipeline that turns raw documents into a tokenised training mix.

Each stage consumes the output of the previous one. Stage outputs are materialized to shared storage
and read back, so losing an executor only requires recomputing the current stage.

Every stage reads texts without truncation, accepts empty input and passes extra columns through,
except that the last stage overwrites any that share a name with its output columns. Ids may be null
and sort last when breaking ties. Both deduplication stages collapse duplicate rows; the other
stages treat them as separate documents.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from shelfscope.cli import main
from shelfscope.llm.corpus import read_documents
from shelfscope.llm.exact_dedup import drop_exact_duplicates
from shelfscope.llm.language_id import filter_by_language, train_language_model
from shelfscope.llm.mixing import assign_round_robin_weights, mix_sources
from shelfscope.llm.queries import (
    MAX_BIT_DISTANCE,
    MAX_COPIES,
    MIX_BUDGET,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
)
from shelfscope.llm.sentence_pieces import encode_and_verify, load_piece_model
from shelfscope.llm.simhash import drop_near_duplicates
from shelfscope.storage.scratch import materialize, store


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages.

    Drops other languages, junk, null texts and texts without letters. If no document has a label,
    all documents are dropped.
    """
    return filter_by_language(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id; null texts count as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster; null and empty texts share a cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the words."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES
    )


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and verify the round trip; null yields no tokens."""
    return encode_and_verify(docs, load_piece_model()).drop("text")


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in an input directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}, write=store))
