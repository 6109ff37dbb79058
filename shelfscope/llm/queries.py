"""Run each corpus operator with production settings on the full tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, sha2, trim

from shelfscope.llm.corpus import (
    is_held_out,
    read_corpus_table,
    read_documents,
    collapse_whitespace,
)
from shelfscope.llm.exact_dedup import find_exact_duplicates
from shelfscope.llm.hard_negatives import mine_hard_negatives
from shelfscope.llm.language_id import identify_languages, train_language_model
from shelfscope.llm.lm_scoring import score_documents
from shelfscope.llm.mixing import assign_round_robin_weights, plan_mix
from shelfscope.llm.quality import (
    COUNT_COLUMNS,
    apply_quality_rules,
    learn_quality_rules,
)
from shelfscope.llm.sentence_pieces import encode_and_verify, load_piece_model
from shelfscope.llm.simhash import find_near_duplicates
from shelfscope.llm.substring_dedup import remove_repeated_passages
from shelfscope.llm.token_counts import count_tokens, load_tokenizer
from shelfscope.llm.toxicity import score_toxicity, train_toxicity_model
from shelfscope.llm.url_filter import apply_url_rules
from shelfscope.llm.vector_codes import (
    encode_vectors,
    train_codebooks,
    with_label_errors,
)

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
PASSAGE_WORDS = 35
ANCHOR_EVERY = 100


def exact_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with the same text."""
    return find_exact_duplicates(read_documents(spark, input_dir))


def source_mix_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mix 1.5 times the size of the corpus."""
    docs = read_documents(spark, input_dir)
    return plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES
    )


def repeated_passage_removal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the repeated passages removed from each document and a hash of the remaining words."""
    docs = read_documents(spark, input_dir).select("doc_id", "text")
    cleaned = remove_repeated_passages(docs, PASSAGE_WORDS)
    digest = sha2(trim(collapse_whitespace(col("text"))), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest, "removed_spans")


def backoff_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from all other documents."""
    return score_documents(read_documents(spark, input_dir).select("doc_id", "text"))


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_documents(spark, input_dir).withColumn("held_out", is_held_out())
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "lang_spans")


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out documents."""
    docs = read_documents(spark, input_dir).withColumn("held_out", is_held_out())
    labels = read_corpus_table(spark, input_dir, "labels").filter(~is_held_out())
    scored = score_toxicity(docs, train_toxicity_model(docs, labels))
    return scored.select("doc_id", "held_out", "score", "predicted", "toxic_clauses")


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(
        read_documents(spark, input_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def piece_encodings(
    spark: SparkSession, input_dir: str, model: str | None = None
) -> DataFrame:
    """Return each document's token IDs and whether they round-trip to the original text."""
    encoded = encode_and_verify(
        read_documents(spark, input_dir), load_piece_model(model)
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    docs = read_documents(spark, input_dir)
    rules = learn_quality_rules(docs, read_corpus_table(spark, input_dir, "labels"))
    evaluated = apply_quality_rules(docs, rules)
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rejected_by"
    )


def capture_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each row of `captures` against the `url_list` rules in effect at fetch time."""
    captures, url_rules = (
        read_corpus_table(spark, input_dir, t) for t in ("captures", "url_list")
    )
    return apply_url_rules(captures, url_rules)


def token_counts(
    spark: SparkSession,
    input_dir: str,
    tokenizer: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document. With `cache_dir`, only uncached texts are tokenized."""
    docs = read_documents(spark, input_dir).select("doc_id", "text")
    return count_tokens(docs, load_tokenizer(tokenizer), cache_dir)


def hard_negatives(
    spark: SparkSession, input_dir: str, anchor_every: int = ANCHOR_EVERY
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets for IDs divisible by `anchor_every`."""
    vectors = read_corpus_table(spark, input_dir, "embeddings")
    return mine_hard_negatives(vectors, col("vec_id") % anchor_every == 0)


def vector_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quantize each embedding to a four-byte code and report the error per vector and per label."""
    vectors = read_corpus_table(spark, input_dir, "embeddings")
    codebooks = train_codebooks(vectors)
    encoded = encode_vectors(vectors, codebooks).select(
        "vec_id", "label", "code", "error"
    )
    code = lower(F.hex("code"))
    digest = lit(codebooks.digest)
    return with_label_errors(encoded).select(
        "vec_id",
        code.alias("code"),
        "error",
        "label_error",
        digest.alias("codebooks_sha256"),
    )
