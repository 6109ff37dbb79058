"""Extraction and significance testing of phrases associated with negative reviews.

A complaint phrase is a bigram that recurs in negative reviews and is much rarer in other reviews,
which excludes filler words without a stop word list. With many bigrams tested, some qualify by
chance. Each phrase is annotated with a false discovery rate rather than filtered by significance.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    try_divide,
)

from shelfscope.functions.distributions import log_likelihood_ratio
from shelfscope.operators.core.skew import salted_join
from shelfscope.storage.scratch import materialize

MIN_REVIEWS_PER_PHRASE = 3
# Minimum ratio of a phrase's rate in negative reviews to its rate in other reviews.
MIN_LIFT = 2

_IN_WORD = r"\p{L}\p{Nd}"
_SENTENCE_ENDS = r".!?…\n"
_FILLER_ASSOCIATION_THRESHOLD = 0.05
# Evidence, -ln(p), is rounded down to two decimals and capped to keep its cardinality low.
_EVIDENCE_STEPS, _MAX_EVIDENCE = 100, 100


def normalize_clauses(text: Column | str) -> Column:
    """Lowercase the text and separate the words of each sentence with single spaces.

    Standalone numbers are removed, so `late by 3 days` matches `late by 11 days`. Model names like
    `x200` are preserved.
    """
    number_pattern = rf"(?<![{_IN_WORD}])\p{{Nd}}++(?!\p{{L}})"
    return regexp_replace(
        lower(text), rf"(?:[^{_IN_WORD}{_SENTENCE_ENDS}]|{number_pattern})++", " "
    )


def split_sentences() -> Column:
    """Split the `clauses` column into sentences."""
    return regexp_extract_all("clauses", lit(f"[{_IN_WORD}][^{_SENTENCE_ENDS}]*"), 0)


def word_runs(length: int) -> Column:
    """Extract the distinct n-grams of `length` words from the `clauses` column."""
    ngram_pattern = " ".join([f"[{_IN_WORD}]++"] * length)
    return array_distinct(
        regexp_extract_all("clauses", lit(f"(?<![{_IN_WORD}])(?=({ngram_pattern}))"))
    )


def extract_complaint_phrases(reviews: DataFrame) -> DataFrame:
    """Extract complaint phrases from reviews with `clauses` and `is_negative` columns.

    Each phrase has a negative review count (`n_negative`), a `false_discovery_rate`, and:

    - `coherence`: the normalized pointwise mutual information of its words, which is 1 if they occur
      only in this phrase and about 0 or less if they co-occur by chance;
    - `distinction`: a score favoring frequent, long phrases whose words rarely occur elsewhere;
    - `words`: each word and its association with negative reviews (`leaning`), which is 1 if it
      occurs only in negative reviews and near 0 if it is equally common in other reviews.
    """
    count_exprs = [
        expr("count_if(is_negative) n_negative"),
        expr("count_if(!is_negative) n_other"),
    ]
    ((total_negative, total_other),) = reviews.agg(*count_exprs).collect()
    n_negative = col("n_negative")
    n_other = col("n_other")

    def count_frequent_ngrams(length: int, name: str) -> DataFrame:
        ngrams = (
            reviews.withColumn(name, explode(word_runs(length)))
            .groupBy(name)
            .agg(*count_exprs)
        )
        return ngrams.filter(n_negative + n_other >= MIN_REVIEWS_PER_PHRASE)

    candidates = materialize(count_frequent_ngrams(2, "phrase"), "phrases")
    min_ratio = MIN_LIFT * total_negative / max(total_other, 1)
    phrases = candidates.filter(n_negative >= MIN_REVIEWS_PER_PHRASE).filter(
        n_negative >= min_ratio * n_other
    )
    evidence = lit(0.0)
    if total_negative and total_other:
        base_rate = total_negative / (total_negative + total_other)
        evidence = log_likelihood_ratio(n_negative, n_other, base_rate)
    phrases = with_false_discovery_rate(phrases, evidence, candidates.count())

    negative_rate = n_negative / max(total_negative, 1)
    other_rate = n_other / max(total_other, 1)
    association = (negative_rate - other_rate) / (negative_rate + other_rate)
    word_stats = count_frequent_ngrams(1, "word").select(
        "word",
        (n_negative + n_other).alias("n_uses"),
        greatest(association, lit(_FILLER_ASSOCIATION_THRESHOLD)).alias("leaning"),
    )
    phrase_words = phrases.withColumn("word", explode(split("phrase", " ")))
    n_reviews = max(total_negative + total_other, 1)
    log_joint_prob = log((n_negative + n_other) / n_reviews)
    npmi = try_divide(F.sum(log(col("n_uses") / n_reviews)), log_joint_prob) - 1
    return (
        salted_join(phrase_words, word_stats, "word", ["phrase"])
        .groupBy(*phrases.columns)
        .agg(
            coalesce(npmi, lit(1.0)).alias("coherence"),
            (F.length("phrase") * n_negative**2 / F.max("n_uses")).alias("distinction"),
            collect_list(struct("word", "leaning")).alias("words"),
        )
    )


def with_false_discovery_rate(
    results: DataFrame, evidence: Column, n_tests: int
) -> DataFrame:
    """Add `false_discovery_rate`, the adjusted p-value, to the top results of `n_tests` tests.

    Uses the Benjamini-Hochberg (1995) procedure. `evidence` is a log-likelihood ratio, so
    exp(-evidence) bounds the p-value. Only its buckets (at most 10,001) are sorted and broadcast.
    """
    bucket = floor(
        greatest(least(evidence, lit(_MAX_EVIDENCE)), lit(0)) * _EVIDENCE_STEPS
    )
    bucketed = results.withColumn("step", bucket)
    rank = F.sum("count").over(Window.orderBy(desc("step")))
    fdr = least(exp(-col("step") / _EVIDENCE_STEPS) * n_tests / rank, lit(1.0))
    fdr_by_bucket = (
        bucketed.groupBy("step")
        .count()
        .withColumn("rate", fdr)
        .select(
            "step",
            F.min("rate").over(Window.orderBy("step")).alias("false_discovery_rate"),
        )
    )
    return bucketed.join(broadcast(fdr_by_bucket), "step").drop("step")
