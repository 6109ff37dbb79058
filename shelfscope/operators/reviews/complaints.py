"""Keyword-based topic counts and distinctive terms for negative reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    length,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    row_number,
    struct,
    substring,
    when,
)

from shelfscope.functions.text import words
from shelfscope.operators.core.lookup import MAX_INLINE_ROWS, Lookup
from shelfscope.operators.core.ranking import top_n_per_group

N_DISTINCTIVE_TERMS = 10
_PREFIX_LENGTH = 3


def count_topic_mentions(
    scored: DataFrame, keywords: DataFrame, max_inline_rows: int = MAX_INLINE_ROWS
) -> DataFrame:
    """Count the negative reviews containing any of a topic's keywords, per competitor and topic.

    Keywords are word stems, matched as case-insensitive substrings. Topics that a competitor's
    reviews never mention get a count of 0, and `place` ranks each competitor's topics.
    """
    negative_reviews = scored.filter(
        (col("sentiment") == "negative") & col("competitor").isNotNull()
    )
    tagged_reviews = _with_topics(negative_reviews, keywords, max_inline_rows)
    # Append a null topic to every review so that the same pass also computes the totals.
    topic_or_total = explode(array_append("topics", lit(None).cast("string")))
    topic, n_reviews = col("topic"), col("count")
    competitor_counts = (
        tagged_reviews.select("competitor", topic_or_total.alias("topic"))
        .groupBy("competitor", "topic")
        .count()
        .groupBy("competitor")
        .agg(
            F.max(n_reviews).alias("n_negative"),
            collect_list(when(topic.isNotNull(), struct(topic, n_reviews))).alias(
                "mentions"
            ),
        )
    )
    all_topics = keywords.agg(collect_set("topic")).scalar()
    n_mentions = coalesce(map_from_entries("mentions")[topic], lit(0))
    rank_window = Window.partitionBy("competitor").orderBy(desc("n_mentions"), "topic")
    return (
        competitor_counts.withColumn("all_topics", all_topics)
        .withColumn("topic", explode("all_topics"))
        .withColumn("n_mentions", n_mentions)
        .select(
            "competitor",
            "topic",
            row_number().over(rank_window).alias("place"),
            "n_mentions",
            "n_negative",
            (col("n_mentions") / col("n_negative")).alias("share"),
        )
    )


def count_terms(scored: DataFrame, *keys: str) -> DataFrame:
    """Count negative (`n_negative`) and other (`n_other`) reviews containing each term, per key."""
    is_negative = col("sentiment") == "negative"
    return (
        scored.select(
            *keys, "sentiment", explode(array_distinct(words("text"))).alias("term")
        )
        .groupBy(*keys, "term")
        .agg(
            count_if(is_negative).alias("n_negative"),
            count_if(~is_negative).alias("n_other"),
        )
    )


def find_distinctive_terms(
    scored: DataFrame, limit: int = N_DISTINCTIVE_TERMS
) -> DataFrame:
    """Return each competitor's top `limit` terms by `n_negative - n_other`, where it is positive."""
    counts = count_terms(scored.filter(col("competitor").isNotNull()), "competitor")
    count_diff = col("n_negative") - col("n_other")
    top_terms = top_n_per_group(
        counts.filter(count_diff > 0), ["competitor"], [-count_diff, "term"], limit
    )
    return top_terms.select("competitor", "place", "term", "n_negative", "n_other")


def _with_topics(
    reviews: DataFrame, keywords: DataFrame, max_inline_rows: int
) -> DataFrame:
    """Add `topics`, checking each text only against keywords whose prefix occurs in it."""
    stem = lower("keyword")
    prefix = when(length(stem) >= _PREFIX_LENGTH, substring(stem, 1, _PREFIX_LENGTH))
    prefix_index = keywords.select(
        "topic", stem.alias("stem"), prefix.otherwise("").alias("opening")
    )

    ngram_pattern = lit(f"(?s)(?=(.{{{_PREFIX_LENGTH}}})).")
    lookup_keys = array_union(
        regexp_extract_all("lowered", ngram_pattern), array(lit(""))
    )
    candidates = Lookup(prefix_index, "opening", max_inline_rows).attach(
        reviews.withColumn("lowered", lower("text")), lookup_keys, "candidates"
    )
    matches = F.filter(
        "candidates", lambda keyword: col("lowered").contains(keyword.stem)
    )
    return candidates.withColumn("topics", array_distinct(matches["topic"]))
