"""Language-independent discovery of complaint themes in reviews, without a keyword list.

A theme is a community of complaint phrases; see `phrases` and `phrase_graph`. Review sentences are
too short for topic models such as LDA, which merge unrelated complaints into one topic. Community
detection also needs no preset topic count and is deterministic here.

A theme that nearly always ends a review after another theme, like "never again", is likely an
overall verdict on the preceding complaints. It is flagged, but counted like any other theme.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    length,
    lit,
    min_by,
    row_number,
    size,
    struct,
    trim,
)

from shelfscope.operators.core.lookup import Lookup
from shelfscope.operators.core.skew import salted_join
from shelfscope.operators.reviews.phrase_graph import with_communities
from shelfscope.operators.reviews.phrases import (
    normalize_clauses,
    extract_complaint_phrases,
    split_sentences,
    word_runs,
)
from shelfscope.storage.scratch import materialize

UNASSIGNED = "(unassigned)"
# A theme is a verdict if it ends at least this share of its reviews, following another theme.
VERDICT_SHARE = 0.8
# A theme is flagged `is_chance` unless one of its phrases is significant at this false discovery rate.
MAX_FALSE_DISCOVERY_RATE = 0.05


def compute_theme_mix(scored: DataFrame) -> DataFrame:
    """Count each competitor's negative reviews by theme; unmatched reviews are `(unassigned)`.

    A theme is named after its most distinctive phrase, `example` is its most frequent sentence, and
    `n_wordings` counts its distinct wordings. `coherence` is a weighted mean over its phrases that
    downweights rare phrases and those with a filler word. `false_discovery_rate` is the minimum over
    its phrases; `is_chance` flags themes where it exceeds the threshold, and `is_verdict` flags
    closing verdicts.

    `share` is the row's fraction of the competitor's summed `n_reviews`. `place` ranks rows by review
    count, with `is_chance` themes after the others and unassigned reviews last. No theme is dropped.
    """
    is_negative = (col("sentiment") == "negative").alias("is_negative")
    reviews = scored.select(
        "competitor", is_negative, normalize_clauses("text").alias("clauses")
    )
    reviews = materialize(reviews, "clauses")
    negative_reviews = reviews.filter("is_negative")
    phrases = materialize(extract_complaint_phrases(reviews), "complaint-phrases")
    clustered_phrases = materialize(
        with_communities(phrases, negative_reviews), "theme-phrases"
    )
    themes = materialize(_summarize_themes(clustered_phrases), "themes")
    phrase_themes = salted_join(
        clustered_phrases, themes, "community", ["phrase"], key_count="n_phrases"
    )
    theme_lookup = Lookup(
        materialize(phrase_themes.select("phrase", "theme"), "themes"), "phrase"
    )

    mentions = (
        _with_themes(negative_reviews.dropna(subset="competitor"), theme_lookup)
        .groupBy("competitor", "theme")
        .agg(count("*").alias("n_reviews"))
        .join(themes, "theme", "left")
        .join(_select_theme_examples(negative_reviews, theme_lookup), "theme", "left")
        .join(_flag_verdict_themes(negative_reviews, theme_lookup), "theme", "left")
        .withColumn("is_chance", col("false_discovery_rate") > MAX_FALSE_DISCOVERY_RATE)
        .fillna(False, ["is_verdict", "is_chance"])
    )
    competitor_window = Window.partitionBy("competitor")
    sort_keys = col("theme").isNull(), "is_chance", desc("n_reviews"), "theme"
    return mentions.withColumn(
        "place", row_number().over(competitor_window.orderBy(*sort_keys))
    ).select(
        "competitor",
        "place",
        coalesce("theme", lit(UNASSIGNED)).alias("theme"),
        "example",
        "n_reviews",
        (col("n_reviews") / F.sum("n_reviews").over(competitor_window)).alias("share"),
        "is_verdict",
        "n_wordings",
        "coherence",
        "false_discovery_rate",
        "is_chance",
    )


def _summarize_themes(clustered_phrases: DataFrame) -> DataFrame:
    weight = col("n_negative") * array_min("words.leaning")
    coherence = F.sum(col("coherence") * weight) / F.sum(weight)
    return clustered_phrases.groupBy("community").agg(
        min_by("phrase", struct(-col("distinction"), "phrase")).alias("theme"),
        count("*").alias("n_phrases"),
        count_if(col("phrase") == col("wording")).alias("n_wordings"),
        F.round(coherence, 6).alias("coherence"),
        F.min("false_discovery_rate").alias("false_discovery_rate"),
    )


def _with_themes(texts: DataFrame, theme_lookup: Lookup) -> DataFrame:
    """Explode each text into one row per matched `theme`, or one null-theme row if none match."""
    matches = theme_lookup.attach(texts, word_runs(2), "found")
    return matches.withColumn("theme", explode_outer(array_distinct("found.theme")))


def _flag_verdict_themes(
    negative_reviews: DataFrame, theme_lookup: Lookup
) -> DataFrame:
    """Flag themes that mostly appear only in a review's last sentence, after another theme."""
    leading_sentences = F.slice(
        split_sentences(), 1, greatest(size(split_sentences()) - 1, lit(0))
    )
    leading_texts = theme_lookup.attach(
        negative_reviews.select("clauses"), word_runs(2), "found"
    ).select(
        array_distinct("found.theme").alias("themes"),
        array_join(leading_sentences, ".").alias("clauses"),
    )
    is_closing_theme = (size("earlier") > 0) & ~array_contains(
        "earlier.theme", col("theme")
    )
    return (
        theme_lookup.attach(leading_texts, word_runs(2), "earlier")
        .withColumn("theme", explode("themes"))
        .groupBy("theme")
        .agg(
            (count_if(is_closing_theme) / count("*") >= VERDICT_SHARE).alias(
                "is_verdict"
            )
        )
    )


def _select_theme_examples(
    negative_reviews: DataFrame, theme_lookup: Lookup
) -> DataFrame:
    sentence_counts = (
        negative_reviews.select(explode(split_sentences()).alias("sentence"))
        .groupBy(trim("sentence").alias("clauses"))
        .count()
    )
    sort_key = struct(-col("count"), length("clauses"), "clauses")
    return (
        _with_themes(sentence_counts, theme_lookup)
        .groupBy("theme")
        .agg(min_by("clauses", sort_key).alias("example"))
    )
