"""Clustering of complaint phrases into themes by community detection on a weighted graph.

Phrases that almost always co-occur, such as parts of a boilerplate sentence, are merged into one
node, called a `wording`. Directed edges from source to target are weighted by affinity, based on:

- shared stems: the target has most of the source's informative stems, as in a paraphrase or typo;
- co-occurrence: the source mostly appears next to the target and has a lower total stem weight, as
  with alternative endings of a sentence.

Short words and filler words have near-zero weight, so a phrase like "and not" does not link the
complaints that contain it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    max_by,
    sort_array,
    struct,
    substring_index,
    when,
)

from shelfscope.operators.core.communities import detect_weighted_communities
from shelfscope.operators.core.components import connected_components
from shelfscope.operators.core.frames import explode_records
from shelfscope.operators.core.skew import salted_join
from shelfscope.operators.reviews.phrases import MIN_REVIEWS_PER_PHRASE, word_runs
from shelfscope.storage.scratch import materialize

# Words are stemmed by truncating them to this many characters.
STEM_LENGTH = 5
# Two phrases merge into one wording if they co-occur in more than this share of each one's reviews.
WORDING_SHARE = 0.75
# An edge is kept only if its affinity exceeds this threshold.
MIN_AFFINITY = 0.5

# Two phrases co-occur if they appear within an n-gram of one of these sizes.
_PROXIMITY_NGRAM_SIZES = (3, 4, 5)


def with_communities(phrases: DataFrame, negative_reviews: DataFrame) -> DataFrame:
    """Add `wording` and `community` labels, each of which is a representative phrase.

    `phrases` should be the materialized output of `extract_complaint_phrases`.
    """
    pairs = materialize(
        _find_cooccurring_pairs(negative_reviews, phrases), "phrase-pairs"
    )
    pairs_to_merge = pairs.filter(
        col("n_together") > WORDING_SHARE * greatest("n_a", "n_b")
    )
    components = connected_components(pairs_to_merge).toDF("phrase", "wording")
    labeled_phrases = phrases.join(components, "phrase", "left")
    labeled_phrases = materialize(
        labeled_phrases.withColumn("wording", coalesce("wording", "phrase")), "phrases"
    )

    wordings = materialize(_aggregate_wordings(labeled_phrases), "wordings")
    edges = _build_shared_stem_edges(wordings).union(
        _build_cooccurrence_edges(pairs, labeled_phrases, wordings)
    )
    communities = detect_weighted_communities(edges).toDF("wording", "community")
    clustered_phrases = labeled_phrases.join(communities, "wording", "left")
    return clustered_phrases.withColumn("community", coalesce("community", "wording"))


def _find_cooccurring_pairs(
    negative_reviews: DataFrame, phrases: DataFrame
) -> DataFrame:
    """Find phrase pairs (`a`, `b`) that co-occur in over half of the rarer phrase's reviews."""
    ngrams = negative_reviews.select(
        explode(concat(*map(word_runs, _PROXIMITY_NGRAM_SIZES))).alias("run")
    )
    a = substring_index("run", " ", 2).alias("a")
    b = substring_index("run", " ", -2).alias("b")
    pairs = ngrams.groupBy(a, b).agg(count("*").alias("n_together"))
    pairs = materialize(
        pairs.filter(2 * col("n_together") > MIN_REVIEWS_PER_PHRASE), "runs"
    )
    for join_key, salt_key in ("ab", "ba"):
        phrase_counts = phrases.selectExpr(
            f"phrase AS {join_key}", f"n_negative AS n_{join_key}"
        )
        pairs = salted_join(
            pairs, phrase_counts, join_key, [salt_key], key_count=f"n_{join_key}"
        )
    return pairs.filter("2 * n_together > least(n_a, n_b)")


def _aggregate_wordings(labeled_phrases: DataFrame) -> DataFrame:
    """Compute each wording's review count, weighted `stems` and total stem weight (`substance`)."""
    stem = F.left("word", lit(STEM_LENGTH))
    weight = col("leaning") * (length(stem) / STEM_LENGTH) ** 2
    return (
        labeled_phrases.select("wording", "n_negative", inline("words"))
        .groupBy("wording", stem.alias("stem"))
        .agg(F.max("n_negative").alias("n_reviews"), F.max(weight).alias("weight"))
        .groupBy("wording")
        .agg(
            F.max("n_reviews").alias("n_reviews"),
            sort_array(collect_list(struct("stem", "weight"))).alias("stems"),
        )
        .withColumn("substance", _sum_stem_weights(col("stems")))
    )


def _build_shared_stem_edges(wordings: DataFrame) -> DataFrame:
    """Link wordings that share a stem only to the most frequent one, keeping the graph sparse."""
    wording_stems = wordings.select(
        explode("stems.stem").alias("stem"), "wording", struct("*").alias("one")
    )
    most_frequent = max_by("one", struct("one.n_reviews", "one.substance", "wording"))
    hubs = wording_stems.groupBy("stem").agg(
        most_frequent.alias("other"), count("*").alias("n_uses")
    )
    pairs = salted_join(wording_stems, hubs, "stem", ["wording"], key_count="n_uses")

    def compute_affinity(source: Column, target: Column) -> Column:
        shared_stems = F.filter(
            source["stems"],
            lambda stem: array_contains(target["stems"]["stem"], stem["stem"]),
        )
        return _weight_share(source, _sum_stem_weights(shared_stems))

    return _build_affinity_edges(pairs, compute_affinity)


def _build_cooccurrence_edges(
    pairs: DataFrame, labeled_phrases: DataFrame, wordings: DataFrame
) -> DataFrame:
    nodes = labeled_phrases.select("phrase", "wording").join(
        wordings.drop("stems"), "wording"
    )
    node = struct("wording", "n_reviews", "substance")
    for join_key, salt_key, node_alias in (("a", "b", "one"), ("b", "a", "other")):
        endpoints = nodes.select(col("phrase").alias(join_key), node.alias(node_alias))
        count_column = f"{node_alias}.n_reviews"
        pairs = salted_join(
            pairs, endpoints, join_key, [salt_key], key_count=count_column
        )

    def compute_affinity(source: Column, target: Column) -> Column:
        share = least(col("n_together") / source["n_reviews"], lit(1.0))
        target_has_more_weight = target["substance"] > source["substance"]
        return when(
            target_has_more_weight, share * _weight_share(source, target["substance"])
        )

    return _build_affinity_edges(pairs, compute_affinity)


def _build_affinity_edges(
    pairs: DataFrame, affinity_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Build edges in both directions between `one` and `other`, keeping those above `MIN_AFFINITY`."""
    left, right = col("one"), col("other")
    directed_edges = [
        {
            "node": source["wording"],
            "neighbour": target["wording"],
            "weight": affinity_fn(source, target),
        }
        for source, target in ((left, right), (right, left))
    ]
    return (
        pairs.filter(left["wording"] != right["wording"])
        .select(explode_records(directed_edges))
        .filter(F.round("weight", 9) > MIN_AFFINITY)
        .groupBy("node", "neighbour")
        .agg(F.max("weight").alias("weight"))
    )


def _weight_share(wording: Column, weight: Column) -> Column:
    """Return `weight` as a fraction of the wording's total stem weight, capped at 1.

    The denominator is at least 1, so less than one full word's weight is never a complete match.
    """
    return least(weight / greatest(wording["substance"], lit(1.0)), lit(1.0))


def _sum_stem_weights(stems: Column) -> Column:
    return aggregate(stems, lit(0.0), lambda acc, stem: acc + stem["weight"])
