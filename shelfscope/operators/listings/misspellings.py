"""Fuzzy matching of misspelt words to known brands using deletion neighbourhoods.

Two strings within edit distance k become equal after deleting at most k characters from each
(Mor and Fraenkel, 1982). Words and brands are therefore equi-joined on their deletion variants, and
edit distance is computed only for those candidate pairs. Each distinct word is looked up once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    count_if,
    explode,
    flatten,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    regexp_replace,
    sequence,
    struct,
    transform,
    when,
)

from shelfscope.operators.core.skew import salted_join
from shelfscope.operators.listings.assortment import name_words
from shelfscope.sources.listing import LISTING_ID
from shelfscope.storage.scratch import materialize

# Minimum normalised brand lengths that allow one and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (5, 7)


def suggest_brands(dataset: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per unbranded listing and brand in `rules` that fuzzy-matches one of its words.

    `matched_word` is the closest word, with ties broken by code point order, and `distance` is its
    Levenshtein distance. `best` flags the listing's closest brands. If several tie, all of the
    listing's rows are flagged `ambiguous`.
    """
    unbranded = dataset.filter(col("brand") == "")
    listing_words = unbranded.select(*LISTING_ID, explode(name_words()).alias("word"))
    matches = materialize(
        fuzzy_match_brands(listing_words.select("word").distinct(), rules),
        "misspellings",
    )
    listing_window = Window.partitionBy(*LISTING_ID)
    return (
        salted_join(listing_words, matches, "word", LISTING_ID)
        .groupBy(*LISTING_ID, "brand")
        .agg(F.min(struct("distance", "word")).alias("nearest"))
        .selectExpr(
            *LISTING_ID, "brand", "nearest.word AS matched_word", "nearest.distance"
        )
        .withColumn("best", col("distance") == F.min("distance").over(listing_window))
        .withColumn("ambiguous", count_if("best").over(listing_window) > 1)
    )


def fuzzy_match_brands(words: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the (`word`, `brand`) pairs within the allowed edit distance, with their `distance`.

    Brand names are normalised to lowercase letters and digits before comparison.
    """
    normalised_brand = regexp_replace(lower("brand"), r"[^\p{L}\p{Nd}]+", "").alias(
        "spelling"
    )
    brands = rules.select("brand", normalised_brand).distinct()
    max_brand_length = brands.agg(F.max(length("spelling"))).first()[0] or 0
    candidates = words.filter(
        length("word") <= max_brand_length + len(EDIT_LENGTH_THRESHOLDS)
    )
    max_distance = sum(
        (length("spelling") >= n).cast("int") for n in EDIT_LENGTH_THRESHOLDS
    )
    return (
        candidates.withColumn("remnant", explode(_deletion_variants(col("word"))))
        .join(
            brands.withColumn("remnant", explode(_deletion_variants(col("spelling")))),
            "remnant",
        )
        .withColumn("distance", levenshtein("word", "spelling"))
        .filter(col("distance") <= max_distance)
        .select("word", "brand", "distance")
        .distinct()
    )


def _deletion_variants(text: Column) -> Column:
    """Return an array of `text` and its deletion variants.

    The brand length thresholds also work for words: a word shorter than its brand already uses one
    edit per missing character, and those edits need no deletion from the word.
    """

    def delete_up_to_one_char(variant: Column) -> Column:
        positions = sequence(lit(1), length(variant) + 1)
        return transform(positions, lambda pos: overlay(variant, lit(""), pos, 1))

    def expand_variants(variants: Column, min_length: Column) -> Column:
        expanded = array_distinct(flatten(transform(variants, delete_up_to_one_char)))
        return when(length(text) >= min_length, expanded).otherwise(variants)

    return aggregate(lit(list(EDIT_LENGTH_THRESHOLDS)), array(text), expand_variants)
