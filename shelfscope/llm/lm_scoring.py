"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007) of the corpus itself.

A document's likelihood is a product of n-gram counts, with exponent 1 where the n-gram scores a
word and -1 where it is a context. The log-likelihood is therefore a sum over a join. For each
n-gram length, from longest to shortest:

1. Explode the documents into n-grams and derive their exponents from the higher-order matches.
2. Hash-partition the n-grams, count them, and join them to their counts. Shuffle cost depends far
   more on rows than on bytes, so n-grams are shuffled and counted as arrays, then joined as rows.
3. Aggregate the log-likelihood terms and the set of matched words per document.

Frequent n-grams would be hot keys, so their counts go in a size-bounded broadcast table. The rest
are processed in a few hash ranges, with only one range's shuffle data on disk at a time. No n-grams
are pruned. `backoff_scores.sql` expresses the same computation word by word.
"""

from functools import partial
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    broadcast,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    try_divide,
    when,
)

from shelfscope.llm import ngrams
from shelfscope.llm.bundles import BUNDLE_BYTES, BundleStore
from shelfscope.llm.corpus import unpack_passthrough_columns
from shelfscope.llm.counting import materialize_and_free_shuffle
from shelfscope.llm.ngrams import (
    HASH_BYTES,
    OCCURRENCE_SCHEMA,
    SEGMENT_WORDS,
    TOTAL_SCHEMA,
)
from shelfscope.operators.core.frames import union_all
from shelfscope.storage.scratch import Interim, materialize

MAX_FREQUENT_NGRAMS = 3_000_000

# Maximum number of n-grams in a hash range, as a fraction of the corpus word count.
_RANGE_SHARE = 0.4
_NGRAMS_PER_PART = 2_000_000
_MAX_PARTITIONS = 100_000


def score_documents(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    training_filter: Column | None = None,
    bundle_bytes: int = BUNDLE_BYTES,
    max_frequent: int = MAX_FREQUENT_NGRAMS,
) -> DataFrame:
    """Score each document using leave-one-out n-gram counts from the corpus.

    If `training_filter` is given, only matching documents contribute counts. A document's own
    n-grams are excluded; otherwise every word would match and never back off. A word's score is the
    count of the longest known n-gram ending at it, divided by the count of that n-gram's context,
    times `backoff` for each context word dropped. An unknown word backs off once more, to
    1 / (training words + 1). N-grams are identified by 64-bit hashes.

    Returns each row without `text`, and with `n_words`, `n_backed_off`, `n_unknown`, `log_score`
    (the sum of natural logarithms) and `perplexity`. `bundle_bytes` limits task memory and
    `max_frequent` limits the size of the broadcast count table; neither affects the result.

    Null or empty text has log score 0 and null perplexity. IDs are passed through and may be null.
    Duplicate rows contribute to each other's counts. Empty input produces empty output, and result
    columns replace input columns of the same name.
    """
    if min(order, max_frequent) < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "order and max_frequent must be at least 1, and backoff in (0, 1]"
        )
    counted = (
        lit(True) if training_filter is None else coalesce(training_filter, lit(False))
    )
    model = _CorpusModel(docs, counted, order, bundle_bytes, max_frequent)
    matches = model.matches(order, None)
    for n in range(order - 1, 0, -1):
        matches = matches.unionByName(model.matches(n, matches))
    return model.scores(matches, backoff)


class _CorpusModel:
    """A corpus's materialized word hashes and the count table of its frequent n-grams."""

    def __init__(
        self,
        docs: DataFrame,
        counted: Column,
        order: int,
        bundle_bytes: int,
        max_frequent: int,
    ):
        columns = {"counted": counted, "doc_no": monotonically_increasing_id()}
        self._order = order
        self._bundle_words = ceil(bundle_bytes / HASH_BYTES)
        self._bundles = BundleStore(docs, bundle_bytes, ngrams.word_hashes, **columns)
        n_words = F.expr(f"octet_length(digest) DIV {HASH_BYTES} AS n_words")
        self._docs = materialize(
            self._bundles.rows.select("carried", "bundle", *columns, n_words),
            "documents",
        )
        self._n_words, self._n_counted = self._docs.selectExpr(
            "nvl(sum(n_words), 0)", "nvl(sum(n_words) FILTER (WHERE counted), 0)"
        ).first()

        # With at most `order` n-grams per word, fewer than `max_frequent` can exceed the threshold.
        frequent = (
            self._bundles.expand(
                partial(ngrams.recurring_ngrams, order=order),
                "ngram BIGINT, n_places BIGINT",
            )
            .groupBy("ngram")
            .agg(F.sum("n_places").alias("n_places"))
            .filter(col("n_places") > order * self._n_words / max_frequent)
        )
        self._listed = (
            frequent.select("ngram").toArrow()["ngram"].combine_chunks().sort()
        )
        count_frequent = partial(ngrams.tally_listed, order=order, listed=self._listed)
        self._frequent = materialize(
            self._bundles.expand(count_frequent, ngrams.COUNTS_SCHEMA)
            .groupBy("n", "ngram")
            .agg(F.sum("n_places").alias("n_places"), F.sum("total").alias("total")),
            "frequent-ngrams",
        )
        self._frequent_places = dict(
            self._frequent.groupBy("n").sum("n_places").collect()
        )

    def matches(self, n: int, longer_matches: DataFrame | None) -> DataFrame:
        """Return each segment's matched `words` bitmask and log-likelihood `terms` for length `n`.

        The bitmask excludes words already matched in `longer_matches`.
        """

        def extract_batches(
            hash_range: tuple[int, int] | None, n_parts: int = 1
        ) -> DataFrame:
            find_occurrences = partial(
                ngrams.occurrences,
                n=n,
                listed=self._listed,
                hash_range=hash_range,
                n_parts=n_parts,
            )
            return self._bundles.expand(
                find_occurrences, OCCURRENCE_SCHEMA, longer_matches
            )

        counts = broadcast(
            self._frequent.filter(col("n") == n).select("ngram", "total")
        )
        frequent = _filter_shared_ngrams(
            _explode_runs(extract_batches(None)).join(counts, "ngram")
        )
        partial_sums = [Interim(_sum_likelihood_terms(frequent), "terms")]
        n_rare = max(1, self._n_words - self._frequent_places.get(n, 0))
        n_ranges = ceil(n_rare / max(_RANGE_SHARE * self._n_words, self._bundle_words))
        shuffle_partitions = int(
            self._docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_parts = max(shuffle_partitions, ceil(n_rare / n_ranges / _NGRAMS_PER_PART))
        for range_idx in range(n_ranges):
            joined = _with_totals(
                extract_batches((range_idx, n_ranges), n_parts), n_parts
            )
            # A partition has too few n-grams per document to benefit from map-side aggregation.
            shared = _filter_shared_ngrams(joined).repartition("doc_no")
            partial_sums.append(
                materialize_and_free_shuffle(_sum_likelihood_terms(shared), "terms")
            )

        doc_bundles = self._docs.select(
            "doc_no", col("bundle").alias("sender"), lit(n).alias("n")
        )
        segment_sums = _sum_by_segment(
            union_all(partial_sum.rows for partial_sum in partial_sums)
        )
        matches = materialize(segment_sums.join(doc_bundles, "doc_no"), "matches")
        for partial_sum in partial_sums:
            partial_sum.release()
        return matches

    def scores(self, matches: DataFrame, backoff: float) -> DataFrame:
        """Aggregate the matches of all n-gram lengths into the output of `score_documents`."""
        n = col("n")
        n_matched = bit_count("words")
        n_words = col("n_words")
        # An n-gram ending at a document's nth word uses all available context, so has no backoff.
        has_prefix_end = when(
            (col("stretch") * SEGMENT_WORDS).between(n - SEGMENT_WORDS, n - 1), 1
        )
        prefix_match = has_prefix_end * bit_get("words", (n - 1) % SEGMENT_WORDS)
        sum_exprs = {
            "terms": col("terms"),
            "n_known": n_matched,
            "n_in_full": when(n == self._order, n_matched).otherwise(prefix_match),
            "n_alone": when(n == 1, n_matched),
            "lengths": n * n_matched,
        }
        sums = matches.groupBy("doc_no").agg(
            *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
        )

        n_other_words = self._n_counted - when(col("counted"), n_words).otherwise(0)
        max_length_sum = sum(
            greatest(n_words - offset, lit(0)) for offset in range(self._order)
        )
        n_unknown = n_words - col("n_known")
        log_score = (
            col("terms")
            - col("n_alone") * F.log(greatest(n_other_words, lit(1)))
            - n_unknown * F.log(n_other_words + 1)
            + (max_length_sum - col("lengths")) * log(backoff)
        )
        results = {
            "n_words": n_words,
            "n_backed_off": n_words - col("n_in_full"),
            "n_unknown": n_unknown,
            "log_score": log_score,
            "perplexity": exp(-try_divide(log_score, n_words)),
        }
        doc_sums = self._docs.join(sums, "doc_no", "left").fillna(0, list(sum_exprs))
        return unpack_passthrough_columns(doc_sums.withColumns(results), list(results))


def _explode_runs(batches: DataFrame) -> DataFrame:
    """Explode batches into one row per n-gram. All input columns except `part` are arrays."""
    value_cols = batches.drop("part", "ngram").columns
    exploded = batches.select(
        "part", *value_cols, posexplode("ngram").alias("at", "ngram")
    )
    return exploded.select(
        "part", "ngram", *(get(name, "at").alias(name) for name in value_cols)
    )


def _with_totals(occurrences: DataFrame, n_parts: int) -> DataFrame:
    """Count the n-grams of each `part`, and join the `total` to those that occur more than once."""
    n_partitions = min(n_parts, _MAX_PARTITIONS)
    # Both join sides reuse one shuffle, as they read every column and have the same null filters.
    batches = occurrences.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in occurrences.columns)
    )
    batches = batches.filter("size(ngram) > 0").repartitionById(n_partitions, "part")
    totals = (
        batches.toDF(*batches.columns)
        .groupBy("part")
        .applyInArrow(ngrams.totals, TOTAL_SCHEMA)
    )
    counts = _explode_runs(totals.repartitionById(n_partitions, "part"))
    join_strategy = "shuffle_hash" if n_parts == n_partitions else "merge"
    return _explode_runs(batches).join(counts.hint(join_strategy), ["ngram", "part"])


def _filter_shared_ngrams(joined: DataFrame) -> DataFrame:
    """Keep n-grams that affect the likelihood, with their count in other documents as `others`."""
    shared = joined.filter("total > own AND power IS NOT NULL")
    return shared.selectExpr("doc_no", "place", "power", "total - own AS others")


def _sum_likelihood_terms(shared: DataFrame) -> DataFrame:
    """Sum log-likelihood terms per segment for n-grams that also occur in other documents."""
    terms = shared.selectExpr(
        "doc_no",
        f"place DIV {SEGMENT_WORDS} AS stretch",
        f"if(power >= 0, shiftleft(1L, place % {SEGMENT_WORDS}), 0L) AS words",
        "power * ln(others) AS terms",
    )
    return _sum_by_segment(terms)


def _sum_by_segment(df: DataFrame) -> DataFrame:
    agg_exprs = bit_or("words").alias("words"), F.sum("terms").alias("terms")
    return df.groupBy("doc_no", "stretch").agg(*agg_exprs)
