"""A linear bag-of-words sentiment model, trained from ratings and scored inside the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    col,
    count_if,
    exp,
    explode,
    lit,
    log,
    sha2,
    struct,
    substring,
    transform,
    when,
)

from shelfscope.errors import MissingColumnError
from shelfscope.functions.labels import LABELS
from shelfscope.functions.text import words
from shelfscope.operators.core.lookup import MAX_INLINE_ROWS, Lookup
from shelfscope.sources.tables import require_columns
from shelfscope.storage.scratch import materialize

NAIVE_BAYES = "Naive Bayes (3-class)"
WEIGHT_SCALE = 1000
# Default token limit per text for a supplied model, similar to a language model's context window.
MODEL_WINDOW = 512
# Real tokens are never empty, so the empty string is a safe key for the bias weights.
BIAS_TOKEN = ""
# Texts whose SHA-256 starts with one of these hex digits form the test set: 3/16 of rated reviews.
_TEST_HASH_PREFIXES = ("0", "1", "2")


class WordWeightModel:
    """Scores each class by summing its weights, stored in thousandths, over the tokens of a text.

    `weights` has a unique `token` column and at least one of `w_negative`, `w_neutral` and
    `w_positive`. `max_words` limits the tokens read per text, including out-of-vocabulary ones; null
    means no limit. If that column is absent, the limit is `MODEL_WINDOW`.
    """

    def __init__(
        self,
        weights: DataFrame,
        model_id: str,
        name: str = "Word weights (3-class)",
        max_inline_rows: int = MAX_INLINE_ROWS,
    ):
        require_columns(weights, ["token"], f"model {model_id}")
        self._labels = [label for label in LABELS if f"w_{label}" in weights.columns]
        if not self._labels:
            raise MissingColumnError(
                f"model {model_id} has weights for no sentiment class"
            )
        self.name = name
        self.model_id = model_id
        self._table = weights
        self._max_words = MODEL_WINDOW
        if "max_words" in weights.columns:
            self._max_words = weights.agg(F.max("max_words")).first()[0]
        weight_columns = [
            col(f"w_{label}").cast("double").alias(label) for label in self._labels
        ]
        self._weights = Lookup(
            weights.select("token", *weight_columns), "token", max_inline_rows
        )

    def save(self, path: str) -> None:
        """Save the weights as Parquet. `path` must not already exist."""
        self._table.write.parquet(path)

    def with_probabilities(self, reviews: DataFrame) -> DataFrame:
        """Add `probabilities`, the softmax of the class scores."""
        tokens = (
            F.slice(words("text"), 1, self._max_words)
            if self._max_words
            else words("text")
        )
        weighted = self._weights.attach(
            reviews, array_append(tokens, BIAS_TOKEN), "_found"
        )
        scores = array(*(_array_sum(col("_found")[label]) for label in self._labels))
        # Subtract the maximum score so the exponentials cannot overflow on long texts.
        exp_scores = transform(
            "_scores", lambda s: exp((s - array_max("_scores")) / WEIGHT_SCALE)
        )
        class_probs = [
            (col("_odds")[index] / _array_sum(col("_odds"))).alias(label)
            for index, label in enumerate(self._labels)
        ]
        return (
            weighted.withColumn("_scores", scores)
            .withColumn("_odds", exp_scores)
            .select(*reviews.columns, struct(*class_probs).alias("probabilities"))
        )


def with_split(reviews: DataFrame) -> DataFrame:
    """Add `split`: `unrated`, `test` or `train`. Duplicate texts never span train and test."""
    is_held_out = substring(sha2("text", 256), 1, 1).isin(*_TEST_HASH_PREFIXES)
    split = when(col("rating_label").isNull(), "unrated").when(is_held_out, "test")
    return reviews.withColumn("split", split.otherwise("train"))


def train_word_weights(
    labelled_reviews: DataFrame, smoothing: float = 1.0
) -> DataFrame:
    """Train the weights of a `WordWeightModel` on `text` and `rating_label`.

    The model is multinomial naive Bayes. Training counts tokens per class in a single pass, so it
    scales to the full dataset and gives the same result regardless of partitioning.
    """
    tokens = explode(array_append(words("text"), BIAS_TOKEN)).alias("token")
    counts = materialize(
        labelled_reviews.select("rating_label", tokens)
        .groupBy("token")
        .agg(
            *((count_if(col("rating_label") == c) + smoothing).alias(c) for c in LABELS)
        ),
        "word-counts",
    )
    is_bias = col("token") == BIAS_TOKEN
    (words_per_class,) = counts.filter(~is_bias).agg(*map(F.sum, LABELS)).collect()
    n_reviews = sum(map(col, LABELS))

    def compute_weight(label: str, n_words: float | None) -> Column:
        probability = col(label) / when(is_bias, n_reviews).otherwise(n_words)
        return F.round(log(probability) * WEIGHT_SCALE).cast("int").alias(f"w_{label}")

    no_word_limit = lit(None).cast("int").alias("max_words")
    return counts.select(
        "token", *map(compute_weight, LABELS, words_per_class), no_word_limit
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
