"""The three sentiment classes, and how ratings and probabilities map to them."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# This order is used for both reporting and tie-breaking.
LABELS = ("negative", "neutral", "positive")
PROBABILITY_COLUMNS = tuple(f"p_{label}" for label in LABELS)


def rating_label(rating: Column) -> Column:
    """Map a star rating to a class: up to 2 is negative, exactly 3 neutral, any other positive."""
    return (
        when(rating <= 2, "negative")
        .when(rating == 3, "neutral")
        .when(rating.isNotNull(), "positive")
    )


def most_likely_label(negative: Column, neutral: Column, positive: Column) -> Column:
    """Return the class with the highest probability; ties go to the more negative class."""
    return (
        when((negative >= neutral) & (negative >= positive), "negative")
        .when(neutral >= positive, "neutral")
        .otherwise("positive")
    )
