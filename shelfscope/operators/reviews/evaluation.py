"""Evaluation of predicted sentiment against labels derived from star ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode, substring_index

from shelfscope.functions.labels import LABELS


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count reviews by `rating_label` (rows) and `sentiment` (columns); empty if none are rated."""
    cells = (
        scored.filter("rating_label IS NOT NULL")
        .groupBy("rating_label", "sentiment")
        .count()
    )
    # Replicate the cells (at most nine) across all three rows so that missing labels get zeros.
    return (
        cells.coalesce(1)
        .select("*", posexplode(lit(list(LABELS))).alias("position", "row_label"))
        .groupBy(
            col("row_label").alias("rating_label"), (col("position") + 1).alias("place")
        )
        .agg(*(_confusion_cell_count(label).alias(f"pred_{label}") for label in LABELS))
        .sortWithinPartitions("place")
    )


def quality_report(confusion_matrix: DataFrame) -> DataFrame:
    """Compute per-class and overall precision, recall, F1 and support from a confusion matrix.

    Expects the output of `confusion_matrix`. The overall rows are `accuracy` (in `f1`),
    `macro avg` and `weighted avg`. Metrics with a zero denominator are 0.
    """
    pred_columns = [f"pred_{label}" for label in LABELS]
    cells = confusion_matrix.coalesce(1).unpivot(
        "rating_label", pred_columns, "column", "n"
    )
    # Each cell adds to its true class's support and to its predicted class's prediction count.
    class_totals = (
        cells.withColumn("guess", substring_index("column", "_", -1))
        .selectExpr(
            """stack(2, rating_label, n, 0L, 0L, guess, 0L, n, if(guess = rating_label, n, 0L))
            AS (class, support, predicted, correct)"""
        )
        .groupBy("class")
        .agg(*(F.sum(name).alias(name) for name in ("support", "predicted", "correct")))
    )
    class_metrics = class_totals.selectExpr(
        "class",
        "support",
        "coalesce(try_divide(correct, predicted), 0) AS precision",
        "coalesce(try_divide(correct, support), 0) AS recall",
        "coalesce(try_divide(2 * correct, predicted + support), 0) AS f1",
    )
    # Each report row is a weighted mean of class metrics; accuracy is recall weighted by support.
    contributions = class_metrics.selectExpr(
        "support",
        """stack(4,
            class, 1L, precision, recall, f1,
            'accuracy', support, NULL, NULL, recall,
            'macro avg', 1L, precision, recall, f1,
            'weighted avg', support, precision, recall, f1
        ) AS (label, weight, precision, recall, f1)""",
    )
    means = [
        expr(f"sum(weight * {m}) / sum(weight) {m}")
        for m in ("precision", "recall", "f1")
    ]
    report = contributions.groupBy("label").agg(
        *means, F.sum("support").alias("support")
    )
    return report.sortWithinPartitions(~col("label").isin(*LABELS), "label")


def _confusion_cell_count(sentiment: str) -> Column:
    return expr(
        f"sum(if(rating_label = row_label AND sentiment = '{sentiment}', count, 0))"
    )
