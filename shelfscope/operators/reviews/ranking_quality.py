"""One-vs-rest ranking metrics for a model's class probabilities: ROC AUC and average precision.

Point estimates are exact. Reviews are counted by score, and range-partitioned running totals give
the number of reviews at or above each score. Confidence intervals come from a Poisson bootstrap. A
sum of Poisson weights is itself Poisson-distributed, so the bootstrap samples per band of adjacent
scores rather than per review, and its cost does not grow with the number of reviews.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    floor,
    log,
    sort_array,
    struct,
    when,
)

from shelfscope.functions.labels import LABELS, PROBABILITY_COLUMNS
from shelfscope.operators.core.frames import create_literal_frame, explode_records
from shelfscope.operators.core.prefix_sums import with_running_totals
from shelfscope.storage.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCORE_DECIMALS = 9
N_RESAMPLES = 1000

# Within a band, the log odds of a higher score vary by less than this for positives and negatives.
# Bands are therefore narrowest in the tails, and even a trillion reviews need only about 10,000.
_BAND_WIDTH = 0.02
_CLASS_COUNT_COLUMNS = ("members", "others")


def compute_ranking_metrics(
    scored: DataFrame, n_resamples: int = N_RESAMPLES
) -> DataFrame:
    """Compute per-class ROC AUC and average precision with 95% confidence intervals.

    Only rated reviews are used. A class's positives (`members`) are the reviews with that
    `rating_label`, and the rest are its negatives (`others`). A review's score is its rounded
    probability for the class. Ties get half credit in `roc_auc` and share a threshold in
    `average_precision`. Metrics are null if a class has no positives or no negatives. Results are
    deterministic.
    """
    counts = materialize(_count_by_score(scored), "score-counts")
    totals = counts.groupBy("label").agg(
        *(F.sum(name).alias(f"n_{name}") for name in _CLASS_COUNT_COLUMNS)
    )
    cumulative_columns = {f"{name}_reached": name for name in _CLASS_COUNT_COLUMNS}
    ranked = with_running_totals(
        counts, [desc("score")], cumulative_columns, within=["label"]
    )
    ranked = ranked.join(
        broadcast(totals.filter("n_members > 0 AND n_others > 0")), "label"
    )

    auc_term = (
        "members * (n_others - others_reached + others / 2) / n_members / n_others"
    )
    ap_term = (
        "members * (members_reached / (members_reached + others_reached)) / n_members"
    )
    bands = ranked.groupBy("label", _score_band()).agg(
        F.max(-col("score")).alias("place"),
        *(F.sum(name).alias(name) for name in _CLASS_COUNT_COLUMNS),
        _deterministic_sum(auc_term).alias("roc_auc"),
        _deterministic_sum(ap_term).alias("average_precision"),
    )
    metrics = bands.groupBy("label").agg(
        _clip_to_unit_interval(F.sum("roc_auc")).alias("roc_auc"),
        _clip_to_unit_interval(F.sum("average_precision")).alias("average_precision"),
        sort_array(collect_list(struct("place", *_CLASS_COUNT_COLUMNS))).alias("bands"),
    )

    @arrow_udf("array<double>")
    def compute_margins(positives: pa.Array, negatives: pa.Array) -> pa.Array:
        class_counts = zip(positives.to_pylist(), negatives.to_pylist())
        return pa.array(
            [
                _bootstrap_margins(np.array(counts), n_resamples)
                for counts in class_counts
            ]
        )

    def confidence_bound(metric: str, index: int) -> Column:
        return _clip_to_unit_interval(col(metric) + col("margins")[index])

    metrics = metrics.withColumn(
        "margins", compute_margins("bands.members", "bands.others")
    )
    labels = create_literal_frame(
        scored.sparkSession, [{"label": c} for c in LABELS], "label STRING"
    )
    return (
        labels.join(totals, "label", "left")
        .fillna(0)
        .join(metrics, "label", "left")
        .select(
            *totals.columns,
            "roc_auc",
            confidence_bound("roc_auc", 0).alias("auc_low"),
            confidence_bound("roc_auc", 1).alias("auc_high"),
            "average_precision",
            confidence_bound("average_precision", 2).alias("ap_low"),
            confidence_bound("average_precision", 3).alias("ap_high"),
        )
    )


def _count_by_score(scored: DataFrame) -> DataFrame:
    scores = [
        {"label": label, "score": F.round(column, SCORE_DECIMALS)}
        for label, column in zip(LABELS, PROBABILITY_COLUMNS)
    ]
    is_true_label = col("rating_label") == col("label")
    return (
        scored.filter("rating_label IS NOT NULL")
        .select("rating_label", explode_records(scores))
        .groupBy("label", "score")
        .agg(
            count_if(is_true_label).alias("members"),
            count_if(~is_true_label).alias("others"),
        )
    )


def _score_band() -> Column:
    """Build a band key from the cumulative counts before and after each score.

    Using both counts puts a very frequent score in its own band.
    """
    buckets = [
        floor(log((n_above + 1) / (col(f"n_{name}") - n_above + 1)) / _BAND_WIDTH)
        for name in _CLASS_COUNT_COLUMNS
        for n_above in (col(f"{name}_reached") - col(name), col(f"{name}_reached"))
    ]
    return array(*buckets).alias("band")


def _deterministic_sum(sql_expr: str) -> Column:
    """Sum `sql_expr` as decimals so that the result does not depend on summation order."""
    return F.sum(expr(sql_expr).cast("decimal(28, 26)"))


def _clip_to_unit_interval(value: Column) -> Column:
    return when(value < 0, 0.0).when(value > 1, 1.0).otherwise(value.cast("double"))


def _bootstrap_margins(counts: np.ndarray, n_resamples: int) -> list[float]:
    """Return the confidence bounds as offsets from the estimate: AUC low/high, then AP low/high."""
    rng = np.random.default_rng(0)
    resampled_metrics = []
    while len(resampled_metrics) < n_resamples:
        sample = rng.poisson(counts)
        if sample.any(axis=1).all():
            resampled_metrics.append(_compute_auc_and_average_precision(*sample))
    margins = np.percentile(
        resampled_metrics, [2.5, 97.5], axis=0
    ) - _compute_auc_and_average_precision(*counts)
    return margins.T.ravel().tolist()


def _compute_auc_and_average_precision(
    positives: np.ndarray, negatives: np.ndarray
) -> tuple[float, float]:
    true_positives = np.cumsum(positives)
    false_positives = np.cumsum(negatives)
    specificity = 1 - (false_positives - negatives / 2) / false_positives[-1]
    precision = true_positives / (true_positives + false_positives).clip(1)
    return (
        positives @ specificity / true_positives[-1],
        positives @ precision / true_positives[-1],
    )
