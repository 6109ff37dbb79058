"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

"You idiot" scores higher than "an idiot", and far higher than "you are not an idiot" or "they
called me an idiot". Labeled data extends the insult lexicon and calibrates the mapping from a
document's clause weights to a probability.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from heapq import merge
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrow_udf,
    coalesce,
    col,
    exp,
    least,
    lit,
    log1p,
)

from shelfscope.llm.corpus import (
    sample_labelled_documents,
    valid_utf8_text,
    with_computed_column,
)
from shelfscope.llm.toxicity_grammar import (
    CONTRAST,
    INSULT,
    PAUSE,
    QUOTE,
    UNQUOTE,
    VIOLENCE,
    Grammar,
    Symbol,
)
from shelfscope.llm.toxicity_lexicon import SEPARATORS, classify_words, learn_insults
from shelfscope.llm.words import (
    Words,
    is_one_of,
    to_list_array,
    to_struct_array,
    iter_text_slices,
)
from shelfscope.operators.core.frames import unique_column_name
from shelfscope.storage.scratch import materialize

MAX_TRAINING_ROWS = 40_000
THRESHOLD = 0.3

_MATCHES_SCHEMA = (
    "STRUCT<n_words: BIGINT, clauses: ARRAY<STRUCT<text: STRING, weight: DOUBLE>>>"
)
_CLAUSE_ENDS = b".!?;\n\r"
# A quotation mark not followed by a word. A preceding "!" or "?" does not end the clause.
_CLOSING_QUOTE = r'(?:"|“|”|»)(?![^\s,.:;!?)])'
_QUOTED_END = re.compile(f"[!?]{_CLOSING_QUOTE}".encode())
_PUNCTUATION = re.compile(f'([,:])|({_CLOSING_QUOTE})|("|“|„|«)'.encode())
_MARK_OF_GROUP = {1: PAUSE, 2: UNQUOTE, 3: QUOTE}
# Default coefficients used without labels, and the strength of regularization towards them.
_PRIOR = (-4.0, 2.0, 1.5, 1.5)
_PRIOR_STRENGTH = 1.0
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class ToxicityModel:
    """Strengths of insults added to the built-in lexicon, and logistic regression coefficients."""

    insults: Mapping[str, float] = field(default_factory=dict)
    calibration: tuple[float, ...] = _PRIOR


def train_toxicity_model(
    docs: DataFrame,
    labels_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    own_insults: Mapping[str, float] | None = None,
) -> ToxicityModel:
    """Train a model on the full text of at most `max_rows` documents with a `toxic` label.

    `own_insults` maps custom lowercase words, or stems ending in `*`, to strengths of at most 1.
    Null IDs and labels are ignored. Nothing is learned unless both classes are present.
    """
    sample_df = materialize(
        sample_labelled_documents(docs, labels_df, "toxic", max_rows), "sample"
    )
    insults = learn_insults(sample_df) | dict(own_insults or {})
    matched_df = with_computed_column(
        sample_df, "matches", _make_clause_matcher(insults)(valid_utf8_text())
    )
    rows = matched_df.select(
        col("label").cast("double"), *_build_features(col("matches"))
    ).collect()
    if len({row[0] for row in rows}) < 2:
        return ToxicityModel(insults)
    train_data = np.array(sorted(rows))
    return ToxicityModel(
        insults, _fit_logistic_regression(train_data[:, 1:], train_data[:, 0])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if `score >= threshold`) and `toxic_clauses` columns.

    Texts with no matched clause, including null and empty texts, get the model's minimum score.
    Rows are scored independently on text alone, so other nulls, duplicate rows and empty DataFrames
    need no special handling. Output columns overwrite input columns of the same name.
    """
    model, matches_col = model or ToxicityModel(), unique_column_name("matches", docs)
    logit = sum(
        weight * feature
        for weight, feature in zip(model.calibration, _build_features(col(matches_col)))
    )
    score = 1 / (1 + exp(-logit))
    output_columns = {
        "score": score,
        "predicted": (score >= threshold).cast("int"),
        "toxic_clauses": col(matches_col)["clauses"],
    }
    matched_df = with_computed_column(
        docs, matches_col, _make_clause_matcher(model.insults)(valid_utf8_text())
    )
    return matched_df.withColumns(output_columns).drop(matches_col)


def _build_features(matches: Column) -> list[Column]:
    """Build features: intercept, capped max weight, and log1p of total and per-100-word weight."""
    weights = matches["clauses"]["weight"]
    total = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
    max_weight = least(coalesce(array_max(weights), lit(0.0)), lit(1.0))
    return [
        lit(1.0),
        max_weight,
        log1p(total),
        log1p(100 * total / (matches["n_words"] + 50)),
    ]


def _make_clause_matcher(insults: Mapping[str, float]):
    @arrow_udf(_MATCHES_SCHEMA)
    def match_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grammar = Grammar()
        for texts in iter_text_slices(batches):
            yield _find_toxic_clauses(Words(texts, SEPARATORS), insults, grammar)

    return match_clauses


def _find_toxic_clauses(
    words: Words, insults: Mapping[str, float], grammar: Grammar
) -> pa.Array:
    """Score only clauses containing an insult or violent verb, as the grammar accepts no others."""
    vocab, vocab_indices = words.spellings()
    classes, strengths = (
        values[vocab_indices] for values in classify_words(vocab, insults)
    )
    is_clause_start = np.append((words.position == 0) | (classes == CONTRAST), True)
    is_clause_start[words.starts.searchsorted(_clause_ends(words))] = True
    boundaries = np.flatnonzero(is_clause_start)
    triggers = np.flatnonzero((classes == INSULT) | (classes == VIOLENCE))
    boundary_indices = np.unique(boundaries.searchsorted(triggers, "right"))
    clause_starts = boundaries[boundary_indices - 1]
    clause_ends = boundaries[boundary_indices]

    texts, weights = [], []
    for start, end in zip(clause_starts, clause_ends):
        offsets = words.starts[start:end]
        texts.append(words.data[offsets[0] : words.ends[end - 1]].tobytes())
        symbols = zip(classes[start:end].tolist(), strengths[start:end].tolist())
        weights.append(
            grammar.weigh(
                _interleave_punctuation(symbols, offsets - offsets[0], texts[-1])
            )
        )
    matches = to_struct_array(
        text=pa.array(texts, pa.string()), weight=pa.array(weights, pa.float64())
    )
    return to_struct_array(
        n_words=words.per_text,
        clauses=to_list_array(clause_starts.searchsorted(words.first), matches),
    )


def _clause_ends(words: Words) -> np.ndarray:
    """Return the byte offsets of clause terminators."""
    is_end = is_one_of(words.data, _CLAUSE_ENDS).copy()
    data = words.data.tobytes()
    for start, end in pairwise(words.text_offsets.tolist()):
        for match in _QUOTED_END.finditer(data, start, end):
            is_end[match.start()] = False
    return np.flatnonzero(is_end)


def _interleave_punctuation(
    symbols: Iterable[Symbol], offsets: np.ndarray, clause: bytes
) -> Iterator[Symbol]:
    """Merge a clause's word and punctuation symbols in byte offset order."""
    matches = _PUNCTUATION.finditer(clause)
    punctuation = (
        (match.start(), (_MARK_OF_GROUP[match.lastindex], 0.0)) for match in matches
    )
    return (symbol for _, symbol in merge(zip(offsets.tolist(), symbols), punctuation))


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, ...]:
    """Fit with damped Newton steps, keeping slopes non-negative so features never lower a score."""
    weights = np.array(_PRIOR)
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (is_toxic - probabilities) - _PRIOR_STRENGTH * (
            weights - _PRIOR
        )
        is_free = (weights > 0) | (gradient > 0) | (np.arange(len(weights)) == 0)
        free_features = features[:, is_free]
        hessian = (
            free_features.T * (probabilities * (1 - probabilities)) @ free_features
        )
        hessian += _PRIOR_STRENGTH * np.eye(len(hessian))
        step = np.linalg.solve(hessian, gradient[is_free])
        weights[is_free] += step / max(1.0, np.abs(step).max())
        weights[1:] = weights[1:].clip(0)
    return tuple(weights.tolist())
