"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its character n-grams, affixes and lexicon memberships. Learned transitions
disambiguate words from their neighbours, and forward-backward computes each word's marginals.
A document's language is the one with the largest expected share of its words.

Corpora label documents, not words, so the CRF is trained on synthetic code-switched sequences,
built by concatenating runs of consecutive words from labelled documents.

The CRF only assigns probability to its training languages. To detect unknown languages, a text's
character trigrams are also compared with the common trigrams of the predicted language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    desc,
    xxhash64,
)

from shelfscope.llm.corpus import (
    hash_to_fraction,
    valid_utf8_text,
    with_struct_fields,
    with_computed_column,
)
from shelfscope.llm.crf import forward_backward
from shelfscope.llm.words import (
    SLICE_BYTES,
    Words,
    as_texts,
    chained,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
    iter_text_slices,
)
from shelfscope.operators.core.frames import unique_column_name

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 3000
MIN_FAMILIARITY = 0.5

_RESULT_SCHEMA = """STRUCT<
    lang_pred: STRING, score: DOUBLE, familiarity: DOUBLE,
    lang_spans: ARRAY<STRUCT<lang: STRING, first_word: BIGINT, n_words: BIGINT>>>"""
_HASH_BITS = 17
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_MIN_LEXICON_COUNT = 3
_MEAN_RUN_WORDS = 40
_MIN_PURITY = 0.7
# Minimum relative frequency for a trigram to count as common in a language.
_COMMON_SHARE = 2e-5
_MIN_STEPS = 100
_RUNS_PER_STEP = (40, 400)
_LEARNING_RATE = 0.1
_TRANSITION_RATE = 0.5
# Keep the initial fit short: many epochs over a small sample would memorise the noisy labels.
_MIN_DRAFT_STEPS = 20

# Runs of consecutive words, with each word encoded as a vocabulary index.
Runs = list[np.ndarray]


@dataclass
class LanguageModel:
    """Per-language lexicons, feature `weights` and `common` trigrams, plus transition weights."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    common: np.ndarray
    transitions: np.ndarray

    def features(self, vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word and feature IDs. Words without letters are omitted."""
        word_ids, features = map(list, zip(*_letter_ngrams(vocab)))
        for lang_idx, lexicon in enumerate(self.lexicons):
            word_ids.append(np.flatnonzero(pc.is_in(vocab, lexicon)))
            features.append(np.full(len(word_ids[-1]), (1 << _HASH_BITS) + lang_idx))
        return np.concatenate(word_ids), np.concatenate(features)

    def emissions(
        self, word_ids: np.ndarray, features: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Return the log potential of each language for each word."""
        return np.array(
            [np.bincount(word_ids, row[features], n_words) for row in self.weights]
        )


def train_language_model(
    docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> LanguageModel:
    """Train on documents with a non-null `lang` and at least one letter in `text`.

    Collects at most `max_rows` distinct documents to the driver, balanced across languages and
    sampled by hash for reproducibility. Training uses every word of the sampled texts. The model
    takes about 1 MB per language.

    Documents quote other languages, so some runs of words, or whole texts, are mislabelled. An
    initial model detects them, and the final model is trained without them.
    """
    sample = _sample_by_language(docs, max_rows)
    languages, text_labels = np.unique(
        np.array(sample["lang"], object), return_inverse=True
    )
    vocab, runs, text_ids = _split_into_runs(sample["text"])
    labels = text_labels[text_ids]
    initial_model = _train_on_runs(
        languages.tolist(), vocab, runs, labels, _MIN_DRAFT_STEPS
    )
    if len(languages) < 2:
        return initial_model
    n_agreeing = _count_agreeing_words(initial_model, vocab, runs, labels)
    n_words = list(map(len, runs))
    text_purity = np.bincount(text_ids, n_agreeing) / np.bincount(text_ids, n_words)
    is_clean = np.minimum(n_agreeing / n_words, text_purity[text_ids]) >= _MIN_PURITY
    train_idx = np.flatnonzero(is_clean | ~np.isin(labels, labels[is_clean]))
    return _train_on_runs(
        initial_model.languages,
        vocab,
        [runs[i] for i in train_idx],
        labels[train_idx],
        _MIN_STEPS,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the `lang_pred`, `score`, `familiarity` and `lang_spans` columns.

    `score` is the predicted language's expected share of the words that contain letters. Spans
    assign each word its most likely language, using 0-based word positions. `familiarity` is near 1
    for text in known languages and near 0 for other scripts and gibberish.

    Texts that are null or have no letters get `und`, a score of 0 and no spans, as do all texts if
    the model had no labelled training data. Ties go to the first language in code point order. Rows
    are scored independently on their text alone, so other nulls, duplicate rows and empty input need
    no special handling. Result columns replace input columns of the same name.
    """
    result_cols = ["lang_pred", "score", "familiarity", "lang_spans"]
    return with_struct_fields(
        docs, _make_labeller(model)(valid_utf8_text()), result_cols
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Return unmodified rows that meet both thresholds for one of `languages` (default: all)."""
    temp_col = unique_column_name("language", docs)
    condition = col(temp_col)["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    condition &= (col(temp_col)["score"] >= min_score) & (
        col(temp_col)["familiarity"] >= min_familiarity
    )
    return (
        with_computed_column(docs, temp_col, _make_labeller(model)(valid_utf8_text()))
        .filter(condition)
        .drop(temp_col)
    )


def _make_labeller(model: LanguageModel):
    slice_bytes = SLICE_BYTES * 4 // max(4, len(model.languages))

    @arrow_udf(_RESULT_SCHEMA)
    def label_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, slice_bytes):
            yield _predict_languages(Words(texts), model)

    return label_words


def _predict_languages(words: Words, model: LanguageModel) -> pa.StructArray:
    vocab, token_ids = words.spellings()
    is_scored = _has_letter(vocab)[token_ids] & bool(model.languages)
    marginals, familiarity = np.zeros((1, len(words))), np.zeros(len(words.per_text))
    if is_scored.any():
        emissions = model.emissions(*model.features(vocab), len(vocab))
        emissions = emissions.take(token_ids, axis=1)
        marginals, _ = forward_backward(
            emissions, model.transitions, words.position == 0
        )
        word_ids, trigrams = _trigrams(vocab)
        known_counts = [
            np.bincount(word_ids, row[trigrams], len(vocab)) for row in model.common
        ]
        n_known = words.sum_per_text(
            np.array(known_counts)[marginals.argmax(axis=0), token_ids]
        )
        n_trigrams = words.sum_per_text(
            np.bincount(word_ids, minlength=len(vocab))[token_ids]
        )
        familiarity = (n_known / n_trigrams.clip(1)).clip(0, 1)

    n_scored = words.sum_per_text(is_scored)
    scores = np.array(
        [words.sum_per_text(row * is_scored) for row in marginals]
    ) / n_scored.clip(1)
    lang_codes = pa.array([*model.languages, UNDETERMINED])
    labels = marginals.argmax(axis=0)
    span_starts = np.flatnonzero((words.position == 0) | (labels != np.roll(labels, 1)))
    in_scored_text = n_scored[words.text_no[span_starts]] > 0
    span_lengths = np.diff(span_starts, append=len(words))[in_scored_text]
    span_starts = span_starts[in_scored_text]
    spans = to_struct_array(
        lang=lang_codes.take(labels[span_starts]),
        first_word=words.position[span_starts].astype(np.int64),
        n_words=span_lengths,
    )
    return to_struct_array(
        lang_pred=lang_codes.take(
            np.where(n_scored > 0, scores.argmax(axis=0), len(lang_codes) - 1)
        ),
        score=scores.max(axis=0).clip(0, 1),
        familiarity=familiarity,
        lang_spans=to_list_array(np.searchsorted(span_starts, words.first), spans),
    )


def _has_letter(vocab: pa.Array) -> np.ndarray:
    return pc.binary_length(vocab).to_numpy() > 0


def _letter_ngrams(vocab: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of word IDs and hashed n-grams or affixes for n = 1, 2, and so on."""
    lengths = pc.utf8_length(vocab).to_numpy() + 2
    delimited = "".join(f"^{word}$" for word in vocab.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(np.uint64)
    word_ids = np.repeat(np.arange(len(lengths)), lengths)
    positions = np.arange(len(code_points)) - lengths_to_offsets(lengths)[word_ids]
    n_remaining = np.where(lengths > 2, lengths, 0)[word_ids] - positions

    ngrams = np.zeros(len(code_points), np.uint64)
    for n in range(1, _LONGEST_AFFIX + 2):
        ngrams = chained(ngrams, np.roll(code_points, 1 - n))
        is_feature = (n_remaining >= n) & (
            (n <= _LONGEST_NGRAM) | (positions == 0) | (n_remaining == n)
        )
        yield word_ids[is_feature], (
            ngrams[is_feature] >> np.uint64(64 - _HASH_BITS)
        ).view(np.int64)


def _trigrams(vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return next(islice(_letter_ngrams(vocab), 2, None))


def _sample_by_language(docs: DataFrame, max_rows: int) -> pa.Table:
    """Collect a sample balanced across languages, dropping excess texts before the shuffle."""
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    text_hash = xxhash64("text")
    lang_counts = labelled.groupBy("lang").agg(
        approx_count_distinct(text_hash).alias("n_texts")
    )
    top_languages = lang_counts.orderBy(desc("n_texts"), "lang").limit(max_rows)
    approx_rank = (hash_to_fraction(text_hash) * col("n_texts")).alias("turn")
    candidates = labelled.select("lang", "text").join(broadcast(top_languages), "lang")
    candidates = candidates.filter(approx_rank < max_rows).select(
        approx_rank, "lang", valid_utf8_text().alias("text")
    )
    return candidates.distinct().orderBy(*candidates.columns).limit(max_rows).toArrow()


def _split_into_runs(texts: pa.ChunkedArray) -> tuple[pa.Array, Runs, np.ndarray]:
    """Split words with letters into random-length runs; return (vocabulary, runs, run text IDs)."""
    rng, vocabularies, runs, text_ids = (
        np.random.default_rng(0),
        [as_texts(texts[:0])],
        [],
        [],
    )
    text_offset = vocab_offset = 0
    for words in map(Words, iter_text_slices([as_texts(texts)], SLICE_BYTES // 4)):
        vocab, token_ids = words.spellings()
        valid_idx = np.flatnonzero(_has_letter(vocab)[token_ids])
        is_boundary = rng.random(len(valid_idx)) < 1 / _MEAN_RUN_WORDS
        starts = np.flatnonzero(
            is_boundary | (np.diff(words.text_no[valid_idx], prepend=-1) > 0)
        )
        runs += np.split(token_ids[valid_idx] + vocab_offset, starts)[1:]
        text_ids += (words.text_no[valid_idx[starts]] + text_offset).tolist()
        vocabularies.append(vocab)
        text_offset = text_offset + len(words.per_text)
        vocab_offset = vocab_offset + len(vocab)
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    merged_ids = merged.indices.to_numpy()
    return (
        merged.dictionary,
        [merged_ids[run] for run in runs],
        np.array(text_ids, np.int64),
    )


def _train_on_runs(
    languages: list[str],
    vocab: pa.Array,
    runs: Runs,
    labels: np.ndarray,
    min_steps: int,
) -> LanguageModel:
    n_languages, (word_ids, trigrams) = len(languages), _trigrams(vocab)
    lexicons = []
    trigram_weights = np.zeros((n_languages, 1 << _HASH_BITS), np.float32)
    for lang_idx in range(n_languages):
        token_ids = np.concatenate(
            [labels[:0], *(runs[i] for i in np.flatnonzero(labels == lang_idx))]
        )
        word_counts = np.bincount(token_ids, minlength=len(vocab))
        lexicons.append(vocab.filter(word_counts >= _MIN_LEXICON_COUNT))
        trigram_weights[lang_idx] = _compute_trigram_weights(
            np.bincount(trigrams, word_counts[word_ids], 1 << _HASH_BITS)
        )
    weights = np.zeros((n_languages, (1 << _HASH_BITS) + n_languages), np.float32)
    model = LanguageModel(
        languages,
        lexicons,
        weights,
        trigram_weights,
        np.zeros((n_languages, n_languages)),
    )
    if n_languages > 1 and runs:
        _fit(model, vocab, runs, labels, min_steps)
    return model


def _compute_trigram_weights(counts: np.ndarray) -> np.ndarray:
    """Weight the common trigrams so that unseen text in the language has a mean weight of 1.

    The rate of common trigrams in unseen text is a leave-one-out estimate. It is lower for larger
    character sets and smaller samples.
    """
    min_count = max(1, _COMMON_SHARE * counts.sum())
    return (
        (counts >= min_count)
        * (counts.sum() + 1)
        / (counts[counts >= min_count + 1].sum() + 1)
    )


def _count_agreeing_words(
    model: LanguageModel, vocab: pa.Array, runs: Runs, labels: np.ndarray
) -> np.ndarray:
    """Return the expected number of words in each run whose language matches the run's label."""
    counts = []
    for batch in np.array_split(
        np.arange(len(runs)), ceil(len(runs) / _RUNS_PER_STEP[1])
    ):
        vocab_ids, token_ids, run_ids = _splice_runs(runs, batch)
        emissions = model.emissions(
            *model.features(vocab.take(vocab_ids)), len(vocab_ids)
        )
        is_first = np.diff(run_ids, prepend=-1) > 0
        marginals, _ = forward_backward(
            emissions[:, token_ids], model.transitions, is_first
        )
        label_probs = marginals[labels[batch][run_ids], np.arange(len(run_ids))]
        counts.append(np.bincount(run_ids, label_probs))
    return np.concatenate(counts)


def _splice_runs(runs: Runs, batch: np.ndarray) -> tuple[np.ndarray, ...]:
    """Concatenate runs; return their distinct vocabulary IDs and batch-local token and run IDs."""
    tokens = np.concatenate([runs[i] for i in batch])
    run_ids = np.repeat(np.arange(len(batch)), [len(runs[i]) for i in batch])
    return *np.unique(tokens, return_inverse=True), run_ids


def _fit(
    model: LanguageModel,
    vocab: pa.Array,
    runs: Runs,
    labels: np.ndarray,
    min_steps: int,
) -> None:
    """Maximise the conditional likelihood of concatenated runs with AdaGrad for at least one epoch.

    Label noise makes individual updates unstable, so the final weights are averaged over the second
    half of training.
    """
    rng = np.random.default_rng(0)
    one_hot = np.eye(len(model.languages))
    batch_size = np.clip(ceil(len(runs) / _MIN_STEPS), *_RUNS_PER_STEP)
    n_steps = max(min_steps, ceil(len(runs) / batch_size))
    epochs = [
        rng.permutation(len(runs))
        for _ in range(ceil(n_steps * batch_size / len(runs)))
    ]
    weight_grad_sq = np.ones_like(model.weights)
    transition_grad_sq = np.ones_like(model.transitions)
    averaged_weights = np.zeros_like(model.weights)
    for step, batch in enumerate(np.resize(epochs, (n_steps, batch_size))):
        vocab_ids, token_ids, run_ids = _splice_runs(runs, batch)
        targets = one_hot[:, labels[batch][run_ids]]
        word_ids, features = model.features(vocab.take(vocab_ids))
        emissions = model.emissions(word_ids, features, len(vocab_ids))[:, token_ids]
        is_first = np.arange(targets.shape[1]) == 0
        marginals, expected_transitions = forward_backward(
            emissions, model.transitions, is_first
        )

        active_features, feature_idx = np.unique(features, return_inverse=True)
        errors = (np.bincount(token_ids, error) for error in targets - marginals)
        gradient = np.array(
            [np.bincount(feature_idx, error[word_ids]) for error in errors]
        )
        weight_grad_sq[:, active_features] += gradient**2
        update = _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[:, active_features])
        model.weights[:, active_features] += update
        averaged_weights[:, active_features] += update * min(
            1, 2 * (1 - step / n_steps)
        )
        gradient = targets[:, :-1] @ targets[:, 1:].T - expected_transitions
        transition_grad_sq += gradient**2
        model.transitions += _TRANSITION_RATE * gradient / np.sqrt(transition_grad_sq)
    model.weights = averaged_weights
