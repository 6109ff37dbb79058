"""Explode a bundle of texts into rows of hashed n-grams for Spark to partition and join."""

from collections.abc import Iterator
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscope.llm.words import (
    WordPositions,
    Words,
    chained,
    from_buffers,
    to_list_array,
    lengths_to_offsets,
    slice_bounds,
    to_buffers,
)

HASH_BYTES = 8
# Texts are split into segments so that a set of word positions fits in one BIGINT bitmask.
SEGMENT_WORDS = 64
COUNTS_SCHEMA = "n INT, ngram BIGINT, n_places BIGINT, total BIGINT"
OCCURRENCE_SCHEMA = """
    part INT, ngram ARRAY<BIGINT>, doc_no ARRAY<BIGINT>, place ARRAY<INT>, own ARRAY<INT>,
    power ARRAY<TINYINT>"""
TOTAL_SCHEMA = "part INT, ngram ARRAY<BIGINT>, total ARRAY<BIGINT>"

_MIN_RECURRENCES = 4
_RUN_LENGTH = 1024
# Sized so that a slice's arrays fit in the CPU cache.
_SLICE_WORDS = 32_768


def word_hashes(texts: pa.Array) -> pa.Array:
    """Pack each text's word hashes into one binary value, used as a bundle's `digest` column."""
    words = Words(texts)
    hashes = from_buffers(words.hashes().view(np.uint8), words.first * HASH_BYTES)
    return hashes.view(pa.large_binary()).cast(pa.binary())


def recurring_ngrams(bundle: pa.Table, order: int) -> pa.Table:
    """Count n-grams that occur at least `_MIN_RECURRENCES` times in a bundle, as `n_places`."""
    slices = [texts for _, texts in _HashedTexts(bundle).slices()]
    count_tables = []
    for n in range(1, order + 1):
        ngrams = np.concatenate([texts.ngrams(n)[1] for texts in slices])
        ngrams.sort()
        shifted = ngrams[_MIN_RECURRENCES - 1 :]
        keys, counts = np.unique(
            shifted[shifted == ngrams[: len(shifted)]], return_counts=True
        )
        count_tables.append(
            pa.table({"ngram": keys, "n_places": counts + _MIN_RECURRENCES - 1})
        )
    return pa.concat_tables(count_tables)


def tally_listed(bundle: pa.Table, order: int, listed: pa.Array) -> pa.Table:
    """Count a bundle's `listed` n-grams in all texts (`n_places`) and training texts (`total`)."""
    slices = [texts for _, texts in _HashedTexts(bundle).slices()]
    index = _HashIndex(listed)
    count_tables = []
    for n in range(1, order + 1):
        all_indices, training_indices = [], []
        for texts in slices:
            ends, ngrams = texts.ngrams(n)
            positions, is_listed = index.find(ngrams)
            hits = np.flatnonzero(is_listed)
            all_indices.append(positions[hits])
            training_indices.append(all_indices[-1][texts.is_counted[ends[hits]]])
        n_occurrences, total = (
            np.bincount(np.concatenate(indices), minlength=len(listed))
            for indices in (all_indices, training_indices)
        )
        lengths = np.full(len(listed), n, np.int32)
        counts = pa.table(
            {"n": lengths, "ngram": listed, "n_places": n_occurrences, "total": total}
        )
        count_tables.append(counts.filter(n_occurrences > 0))
    return pa.concat_tables(count_tables)


def occurrences(
    bundle: pa.Table,
    matches: pa.Table | None = None,
    *,
    n: int,
    listed: pa.Array,
    hash_range: tuple[int, int] | None,
    n_parts: int = 1,
) -> pa.Table:
    """Return occurrences of `listed` n-grams or, given a `hash_range`, of unlisted ones in it.

    `hash_range` is (range index, number of ranges). `own` is the text's own contribution to the
    n-gram's count. `power` is that count's exponent in the text's likelihood: 1 if no longer n-gram
    in `matches` ends at the word, minus 1 if the n-gram is the context of the next word's match. It
    is null if neither applies; listed n-grams are then dropped, as they have already been counted.

    Each row is a batch of n-grams that hash to the same `part` of `n_parts`, as parallel arrays.
    """
    all_texts = _HashedTexts(bundle)
    index = _HashIndex(listed)
    tables = []
    all_match_lengths = all_texts.match_lengths(matches)
    for word_offset, texts in all_texts.slices():
        ends, ngrams = texts.ngrams(n)
        if hash_range:
            in_range = np.flatnonzero(
                _hash_to_bucket(ngrams, hash_range[1]) == hash_range[0]
            )
            ends, ngrams = ends[in_range], ngrams[in_range]
        _, is_listed = index.find(ngrams)
        selected = np.flatnonzero(~is_listed if hash_range else is_listed)
        ends, ngrams = ends[selected], ngrams[selected]

        text_idx = texts.text_no[ends]
        match_lengths = all_match_lengths[word_offset:]
        text_ngram_keys = pa.array(
            chained(ngrams.view(np.uint64), text_idx.astype(np.uint64))
        )
        group_ids = text_ngram_keys.dictionary_encode().indices.to_numpy()
        is_unmatched = match_lengths[ends] == 0
        is_context = match_lengths[ends + 1] == n + 1
        columns = {
            "ngram": ngrams,
            "doc_no": texts.doc_nos.take(text_idx),
            "place": (ends - texts.first.take(text_idx)).astype(np.int32),
            "own": np.bincount(group_ids).astype(np.int32).take(group_ids)
            * texts.is_counted[ends],
            "power": pa.array(
                is_unmatched.astype(np.int8) - is_context,
                mask=~(is_unmatched | is_context),
            ),
        }
        tables.append(
            pa.table(columns) if hash_range else pa.table(columns).drop_null()
        )
    return _pack_into_runs(pa.concat_tables(tables), n_parts)


def totals(part: pa.Table) -> pa.Table:
    """Return the `total` in training texts of each n-gram repeated in a partition of `occurrences`.

    N-grams that occur only once are skipped, since no other text can look them up.
    """
    ngrams, own_counts = (
        pc.list_flatten(part[name]).to_numpy() for name in ("ngram", "own")
    )
    keys, counts = np.unique(ngrams, return_counts=True)
    repeated = np.flatnonzero(counts > 1)
    excluded = np.sort(ngrams[own_counts == 0])
    keys = keys[repeated]
    n_excluded = excluded.searchsorted(keys, "right") - excluded.searchsorted(keys)
    batches = _pack_into_runs(
        pa.table({"ngram": keys, "total": counts[repeated] - n_excluded}), 1
    )
    return batches.set_column(0, "part", pa.repeat(part["part"][0], len(batches)))


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map the low 32 bits of each hash to one of `n_buckets` equal-width buckets."""
    return (hashes & 0xFFFFFFFF) * n_buckets >> 32


def _pack_into_runs(table: pa.Table, n_parts: int) -> pa.Table:
    part = _hash_to_bucket(table["ngram"].to_numpy() >> 32, n_parts).astype(
        np.min_scalar_type(n_parts)
    )
    if n_parts > 1:
        sort_indices = np.argsort(part, kind="stable")
        table, part = table.take(sort_indices), part[sort_indices]
    offsets = np.union1d(
        lengths_to_offsets(np.bincount(part)), np.arange(0, len(part), _RUN_LENGTH)
    )
    arrays = {
        name: to_list_array(offsets, table[name].combine_chunks())
        for name in table.column_names
    }
    return pa.table({"part": part[offsets[:-1]].astype(np.int32), **arrays})


class _HashIndex:
    """Index over sorted, uniformly distributed hashes that uses their top bits to start a scan."""

    def __init__(self, hashes: pa.Array):
        self._n_bits = len(hashes).bit_length() + 1
        self._hashes = np.append(hashes.to_numpy(), np.iinfo(np.int64).max)
        slot_sizes = np.bincount(
            self._slots(self._hashes[:-1]), minlength=1 << self._n_bits
        )
        self._starts = lengths_to_offsets(slot_sizes).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's insertion position and whether it is present in the index."""
        positions = self._starts[self._slots(keys)].astype(np.intp)
        pending = np.flatnonzero(self._hashes[positions] < keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < keys[pending]]
        return positions, (self._hashes[positions] == keys) & (
            positions < len(self._hashes) - 1
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - self._n_bits) + (1 << self._n_bits - 1)


class _HashedTexts(WordPositions):
    """The word hashes of a bundle with the columns `doc_no`, `digest` and `counted`."""

    def __init__(self, bundle: pa.Table):
        data, offsets = to_buffers(
            bundle["digest"].cast(pa.large_binary()).combine_chunks()
        )
        super().__init__(offsets // HASH_BYTES)
        self.hashes = data.view(np.uint64)
        self.doc_nos = bundle["doc_no"].combine_chunks()
        self.is_counted = np.repeat(bundle["counted"].to_numpy(), self.per_text)
        self._bundle = bundle

    def slices(self) -> Iterator[tuple[int, Self]]:
        """Yield (first word offset, slice) pairs, splitting only at text boundaries."""
        for start, end in slice_bounds(self.first, _SLICE_WORDS):
            yield self.first[start], type(self)(self._bundle[start:end])

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and hashes of all n-grams of length `n`."""
        ngrams = self.hashes
        has_full_context = np.ones(len(self), bool)
        for offset in range(n - 1):
            ngrams = chained(np.roll(ngrams, 1), self.hashes)
            has_full_context[self.first[:-1][self.per_text > offset] + offset] = False
        return np.flatnonzero(has_full_context), ngrams[has_full_context].view(np.int64)

    def match_lengths(self, matches: pa.Table | None) -> np.ndarray:
        """Return each word's matched n-gram length (0 if unmatched), plus a trailing 0 sentinel."""
        lengths = np.zeros(len(self) + 1, np.int32)
        if matches:
            text_idx = pc.index_in(matches["doc_no"], self.doc_nos).to_numpy()
            starts = (
                self.first[text_idx] + matches["stretch"].to_numpy() * SEGMENT_WORDS
            )
            bitmasks = matches["words"].to_numpy().astype("<i8").view(np.uint8)
            set_bits = np.flatnonzero(
                np.unpackbits(bitmasks, bitorder="little").view(bool)
            )
            row = set_bits // SEGMENT_WORDS
            lengths[starts[row] + set_bits - row * SEGMENT_WORDS] = matches[
                "n"
            ].to_numpy()[row]
        return lengths
