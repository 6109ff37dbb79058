"""Vectorised tokenisation of Arrow text batches into NumPy arrays, avoiding per-word loops."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# A task's working memory is a small multiple of this size, or of its longest text if larger.
SLICE_BYTES = 2 << 20

# Words up to this length use vectorised hashing in 8-byte blocks. Longer ones are hashed in a loop.
_SHORT_WORD_BYTES = 48
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def as_texts(column: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """Convert a string column to a single array, replacing nulls with empty strings."""
    texts = column.cast(pa.large_string()).fill_null("")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a large string or binary array."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from data bytes and offsets; the inverse of `to_buffers`."""
    buffers = pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def slice_bounds(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Return index ranges that split values into even slices of at most `size` plus one value."""
    n_slices = int(offsets[-1]) // size + 1
    starts = np.searchsorted(
        offsets[:-1], np.arange(n_slices) * (offsets[-1] / n_slices)
    )
    return pairwise(np.unique(np.append(starts, len(offsets) - 1)).tolist())


def iter_text_slices(
    batches: Iterable[pa.Array], size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts of each batch in order, in slices of about `size` bytes."""
    for texts in map(as_texts, batches):
        for start, end in slice_bounds(to_buffers(texts)[1], size):
            yield texts[start:end]


def is_one_of(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a mask of the bytes in `data` that appear in `byte_values`."""
    table = bytes(byte in byte_values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split `values` at `offsets` into one list per text."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def chained(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the 64-bit hashes of each sequence's left and right parts into one hash."""
    # Mixing constants from the SplitMix64 generator.
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    return mixed


def window_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` items starting at each position, wrapping at the end."""
    if width == 1:
        return items
    half_hashes = window_hashes(items, width // 2)
    combined = chained(half_hashes, np.roll(half_hashes, -(width // 2)))
    return chained(combined, np.roll(items, 1 - width)) if width % 2 else combined


class WordPositions:
    """Sequential word indices for a batch of texts. Text `t` starts at word `first[t]`."""

    def __init__(self, first: np.ndarray):
        self.first, self.per_text = first, np.diff(first)

    def __len__(self) -> int:
        return int(self.first[-1])

    @cached_property
    def text_no(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.per_text), dtype=np.int32), self.per_text)

    @cached_property
    def position(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return (
            np.arange(len(self)) - np.repeat(self.first[:-1], self.per_text)
        ).astype(np.int32)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.per_text.astype(np.int32), self.per_text) - self.position

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        sums = np.bincount(self.text_no, values, len(self.per_text))
        return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64)


class Words(WordPositions):
    """A tokenised batch of texts. Word `i` is `data[starts[i]:ends[i]]`."""

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
    ):
        self.data, self.text_offsets = to_buffers(as_texts(texts))
        self.inside = ~is_one_of(self.data, separators)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.inside[1:] & self.inside[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self.inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.inside & ~continues_word[1:]) + 1
        super().__init__(np.searchsorted(self.starts, self.text_offsets))

    def vocabulary(self) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        words = from_buffers(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def spellings(self) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Like `vocabulary`, but with words lowercased and non-letter characters removed."""
        vocabulary, indices = self.vocabulary()
        lowercased = pc.utf8_lower(vocabulary)
        has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
        letters = pc.replace_substring_regex(
            lowercased.filter(has_non_alpha), r"\PL+", ""
        )
        encoded = pc.replace_with_mask(
            lowercased, has_non_alpha, letters
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()[indices]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = self.ends - self.starts

        def read_block(indices: np.ndarray | slice, offset: int) -> np.ndarray:
            mask = _LOW_BYTE_MASKS.take(lengths[indices] - offset, mode="clip")
            return uint64_view[self.starts[indices] + offset] & mask

        hashes = chained(np.uint64(0), read_block(slice(None), 0))
        pending = np.arange(len(self))
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            pending = pending[lengths[pending] > offset]
            hashes[pending] = chained(hashes[pending], read_block(pending, offset))
        for index in pending[lengths[pending] > _SHORT_WORD_BYTES]:
            hashes[index] = xxhash.xxh3_64_intdigest(
                padded[self.starts[index] : self.ends[index]]
            )
        return chained(hashes, lengths.view(np.uint64))
