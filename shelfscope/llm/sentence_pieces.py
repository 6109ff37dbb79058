"""Encode text to SentencePiece token IDs and decode token IDs back to text.

An Aho-Corasick automaton built from the vocabulary scans each text once. Its output links yield all
pieces that end at a position, and each match updates the best score at that position (Viterbi).

Unigram scores are log probabilities, so the highest-scoring path is the encoding. BPE scores only
rank merges, so a piece may follow another only if applying the merges preserves that pair. Exactly
one path satisfies this constraint at every boundary, and it is the standard BPE encoding.
"""

import os
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from heapq import merge
from itertools import pairwise
from math import inf
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, size
from sentencepiece import sentencepiece_model_pb2

from shelfscope.llm.corpus import (
    tokenizer_path,
    valid_utf8_text,
    with_struct_fields,
    with_computed_column,
)
from shelfscope.llm.words import (
    from_buffers,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
    slice_bounds,
    iter_text_slices,
    to_buffers,
)

# SentencePiece's space marker, and the penalty subtracted from the minimum score for unknowns.
_SPACE_MARK, _UNKNOWN_PENALTY = "▁", 10.0
_CONTINUATION_BYTES = slice(0x80, 0xC0)
# A task clears its caches once they cover this many characters (about 70 MB).
_MAX_CACHED_CHARACTERS = 4_000_000
_IDS_PER_SLICE = 1 << 19


@dataclass
class PieceModel:
    """A SentencePiece vocabulary: pieces by text, byte pieces by value, and decoded bytes by ID."""

    is_bpe: bool
    prefix: str
    normalizing_model: bytes | None
    ids: dict[str, int] = field(default_factory=dict)
    scores: dict[str, float] = field(default_factory=dict)
    byte_ids: dict[int, int] = field(default_factory=dict)
    unknown_id: int = 0
    spellings: list[bytes] = field(default_factory=list)


def load_piece_model(path: str | os.PathLike | None = None) -> PieceModel:
    """Load a unigram or BPE `.model` file. See `tokenizer_path` for path resolution."""
    path = tokenizer_path(path)
    proto = sentencepiece_model_pb2.ModelProto.FromString(path.read_bytes())
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    types = proto.SentencePiece
    if (
        trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
        or trainer.treat_whitespace_as_suffix
        or any(
            piece.type in (types.USER_DEFINED, types.UNUSED) for piece in proto.pieces
        )
    ):
        raise ValueError(f"{path} is not a plain unigram or BPE model")

    needs_normalization = (
        normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
    )
    model = PieceModel(
        is_bpe=trainer.model_type == trainer.BPE,
        prefix=" " if normalizer.add_dummy_prefix else "",
        normalizing_model=proto.SerializeToString() if needs_normalization else None,
    )
    for token_id, piece in enumerate(proto.pieces):
        text = piece.piece.replace(_SPACE_MARK, " ")
        token_bytes = b""
        if piece.type == types.NORMAL:
            model.ids[text], model.scores[text], token_bytes = (
                token_id,
                piece.score,
                text.encode(),
            )
        elif piece.type == types.BYTE:
            token_bytes = bytes.fromhex(text[3:5])
            model.byte_ids[token_bytes[0]] = token_id
        elif piece.type == types.UNKNOWN:
            model.unknown_id, token_bytes = token_id, trainer.unk_surface.encode()
        model.spellings.append(token_bytes)
    return model


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add `token_ids` and `n_tokens` columns, without BOS or EOS tokens.

    Out-of-vocabulary characters fall back to byte pieces, or to the unknown ID if the model has
    none. This includes a literal U+2581, which therefore survives a round trip. Null or empty text
    produces no tokens. Ties between paths are broken by the longest final piece. Rows are encoded
    independently, so other nulls, duplicate rows and empty DataFrames need no special handling.
    Output columns overwrite input columns of the same name.
    """

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Encoder(model).encode, iter_text_slices(batches))

    encoded_df = with_computed_column(docs, "token_ids", encode(valid_utf8_text()))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


def decode_documents(
    encoded_df: DataFrame, model: PieceModel, into: str = "text"
) -> DataFrame:
    """Decode `token_ids` and store the text in the column named by `into`.

    Null IDs, null lists and control tokens produce no text. Out-of-range IDs decode as the unknown
    token, and invalid UTF-8 bytes become the replacement character.
    """

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for id_lists in batches:
            for start, end in slice_bounds(_list_offsets(id_lists), _IDS_PER_SLICE):
                yield decoder.decode(id_lists[start:end])

    return encoded_df.withColumn(
        into, make_valid_utf8(decode(col("token_ids")).cast("string"))
    )


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode like `encode_documents`, and add `round_trip`: whether decoding restores the text.

    Encoding and decoding share one Python worker, which uses half the memory of chaining them.
    """

    @arrow_udf("STRUCT<token_ids: ARRAY<INT>, n_tokens: BIGINT, round_trip: BOOLEAN>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model)
        decoder = _Decoder(model)
        for texts in iter_text_slices(batches):
            ids = encoder.encode(texts)
            is_lossless = pc.equal(decoder.decode(ids), texts.cast(pa.binary()))
            n_tokens = ids.value_lengths().cast(pa.int64())
            yield to_struct_array(
                token_ids=ids, n_tokens=n_tokens, round_trip=is_lossless
            )

    return with_struct_fields(
        docs, encode(valid_utf8_text()), ["token_ids", "n_tokens", "round_trip"]
    )


class _Decoder:
    """Per-task decoder backed by a lookup table from token ID to bytes."""

    def __init__(self, model: PieceModel):
        self.spellings = pa.array(model.spellings, pa.large_binary())
        self.unknown_id = np.int32(model.unknown_id)
        self.prefix = model.prefix

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of IDs to bytes, stripping the prefix space added during encoding."""
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.spellings)))
        data, offsets = to_buffers(
            self.spellings.take(pc.if_else(in_vocab, ids, self.unknown_id))
        )
        decoded = from_buffers(data, offsets[_list_offsets(id_lists)]).cast(pa.binary())
        unprefixed = pc.binary_replace_slice(decoded, 0, len(self.prefix), "")
        return pc.if_else(pc.starts_with(decoded, self.prefix), unprefixed, decoded)


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


class _Encoder:
    """Per-task encoder with an automaton and bounded caches of segments and piece pairs."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.automaton = ahocorasick.Automaton()
        # Whether each pair of adjacent bytes can occur within a single piece or character.
        self.is_spanned = np.zeros((256, 256), bool)
        for piece, score in model.scores.items():
            self.automaton.add_word(
                piece, (piece, len(piece), -1.0 if model.is_bpe else score, {})
            )
            for byte_pair in pairwise(piece.encode()):
                self.is_spanned[byte_pair] = True
        self.is_spanned[:, _CONTINUATION_BYTES] = True
        self.automaton.make_automaton()
        self.unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        self.normalizer = (
            model.normalizing_model
            and sentencepiece.SentencePieceProcessor(
                model_proto=model.normalizing_model
            )
        )
        self.known_ids: dict[str, bytes] = {}
        self.n_remembered = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at boundaries no piece can span, and encode each distinct segment once."""
        data, text_offsets = to_buffers(self.normalized(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.is_spanned[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = from_buffers(data, boundaries).dictionary_encode()
        encodings = self.encodings(segments.dictionary.to_numpy(zero_copy_only=False))
        ids, offsets = to_buffers(
            pa.array(encodings, pa.large_binary()).take(segments.indices)
        )
        ids = ids.view(np.int32)
        offsets = offsets[boundaries.searchsorted(text_offsets)] // 4

        # Collapse consecutive unknown characters into a single token.
        unknown_indices = np.flatnonzero(ids == self.model.unknown_id)
        to_drop = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        return to_list_array(
            offsets - to_drop.searchsorted(offsets), np.delete(ids, to_drop)
        )

    def encodings(self, segments: Sequence[str]) -> list[bytes]:
        """Encode each segment with `ids_of`, using cached results where available."""
        if self.n_remembered > _MAX_CACHED_CHARACTERS:
            self.known_ids, self.n_remembered = {}, 0
            for *_, can_follow in self.automaton.values():
                can_follow.clear()
        encoded = list(map(self.known_ids.get, segments))
        for i, segment in enumerate(segments):
            if encoded[i] is None:
                encoded[i] = self.known_ids[segment] = self.ids_of(segment)
                self.n_remembered += len(segment)
        return encoded

    def normalized(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization rules and dummy prefix to the texts."""
        if self.normalizer:
            escaped = map(self.normalizer.normalize, texts.to_pylist())
            return pa.array(
                [text.replace(_SPACE_MARK, " ") for text in escaped], pa.large_string()
            )
        prefixed = [text and self.model.prefix + text for text in texts.to_pylist()]
        return pa.array(prefixed, pa.large_string())

    def ids_of(self, text: str) -> bytes:
        """Return the token IDs of the best path, packed as 32-bit integers."""
        model, ids = self.model, array("i")
        for piece in self.best_path(text):
            if piece in model.ids:
                ids.append(model.ids[piece])
            elif model.byte_ids:
                ids.extend(model.byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(model.unknown_id)
        return ids.tobytes()

    def best_path(self, text: str) -> list[str]:
        """Return the Viterbi segmentation, with out-of-vocabulary characters as separate pieces."""
        matches = self.automaton.iter(text)
        vocab = self.model.scores
        is_bpe = self.model.is_bpe
        if not vocab.keys() >= set(text):
            oov_chars = ((i, c) for i, c in enumerate(text) if c not in vocab)
            oov_matches = ((i, (c, 1, self.unknown_score, {})) for i, c in oov_chars)
            matches = merge(matches, oov_matches, key=itemgetter(0))
        best_scores = [0.0] + [-inf] * len(text)
        last_pieces = [""] * (len(text) + 1)
        for end, (piece, length, score, can_follow) in matches:
            end += 1
            score += best_scores[end - length]
            if score <= best_scores[end]:
                continue
            prev_piece = last_pieces[end - length]
            if is_bpe and prev_piece not in can_follow:
                can_follow[prev_piece] = self.stay_apart(prev_piece, piece)
                self.n_remembered += length
            if not is_bpe or can_follow[prev_piece]:
                best_scores[end], last_pieces[end] = score, piece
        path, end = [], len(text)
        while end:
            path.append(last_pieces[end])
            end -= len(last_pieces[end])
        return path[::-1]

    def stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE merging of `left + right` produces exactly these two pieces."""
        parts = list(left + right)
        get_rank = self.model.scores.get
        ranks = [get_rank(a + b, -inf) for a, b in pairwise(parts)]
        while ranks and (best_rank := max(ranks)) > -inf:
            i = ranks.index(best_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], -inf)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], -inf)
        return parts == ([left, right] if left else [right])
