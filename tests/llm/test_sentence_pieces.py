"""Tests for encoding and decoding, using the SentencePiece library as the reference."""

import random

import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from shelfscope.errors import MissingInputError
from shelfscope.llm.corpus import read_documents, tokenizer_path
from shelfscope.llm.sentence_pieces import (
    decode_documents,
    encode_and_verify,
    encode_documents,
    load_piece_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_corpus_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import rows


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


def _assert_matches_sentencepiece(docs_df, model_path):
    reference = sentencepiece.SentencePieceProcessor(str(model_path))
    model = load_piece_model(model_path)
    decoded_df = decode_documents(
        encode_documents(docs_df, model), model, into="decoded"
    )
    actual = rows(decoded_df, "text", "token_ids", "n_tokens", "decoded")
    verified = rows(
        encode_and_verify(docs_df, model), "text", "token_ids", "n_tokens", "round_trip"
    )
    assert verified == [(*row[:3], row[3] == (row[0] or "")) for row in actual]
    for text, ids, n_tokens, decoded in actual:
        assert ids == reference.encode(text or "")
        assert (n_tokens, decoded) == (len(ids), reference.decode(ids))


def test_bpe_model_matches_sentencepiece(spark, sample_dir):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aaeint  \n=-é漢😀", k=200)) for _ in range(200)
    ]
    docs_df = make_corpus_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *random_texts,
            " " * 50 + "x",
            generate_text(0, 100_000, "жи"),
        ],
    )
    docs_df = docs_df.select("text").union(
        read_documents(spark, sample_dir).select("text")
    )
    _assert_matches_sentencepiece(docs_df, tokenizer_path(None))


@pytest.mark.parametrize("tidies_spaces", [False, True])
def test_unigram_model_matches_sentencepiece(spark, tmp_path, tidies_spaces):
    # Synthetic model with random scores, pieces that span words, and no byte fallback.
    rng, proto = random.Random(1), ModelProto()
    proto.normalizer_spec.remove_extra_whitespaces = tidies_spaces
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    multichar_pieces = (
        "".join(rng.sample("abcd▁", k=rng.randint(2, 4))) for _ in range(60)
    )
    for piece in sorted({*"abc▁", *multichar_pieces}):
        proto.pieces.add(piece=piece, score=-rng.randrange(1024, 8192) / 1024)
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    texts = ["".join(rng.choices("aabbccd  ?", k=length)) for length in range(80)]
    _assert_matches_sentencepiece(
        make_corpus_df(spark, texts), tmp_path / "unigram.model"
    )


def test_breaks_segmentation_ties_by_longest_last_piece(spark, tmp_path):
    # Synthetic model in which every segmentation of a text has the same score.
    pieces = ["▁", "a", "aa", "aaa"]
    proto = ModelProto()
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece in pieces:
        proto.pieces.add(piece=piece, score=-len(piece))
    (tmp_path / "ties.model").write_bytes(proto.SerializeToString())
    docs_df = make_corpus_df(spark, ["aa", "aaaa", "aaaaaaaa"])
    encoded_df = encode_documents(docs_df, load_piece_model(tmp_path / "ties.model"))
    segmentations = [
        [pieces[token_id - 1] for token_id in ids]
        for _, ids in rows(encoded_df, "text", "token_ids")
    ]
    assert list(map("|".join, segmentations)) == ["▁|aa", "▁|a|aaa", "▁|aa|aaa|aaa"]


def test_round_trip_preserves_text(spark, model):
    texts = [*EDGE_CASE_TEXTS * 2, "▁ a▁b", "<s></s><unk><0x41>"]
    encoded_df = encode_documents(
        with_clashing_columns(make_corpus_df(spark, texts)), model
    )
    decoded_df = decode_documents(encoded_df.drop("text"), model)
    assert rows(decoded_df, "doc_id", "text") == [
        (doc_id, text or "") for doc_id, text in enumerate(texts)
    ]
    assert_input_columns_preserved(decoded_df, "token_ids")


def test_decode_handles_null_and_invalid_token_ids(spark, model):
    word_id = model.ids[" word"]
    lead_byte_id = model.byte_ids[0xC3]
    sequences = [
        None,
        [],
        [1, word_id, None, word_id, 2],
        [lead_byte_id],
        [word_id, 99_999, -1],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(sequences)), "no INT, token_ids ARRAY<INT>"
    )
    assert [
        text for _, text in rows(decode_documents(encoded_df, model), "no", "text")
    ] == [
        "",
        "",
        "word word",
        "\ufffd",
        "word ⁇  ⁇ ",
    ]


def test_missing_model_raises(tmp_path):
    with pytest.raises(MissingInputError):
        load_piece_model(tmp_path / "absent.model")
