"""A minimal text classifier in the ONNX export layout, with synthetic weights."""

import json
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

_FLOAT, _INT64 = 1, 7
_INT_ATTRIBUTE, _STRING_ATTRIBUTE = 2, 3


def export_classifier(
    model_dir: Path,
    labels: Sequence[str],
    logits_by_word: Mapping[str, Sequence[float]],
) -> str:
    """Export a model that sums per-word logits; the first vocabulary word has the padding ID."""
    model_dir.mkdir()
    vocabulary = {word: index for index, word in enumerate([*logits_by_word, "[UNK]"])}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "config.json").write_text(
        json.dumps({"id2label": dict(enumerate(labels))})
    )

    embeddings = np.array([*logits_by_word.values(), [0] * len(labels)], dtype="<f4")
    # Define protobuf messages as (field number, value) pairs to avoid depending on `onnx`.
    cast_attribute = [(1, "to"), (3, _FLOAT), (20, _INT_ATTRIBUTE)]
    einsum_attribute = [(1, "equation"), (4, "bt,btc->bc"), (20, _STRING_ATTRIBUTE)]
    dimensions = [(1, size) for size in embeddings.shape]
    graph = [
        (1, [(1, "table"), (1, "input_ids"), (2, "embedded"), (4, "Gather")]),
        (1, [(1, "attention_mask"), (2, "mask"), (4, "Cast"), (5, cast_attribute)]),
        (
            1,
            [
                (1, "mask"),
                (1, "embedded"),
                (2, "logits"),
                (4, "Einsum"),
                (5, einsum_attribute),
            ],
        ),
        (2, "classifier"),
        (5, [*dimensions, (2, _FLOAT), (8, "table"), (9, embeddings.tobytes())]),
        (11, [(1, "input_ids"), (2, [(1, [(1, _INT64)])])]),
        (11, [(1, "attention_mask"), (2, [(1, [(1, _INT64)])])]),
        (12, [(1, "logits"), (2, [(1, [(1, _FLOAT)])])]),
    ]
    (model_dir / "model.onnx").write_bytes(
        _encode_protobuf_value([(1, 8), (7, graph), (8, [(2, 17)])])
    )
    return str(model_dir)


def _encode_protobuf_value(value: int | str | bytes | list) -> bytes:
    if isinstance(value, int):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + _encode_protobuf_value(value >> 7)
        )
    if isinstance(value, list):
        return b"".join(
            _encode_protobuf_field(field_number, content)
            for field_number, content in value
        )
    return value.encode() if isinstance(value, str) else value


def _encode_protobuf_field(field_number: int, value: int | str | bytes | list) -> bytes:
    payload = _encode_protobuf_value(value)
    if isinstance(value, int):
        return _encode_protobuf_value(field_number << 3) + payload
    return (
        _encode_protobuf_value(field_number << 3 | 2)
        + _encode_protobuf_value(len(payload))
        + payload
    )
