"""Batch inference with a pretrained text classifier that was exported to ONNX."""

import json
from collections.abc import Callable, Sequence
from pathlib import PurePosixPath

import numpy as np
from pyspark import SparkFiles
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct
from pyspark.sql.types import ArrayType, DoubleType

from shelfscope.errors import MissingColumnError
from shelfscope.functions.labels import LABELS
from shelfscope.operators.reviews.word_weights import MODEL_WINDOW
from shelfscope.storage.files import (
    copy_file,
    exists,
    join_path,
    read_text,
    require_path,
)
from shelfscope.storage.scratch import create_scratch_folder

BATCH_SIZE = 16
NETWORK_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
CONFIG_FILE = "config.json"

Predictor = Callable[[np.ndarray], np.ndarray]


class LanguageModel:
    """A sequence classifier loaded from a standard ONNX export directory.

    `model.onnx` maps `input_ids`, plus `attention_mask` or `token_type_ids` if required, to logits.
    `tokenizer.json` defines the tokenizer, and `id2label` in `config.json` names the classes.
    Spark copies the files to each executor once, and each Python worker loads them once.
    Executors need the packages `onnxruntime` and `tokenizers`.
    """

    def __init__(
        self, spark: SparkSession, model_dir: str, batch_size: int = BATCH_SIZE
    ):
        for name in (NETWORK_FILE, TOKENIZER_FILE, CONFIG_FILE):
            require_path(
                spark, join_path(model_dir, name), f"the language model's {name}"
            )
        config = json.loads(read_text(spark, join_path(model_dir, CONFIG_FILE)))
        label_to_id = {
            label.lower(): int(index) for index, label in config["id2label"].items()
        }
        self._logit_of = {
            label: label_to_id[label] for label in LABELS if label in label_to_id
        }
        if not self._logit_of:
            raise MissingColumnError(
                f"model {model_dir} names none of the classes {LABELS}"
            )

        self.name = (
            f"{config.get('model_type', 'language model')} ({len(label_to_id)}-class)"
        )
        self.model_id = config.get("_name_or_path") or PurePosixPath(model_dir).name
        loader = _predictor_loader(
            *_distribute_model_files(spark, model_dir, [NETWORK_FILE, TOKENIZER_FILE]),
            max_tokens=min(
                MODEL_WINDOW, config.get("max_position_embeddings", MODEL_WINDOW)
            ),
            pad_id=config.get("pad_token_id") or 0,
        )
        self._predict = predict_batch_udf(
            loader, return_type=ArrayType(DoubleType()), batch_size=batch_size
        )

    @staticmethod
    def is_stored_at(spark: SparkSession, model_dir: str) -> bool:
        """Return True if `model_dir` contains an exported ONNX model."""
        return exists(spark, join_path(model_dir, NETWORK_FILE))

    def with_probabilities(self, reviews: DataFrame) -> DataFrame:
        """Add `probabilities`, truncating inputs to the model's maximum sequence length."""
        label_probs = [
            col("_softmax")[i].alias(label) for label, i in self._logit_of.items()
        ]
        # Each batch is padded to its longest text, so sort by length to minimize padding.
        sorted_reviews = reviews.sortWithinPartitions(length("text"))
        return sorted_reviews.withColumn("_softmax", self._predict("text")).select(
            *reviews.columns, struct(*label_probs).alias("probabilities")
        )


def _distribute_model_files(
    spark: SparkSession, model_dir: str, names: Sequence[str]
) -> list[str]:
    """Distribute files to executors under unique names so that models can share a Spark session."""
    staging_dir = create_scratch_folder(spark, "model")
    unique_names = [f"{PurePosixPath(staging_dir).name}-{name}" for name in names]
    for name, unique_name in zip(names, unique_names):
        staged_path = copy_file(
            spark, join_path(model_dir, name), join_path(staging_dir, unique_name)
        )
        spark.sparkContext.addFile(staged_path)
    return unique_names


def _predictor_loader(
    model_file: str, tokenizer_file: str, max_tokens: int, pad_id: int
) -> Callable[[], Predictor]:
    def load_predictor() -> Predictor:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(SparkFiles.get(tokenizer_file))
        tokenizer.enable_truncation(max_tokens)
        tokenizer.no_padding()
        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs one task per core.
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(SparkFiles.get(model_file), options)
        input_names = [tensor.name for tensor in session.get_inputs()]

        def predict(texts: np.ndarray) -> np.ndarray:
            encodings = [tokenizer.encode(text) for text in texts]
            max_length = max(1, *map(len, encodings))
            for encoding in encodings:
                encoding.pad(max_length, pad_id=pad_id)
            tensors = {
                "input_ids": [encoding.ids for encoding in encodings],
                "attention_mask": [encoding.attention_mask for encoding in encodings],
                "token_type_ids": [encoding.type_ids for encoding in encodings],
            }
            input_feed = {
                name: np.array(tensors[name], dtype=np.int64) for name in input_names
            }
            logits = session.run(None, input_feed)[0].astype(np.float64)
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            return exp_logits / exp_logits.sum(axis=1, keepdims=True)

        return predict

    return load_predictor
