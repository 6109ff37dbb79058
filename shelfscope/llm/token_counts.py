"""Token counting with a persistent cache, so each text is tokenized only once across runs.

Counts are keyed by two SHA-256 digests: the tokenizer version, which selects the cache partition,
and the normalized text. The corpus digests are joined to the cached counts, one text is tokenized
per cache miss, and the new counts are appended to the cache.
"""

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib import metadata

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    to_json,
    unhex,
    xxhash64,
)

from shelfscope.llm.corpus import (
    pack_passthrough_columns,
    tokenizer_path,
    valid_utf8_text,
    unpack_passthrough_columns,
)
from shelfscope.llm.words import iter_text_slices
from shelfscope.operators.core.frames import create_literal_frame
from shelfscope.operators.core.skew import salted_join
from shelfscope.storage.files import exists, join_path
from shelfscope.storage.scratch import materialize, create_scratch_folder

TOKEN_LIMIT = 4096
# Broadcast up to this many missing digests (16 MB), so that only uncached texts are shuffled.
MAX_BROADCAST_MISSES = 500_000

_LIBRARIES = {".model": "sentencepiece", ".json": "tokenizers"}
_COUNTS_SCHEMA = "content BINARY, n_tokens BIGINT"
# Each task produces few counts and every run rereads them, so repartition to avoid small files.
_COUNTS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file and the library that loads it."""

    library: str
    content: bytes

    @property
    def version(self) -> str:
        """A digest of the file contents and the library's name and version."""
        release = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts tokens without special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(processor.encode(text))
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def load_tokenizer(path: str | os.PathLike | None = None) -> TokenizerFile:
    """Load a SentencePiece `.model` file or a `tokenizers` `.json` file; see `tokenizer_path`."""
    path = tokenizer_path(path)
    if path.suffix not in _LIBRARIES:
        raise ValueError(f"{path} is neither a .model nor a .json file")
    return TokenizerFile(_LIBRARIES[path.suffix], path.read_bytes())


class CountCache:
    """Append-only Parquet cache of token counts for one tokenizer version."""

    def __init__(self, spark: SparkSession, folder: str, tokenizer: TokenizerFile):
        self._spark = spark
        self._path = join_path(folder, f"tokenizer={tokenizer.version}")

    def read(self) -> DataFrame:
        """Return `n_tokens` per `content` digest, deduplicating rows written by multiple runs."""
        if not exists(self._spark, self._path):
            return create_literal_frame(self._spark, [], _COUNTS_SCHEMA)
        cached_df = self._spark.read.schema(_COUNTS_SCHEMA).parquet(self._path)
        return cached_df.groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))

    def append(self, counts_df: DataFrame) -> None:
        """Append counts. Rows are independent, so a failed run still leaves a usable cache."""
        counts_df.select("content", "n_tokens").write.mode("append").parquet(self._path)


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str | None = None,
    limit: int = TOKEN_LIMIT,
    max_broadcast_misses: int = MAX_BROADCAST_MISSES,
) -> DataFrame:
    """Count the tokens in each text and write new counts to the cache at `cache_dir`.

    Returns each row without `text`, adding `n_bytes`, `n_tokens`, `over_limit` (more than `limit`
    tokens) and `was_cached` (the count came from an earlier run). Without `cache_dir`, the cache
    is scoped to this call.

    Normalization maps null to an empty string and invalid UTF-8 bytes to the replacement character.
    Case and whitespace are preserved because they affect counts. Each distinct text is tokenized
    once, without truncation. IDs are passed through and may be null. Duplicate rows are preserved,
    empty input produces empty output, and output columns overwrite input columns of the same name.
    """
    spark = docs.sparkSession
    cache = CountCache(
        spark, cache_dir or create_scratch_folder(spark, "token-counts"), tokenizer
    )
    content_hash = unhex(sha2(valid_utf8_text(), 256)).alias("content")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    hashed_df = materialize(
        docs.select(pack_passthrough_columns(), content_hash, n_bytes), "digests"
    )
    cache_keys_df = hashed_df.groupBy("content").agg(F.count("*").alias("n_rows"))
    lookup_df = materialize(
        cache_keys_df.join(cache.read(), "content", "left"), "lookups"
    )

    n_keys, n_hits = lookup_df.agg(F.count("*"), F.count("n_tokens")).first()
    if n_hits < n_keys:
        texts_df = docs.select(content_hash, valid_utf8_text().alias("text"))
        misses_df = lookup_df.filter("n_tokens IS NULL").select("content")
        if n_hits and n_keys - n_hits <= max_broadcast_misses:
            uncached_df = texts_df.join(broadcast(misses_df), "content", "left_semi")
            uncached_df = uncached_df.dropDuplicates(["content"])
        else:
            # Deduplicate first: each task shuffles one copy of a text, which avoids hot keys.
            uncached_df = texts_df.dropDuplicates(["content"]).join(
                misses_df, "content"
            )
        new_counts_df = uncached_df.select(
            "content", _make_token_counter(tokenizer)("text").alias("n_tokens")
        )
        n_cores = spark.sparkContext.defaultParallelism
        cache.append(
            new_counts_df.repartition(
                max(n_cores, (n_keys - n_hits) // _COUNTS_PER_FILE)
            )
        )

    was_cached = col("n_tokens").isNotNull().alias("was_cached")
    counts_df = lookup_df.select("content", "n_rows", was_cached).join(
        cache.read(), "content"
    )
    result_df = salted_join(
        hashed_df.withColumn("lot", xxhash64(to_json("carried"))),
        materialize(counts_df, "counts"),
        "content",
        ["lot"],
        key_count="n_rows",
    ).withColumn("over_limit", col("n_tokens") > limit)
    return unpack_passthrough_columns(
        result_df, ["n_bytes", "n_tokens", "over_limit", "was_cached"]
    )


def _make_token_counter(tokenizer: TokenizerFile):
    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_fn = tokenizer.counter()
        for texts in iter_text_slices(batches):
            yield pa.array(map(count_fn, texts.to_pylist()), pa.int64())

    return count
