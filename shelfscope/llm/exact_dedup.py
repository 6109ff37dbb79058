"""Exact deduplication by recipes of content-defined chunks, in built-in functions only.

A text is cut where its own content says so, and its recipe lists the identifiers of its chunks in
order. An identifier is a digest and a variant number. Chunks are compared byte for byte, and those
that differ under one digest get different variants, so equal recipes prove equal texts.

Chunks cross the network once for that comparison, and repeated ones only once per task. Documents
are then grouped and joined as recipes, which are a few percent of their size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lit,
    map_from_entries,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from shelfscope.llm.corpus import (
    document_key,
    filter_documents_by_key,
    collapse_whitespace,
    text_or_empty,
    with_computed_column,
)
from shelfscope.operators.core.skew import salted_join
from shelfscope.storage.scratch import materialize

# Everything up to and including the next full stop, but at most 2,048 characters.
_SENTENCE_PATTERN = r"(?s)[^.。]{0,2047}."
_SENTENCES_PER_CHUNK = 12


def find_exact_duplicates(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Group the documents whose texts are equal once each run of white space is one space.

    Returns a row per input row: `doc_id`, `keep_id` (the group's smallest id), `group_size`, `kept`
    and the `text_sha256` of the normalised text. `digest_bits` does not change the result.

    Null and empty texts are equal. A null id stays only if its group has no other. Rows that repeat
    both id and text all count, and share their verdict. An empty table stays empty, and other
    columns are ignored.
    """
    return _group_duplicates(docs, digest_bits).select(
        col("key.doc_id").alias("doc_id"),
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("key") == col("keeper")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """One unchanged row of each group of `find_exact_duplicates`, even of repeated rows."""
    return filter_documents_by_key(
        docs, _group_duplicates(docs, digest_bits).filter("key = keeper")
    )


def chunk_documents(docs: DataFrame) -> DataFrame:
    """Each document's `key`, and the `text_sha256` and `chunks` of its normalised text.

    A chunk ends after each sentence whose hash says so, so an edit moves only nearby cuts.
    """
    sentences = col("sentences")
    cuts = col("cuts")

    def is_cut(n_before: Column) -> Column:
        is_drawn = xxhash64(get(sentences, n_before - 1)) % _SENTENCES_PER_CHUNK == 0
        return (n_before == 0) | (n_before == size(sentences)) | is_drawn

    def chunk(end: Column, index: Column) -> Column:
        return array_join(F.slice(sentences, cuts[index] + 1, end - cuts[index]), "")

    rows = docs.select(document_key().alias("key"), "text")
    rows = with_computed_column(rows, "text", collapse_whitespace(text_or_empty()))
    rows = with_computed_column(
        rows, "sentences", regexp_extract_all("text", lit(_SENTENCE_PATTERN), 0)
    )
    rows = with_computed_column(
        rows, "cuts", F.filter(sequence(lit(0), size(sentences)), is_cut)
    )
    chunks = transform(F.slice(cuts, 2, size(cuts) - 1), chunk)
    return rows.select(
        "key", sha2("text", 256).alias("text_sha256"), chunks.alias("chunks")
    )


def _group_duplicates(docs: DataFrame, digest_bits: int) -> DataFrame:
    recipes = materialize(
        _build_chunk_recipes(chunk_documents(docs), digest_bits), "recipes"
    )
    groups = (
        recipes.groupBy("recipe")
        .agg(F.min("key").alias("keeper"), count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    members = salted_join(
        recipes,
        materialize(groups, "groups"),
        "recipe",
        ["key"],
        "left",
        key_count="group_size",
    )
    return members.withColumns(
        {
            "keeper": coalesce("keeper", "key"),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def _build_chunk_recipes(texts: DataFrame, digest_bits: int) -> DataFrame:
    def digest(chunk: Column) -> Column:
        return shiftrightunsigned(xxhash64(chunk), 64 - digest_bits).alias("digest")

    def identifier(chunk: Column, place: Column) -> Column:
        variant = coalesce(try_element_at("variants", place), lit(0))
        return struct(digest(chunk), variant.alias("variant"))

    uses = texts.select(
        "key", posexplode_outer("chunks").alias("place", "chunk")
    ).dropna()
    uses = uses.withColumn("digest", digest(col("chunk")))
    dictionary = uses.select("digest", "chunk").distinct()
    ambiguous = materialize(
        dictionary.groupBy("digest").count().filter("count > 1"), "digests"
    )
    if ambiguous.isEmpty():
        texts = texts.withColumn("variants", lit(None).cast("MAP<INT, INT>"))
    else:
        colliding = dictionary.join(ambiguous, "digest", "left_semi")
        texts = texts.join(_resolve_digest_collisions(uses, colliding), "key", "left")
    return texts.select(
        "key", "text_sha256", transform("chunks", identifier).alias("recipe")
    )


def _resolve_digest_collisions(uses: DataFrame, colliding: DataFrame) -> DataFrame:
    """Number the different chunks of each digest, and list them by document and place."""
    variant = row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    numbered = materialize(
        colliding.select("chunk", variant.alias("variant")), "variants"
    )
    found = salted_join(uses, numbered, "chunk", ["key", "place"])
    variants = map_from_entries(collect_set(struct("place", "variant")))
    return found.groupBy("key").agg(variants.alias("variants"))
