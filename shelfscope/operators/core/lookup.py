"""Lookups of multiple keys per row against a word list or rule table."""

import json
import zlib

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    crc32,
    explode,
    flatten,
    from_json,
    get,
    lit,
    pmod,
    sha2,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    unhex,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from shelfscope.operators.core.skew import salted_join, row_hash

MAX_INLINE_ROWS = 10_000
MAX_INLINE_CHARACTERS = 2_000_000
# Most lookups miss in a table this small, and a set membership test rejects them much faster
# than a bucket lookup.
_MAX_PREFILTER_KEYS = 1000


class Lookup:
    """Matches each row's keys against the string column `key` of a lookup table.

    The table size is checked once. A small table is inlined in the query as a literal, which
    avoids a shuffle. It is split into hash buckets because Spark scans map literals linearly.
    Larger tables fall back to a join, with the same result.
    """

    def __init__(
        self, table: DataFrame, key: str, max_inline_rows: int = MAX_INLINE_ROWS
    ):
        value_cols = [name for name in table.columns if name != key]
        entries = table.select(
            col(key).alias("_key"), struct(*value_cols).alias("_entry")
        )
        self._entries = entries.filter("_key IS NOT NULL")
        first_rows = self._entries.select("_key", to_json("_entry")).take(
            max_inline_rows + 1
        )
        self._buckets = (
            self._inline_buckets(first_rows)
            if len(first_rows) <= max_inline_rows
            else None
        )
        self._inline_keys = sorted({key for key, _ in first_rows})

    @property
    def is_inline(self) -> bool:
        """Whether the table is inlined, so lookups do not require a join."""
        return self._buckets is not None

    def attach(self, df: DataFrame, keys: Column, alias: str) -> DataFrame:
        """Add an array column `alias` with the entries matching `keys`, in no guaranteed order.

        Each entry is a struct of the table's non-key columns. Duplicate keys produce duplicate
        entries. `df` does not need an ID column and may contain duplicate rows.
        """
        keys = coalesce(keys, array())
        if self.is_inline:
            if len(self._inline_keys) <= _MAX_PREFILTER_KEYS:
                keys = F.filter(keys, lambda key: key.isin(self._inline_keys))
            return df.withColumn(alias, flatten(transform(keys, self._inline_entries)))

        # Identical key arrays match the same entries, so their hash can serve as the join key.
        keyed_df = df.withColumn("_list", unhex(sha2(to_json(keys), 256)))
        key_arrays = keyed_df.select("_list", keys.alias("_keys")).distinct()
        exploded_keys = key_arrays.select("_list", explode("_keys").alias("_key"))
        matches = (
            salted_join(exploded_keys, self._entries, "_key", ["_list"])
            .groupBy("_list")
            .agg(collect_list("_entry").alias(alias))
        )
        keyed_df = keyed_df.withColumn("_lot", row_hash())
        joined = salted_join(keyed_df, matches, "_list", ["_lot"], "left")
        return joined.select(*df.columns, coalesce(alias, array()).alias(alias))

    def _inline_entries(self, key: Column) -> Column:
        bucket = get(self._buckets, pmod(crc32(key), size(self._buckets)).cast("int"))
        return coalesce(try_element_at(bucket, key), array())

    def _inline_buckets(self, entries: list[Row]) -> Column | None:
        buckets: list[dict[str, list]] = [{} for _ in range(len(entries) + 1)]
        for key, entry in entries:
            bucket = buckets[zlib.crc32(key.encode()) % len(buckets)]
            bucket.setdefault(key, []).append(json.loads(entry))
        buckets_json = json.dumps(buckets, ensure_ascii=False, separators=(",", ":"))
        if len(buckets_json) > MAX_INLINE_CHARACTERS:
            return None
        entry_type = self._entries.schema["_entry"].dataType
        return from_json(
            lit(buckets_json), ArrayType(MapType(StringType(), ArrayType(entry_type)))
        )
