"""Salted equi-joins that mitigate data skew by distributing hot keys across tasks."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr, struct, to_json, xxhash64

from shelfscope.operators.core.frames import unique_column_name

ROWS_PER_SALT_BUCKET = 10_000
# At these limits, no salt bucket or unsalted key holds much more than 1/10,000 of the rows.
MAX_SALT_BUCKETS = 10_000
MAX_HOT_KEYS = 10_000


def salted_join(
    df: DataFrame,
    other: DataFrame,
    on: str,
    spread_by: Sequence[str],
    how: str = "inner",
    key_count: str | None = None,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
    hash_other: bool = False,
) -> DataFrame:
    """Return `df.join(other, on, how)` for an inner or left join, with hot keys salted.

    Spark's adaptive skew join handling does not apply when one side comes directly from an
    aggregation, which is the usual case here. Instead, the hot keys of `df` are split into salt
    buckets by the `spread_by` columns, and only their matching rows in `other` are replicated, once
    per bucket. The salt is a deterministic hash, so task retries partition rows identically.

    Detecting hot keys takes an extra pass over the keys of `df`, unless `other` has one row per
    duplicated key and `key_count` names its column holding that key's row count in `df`.

    `hash_other` hints a shuffle hash join, which avoids sorting `df` but requires each partition
    of `other` to fit in memory.
    """
    add_salt, replicate, salt_col = _build_salting_transforms(
        df, other, on, spread_by, key_count, rows_per_slice
    )
    replicated = (
        replicate(other).hint("shuffle_hash") if hash_other else replicate(other)
    )
    return add_salt(df).join(replicated, [on, salt_col], how).drop(salt_col)


def two_sided_salted_join(
    df: DataFrame,
    other: DataFrame,
    on: str,
    id_cols: tuple[str, str],
    rows_per_slice: int,
) -> DataFrame:
    """Return the inner join `df.join(other, on)` where a key may be hot on either side.

    Each side is salted by its column in `id_cols`, and each pair of buckets is joined separately.
    """
    salt_left, replicate_right, left_salt_col = _build_salting_transforms(
        df, other, on, id_cols[:1], None, rows_per_slice
    )
    left = salt_left(df)
    right = replicate_right(other)
    salt_right, replicate_left, right_salt_col = _build_salting_transforms(
        other, left, on, id_cols[1:], None, rows_per_slice
    )
    joined = replicate_left(left).join(
        salt_right(right), [on, left_salt_col, right_salt_col]
    )
    return joined.drop(left_salt_col, right_salt_col)


def row_hash() -> Column:
    """Return a hash of all columns, regardless of type, for salting rows that have no ID."""
    return xxhash64(to_json(struct("*")))


def _build_salting_transforms(
    df: DataFrame,
    other: DataFrame,
    on: str,
    spread_by: Sequence[str],
    key_count: str | None,
    rows_per_slice: int,
) -> tuple[Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame], str]:
    """Return transforms to salt `df`'s hot keys and replicate matches, and the salt column name."""
    hash_col, n_buckets_col, salt_col = (
        unique_column_name(name, df, other) for name in ("hashed", "slices", "salt")
    )
    count_source, count_sql = (
        (other, f"sum({key_count})") if key_count else (df, "count(*)")
    )
    hot_keys = broadcast(
        count_source.groupBy(xxhash64(on).alias(hash_col))
        .agg(
            expr(
                f"least(ceil({count_sql} / {rows_per_slice}), {MAX_SALT_BUCKETS}) AS {n_buckets_col}"
            )
        )
        .filter(f"{n_buckets_col} > 1")
        .orderBy(desc(n_buckets_col), hash_col)
        .limit(MAX_HOT_KEYS)
    )

    def with_salt(salt_sql: str, join_side: DataFrame) -> DataFrame:
        joined = join_side.withColumn(hash_col, xxhash64(on)).join(
            hot_keys, hash_col, "left"
        )
        return joined.withColumn(salt_col, expr(salt_sql)).drop(hash_col, n_buckets_col)

    row_salt_sql = (
        f"pmod(xxhash64({', '.join(spread_by)}), coalesce({n_buckets_col}, 1))"
    )
    all_salts_sql = f"explode(sequence(0, coalesce({n_buckets_col}, 1) - 1))"
    return partial(with_salt, row_salt_sql), partial(with_salt, all_salts_sql), salt_col
