"""Corpus-wide counts over hashed keys, joined back to the senders (e.g. bundles) that emit the keys.

Each sender pre-aggregates its keys and emits one row per distinct key. These rows are shuffled
once; Spark aggregates them and joins the totals back within the same partitions. Keys with a single
sender are omitted from the result, since the local count is already the total. A sender that only
needs to know which of its keys are shared receives a bitmap with one bit per key.
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelfscope.operators.core.skew import ROWS_PER_SALT_BUCKET
from shelfscope.storage.scratch import Interim

_SLOTS_PER_ROW = 64


class KeyCounts(NamedTuple):
    """Sorted distinct keys and their counts, with one array row per 64-bit key part or metric."""

    keys: np.ndarray
    counts: np.ndarray


def distinct_keys(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys in `KeyCounts` layout and each input key's index in them."""
    order = np.argsort(keys[0])
    changes = [np.diff(row[order]) != 0 for row in keys]
    if any((changed & ~changes[0]).any() for changed in changes[1:]):
        order = np.lexsort(keys[::-1])
        changes = [np.diff(row[order]) != 0 for row in keys]
    is_new = np.ones(len(order), bool)
    is_new[1:] = np.any(changes, axis=0)
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return np.stack([row[order[is_new]] for row in keys]), inverse


class CountTable(NamedTuple):
    """Column names for the keys and counts of a `KeyCounts`. The first key must be a hash."""

    keys: list[str]
    counts: list[str]

    @property
    def schema(self) -> str:
        """The DDL schema of the `to_rows` output."""
        return ", ".join(
            f"{name} BIGINT" for name in ("sender", *self.keys, *self.counts)
        )

    def to_rows(self, local: KeyCounts, sender: int) -> pa.Table:
        """Convert a sender's local counts to an Arrow table with one row per key."""
        columns = [
            np.full(local.keys.shape[1], sender),
            *local.keys.view(np.int64),
            *local.counts,
        ]
        return pa.table(columns, names=["sender", *self.keys, *self.counts])

    def totals_of(self, local: KeyCounts, joined: pa.Table) -> np.ndarray:
        """Compute corpus-wide totals from a sender's local counts and its `join_totals` rows."""
        shared = joined.select(self.keys + self.counts).filter(
            pc.is_valid(joined[self.keys[0]])
        )
        keys = np.stack([shared[name].to_numpy() for name in self.keys]).view(np.uint64)
        indices = local.keys[0].searchsorted(keys[0])
        if (local.keys[:, indices] != keys).any():
            indices = distinct_keys(*np.hstack([local.keys, keys]))[1][
                local.keys.shape[1] :
            ]
        totals = local.counts.copy()
        totals[:, indices] += np.stack(
            [shared[name].to_numpy() for name in self.counts]
        )
        return totals


def join_totals(
    table: CountTable,
    df: DataFrame,
    n_senders: int,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Return the rows whose key has multiple senders, with counts summed over the other senders.

    A key has at most one row per sender. If there are more senders than `rows_per_slice`, every key
    is salted by sender and aggregated in two phases to avoid hot keys.
    """
    other_counts = (
        (F.col(f"total_{name}") - F.col(name)).alias(name) for name in table.counts
    )
    shared = _join_shared_totals(table, df, n_senders, rows_per_slice)
    return shared.select("sender", *table.keys, *other_counts)


def find_shared_slots(
    table: CountTable,
    df: DataFrame,
    n_senders: int,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Find the keys each sender shares with another, as one `bits` bitmap per `run` of slots.

    Instead of a count, a sender assigns each key a slot: a reproducible zero-based index. Hot keys
    are salted as in `join_totals`. Use `is_shared` to decode the result.
    """
    (slot,) = table.counts
    # This no-op filter keeps the slot column on both sides of the join so they reuse one shuffle.
    shared = _join_shared_totals(table, df, n_senders, rows_per_slice).filter(
        f"total_{slot} >= 0"
    )
    return shared.groupBy("sender", expr(f"{slot} DIV {_SLOTS_PER_ROW} AS run")).agg(
        expr(f"bit_or(shiftleft(1L, int({slot} % {_SLOTS_PER_ROW}))) AS bits")
    )


def is_shared(bitmaps: pa.Table, n_slots: int) -> np.ndarray:
    """Decode a sender's rows from `find_shared_slots` into one boolean per slot."""
    runs = bitmaps.select(["run", "bits"]).drop_null()
    bits = np.zeros(ceil(n_slots / _SLOTS_PER_ROW), "<i8")
    bits[runs["run"].to_numpy()] = runs["bits"].to_numpy()
    return np.unpackbits(bits.view(np.uint8), count=n_slots, bitorder="little").view(
        bool
    )


def _join_shared_totals(
    table: CountTable, df: DataFrame, n_senders: int, rows_per_slice: int
) -> DataFrame:
    n_salts = ceil(n_senders / rows_per_slice)
    join_keys = list(table.keys)
    if n_salts > 1:
        df = df.withColumn("salt", expr(f"nvl(pmod(xxhash64(sender), {n_salts}), 0)"))
        join_keys.append("salt")
    # Both join sides reuse this shuffle, as both use every column and neither filters null salts.
    df = df.repartition(*join_keys)
    aggs = {"lowest": (F.min, "sender"), "highest": (F.max, "sender")}
    aggs |= {f"total_{name}": (F.sum, name) for name in table.counts}
    totals = df.groupBy(*join_keys).agg(
        *(fn(col).alias(name) for name, (fn, col) in aggs.items())
    )
    if n_salts > 1:
        key_window = Window.partitionBy(*table.keys)
        totals = totals.withColumns(
            {name: aggs[name][0](name).over(key_window) for name in aggs}
        )
    return df.join(totals.filter("lowest != highest").hint("merge"), join_keys)


def materialize_and_free_shuffle(df: DataFrame, label: str) -> Interim:
    """Materialize a result with corpus-sized shuffles and free the shuffle files immediately.

    Spark deletes shuffle files only after the driver garbage-collects the plan that wrote them,
    which can take half an hour.
    """
    result = Interim(df, label)
    # Spark's listeners keep a reference to the last executed plan, so run another to release it.
    result.rows.isEmpty()
    df.sparkSession._jvm.System.gc()
    return result
