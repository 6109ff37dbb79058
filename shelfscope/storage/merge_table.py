"""A Parquet table with exactly-once upserts from batch loads and streaming micro-batches."""

from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from shelfscope.storage.files import (
    ManagedFolder,
    join_path,
    latest_commit,
    publish_commit,
)


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    # The table's part folders, oldest first, mapped to the number of merges each contains.
    parts: dict[str, int] = field(default_factory=dict)
    # The high-water mark of each load.
    positions: dict[str, int] = field(default_factory=dict)
    # Metadata about the inputs of the merged rows, for a resumed job to validate.
    basis: dict[str, int | str] = field(default_factory=dict)


class MergeTable:
    """A table with one row per key, maintained by incremental upserts.

    `combine` reduces rows of `schema` to one per key, and must give the same result however the
    rows are split into loads (e.g. first, latest or sum). This lets a merge avoid rewriting most
    of the table. Compaction is tiered: a load is combined only with the latest parts that contain
    no more merges than it has accumulated, so after n merges a row has been rewritten at most
    log2(n) times, and a reader combines at most log2(n) + 1 parts.

    A merge writes a new part folder and then publishes a small commit file listing the parts and
    the merged loads. A failure between the two leaves the last committed version intact. Only one
    run may write to a table at a time. It deletes the superseded parts that it wrote itself; any
    other part not referenced by the latest commit can be deleted between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.path = path
        self._spark = spark
        self._parts_folder = join_path(path, "parts")
        self._commits_folder = join_path(path, "commits")
        self._schema = schema
        self._combine = combine
        self._commit = _Commit(**latest_commit(spark, self._commits_folder))
        self._own_parts: list[ManagedFolder] = []

    @property
    def positions(self) -> dict[str, int]:
        """The high-water mark of each merged load, keyed by load name."""
        return dict(self._commit.positions)

    @property
    def basis(self) -> dict[str, int | str]:
        """The input metadata recorded by the last merge."""
        return dict(self._commit.basis)

    def has_merged(self, load_name: str, position: int) -> bool:
        """Return whether the load has been merged up to at least `position`."""
        return (
            load_name in self._commit.positions
            and self._commit.positions[load_name] >= position
        )

    def read(self) -> DataFrame:
        """Read the table as of its last commit; empty if nothing has been committed."""
        df = self.read_uncombined()
        return (
            self._combine(df).select(df.columns) if len(self._commit.parts) > 1 else df
        )

    def read_uncombined(self) -> DataFrame:
        """Scan the parts without combining them; keys may repeat, but existence checks work."""
        return self._scan(list(self._commit.parts))

    def merge(
        self, df: DataFrame, load_name: str, position: int, **basis: int | str
    ) -> bool:
        """Idempotently upsert `df` into the table.

        `position` is the load's new high-water mark: a stream's batch ID or a feed's highest line
        number. Returns False without writing if the load has already reached that position.
        """
        if self.has_merged(load_name, position):
            return False
        parts_to_compact, n_merges = [], 1
        for name, n_part_merges in reversed(self._commit.parts.items()):
            if n_part_merges > n_merges:
                break
            parts_to_compact.append(name)
            n_merges += n_part_merges
        existing_df = self._scan(parts_to_compact)
        union_df = existing_df.unionByName(df.select(existing_df.columns))
        commit_updates = {
            "positions": self.positions | {load_name: position},
            "basis": basis,
        }
        self._replace(parts_to_compact, union_df, n_merges, commit_updates)
        return True

    def compact(self) -> None:
        """Rewrite the table as a single part so that reads need no shuffle."""
        parts = self._commit.parts
        if len(parts) > 1:
            self._replace(list(parts), self.read_uncombined(), sum(parts.values()), {})

    def _replace(
        self, old_parts: list[str], df: DataFrame, n_merges: int, commit_updates: dict
    ) -> None:
        part = ManagedFolder(self._spark, self._parts_folder, "part")
        self._combine(df).select(df.columns).write.mode("append").parquet(part.path)
        self._remove_own_replaced_parts()
        retained_parts = {
            name: n for name, n in self._commit.parts.items() if name not in old_parts
        }
        parts = retained_parts | {part.name: n_merges}
        commit = replace(
            self._commit, number=self._commit.number + 1, parts=parts, **commit_updates
        )
        publish_commit(self._spark, self._commits_folder, asdict(commit))
        self._commit = commit
        self._own_parts.append(part)

    def _scan(self, parts: list[str]) -> DataFrame:
        paths = [join_path(self._parts_folder, name) for name in parts]
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _remove_own_replaced_parts(self) -> None:
        # Called before a commit, so the version being replaced stays available to its readers.
        for part in [
            part for part in self._own_parts if part.name not in self._commit.parts
        ]:
            part.remove()
            self._own_parts.remove(part)
