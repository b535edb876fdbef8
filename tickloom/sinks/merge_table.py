"""Inserts, updates and deletes for a partitioned Parquet table."""

import json
import posixpath
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom import files
from tickloom.sinks.partitions import (
    limit_listing_parallelism,
    rebalance_for_write,
    save_parquet,
)
from tickloom.workspace import cached

# Number of versions to retain for tables that are updated on every poll.
RETAINED_VERSIONS = 5

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class MergeTable:
    """A copy-on-write table that applies numbered increments in ascending order, atomically and at most once.

    An increment rewrites only the affected partitions. It becomes visible when a small commit file, mapping each
    partition to its current folder, is written under ``commits``. A failure before that leaves the table unchanged.

    ``partition`` is an expression, such as a date or 15-minute bucket, that must be the same for all versions of a row.
    Without it, every increment rewrites the whole table. If ``versions_kept`` is set, older versions written by this
    process are deleted as new ones are committed, so a read must finish within that many increments.
    """

    spark: SparkSession
    path: str
    partition: Column | None = None
    versions_kept: int | None = None

    def last_increment(self, before: int | None = None) -> int | None:
        """Return the latest committed increment number, optionally limited to those earlier than ``before``."""
        return max(
            (
                number
                for number in self._increments()
                if before is None or number < before
            ),
            default=None,
        )

    def next_increment(self) -> int:
        latest = self.last_increment()
        return 0 if latest is None else latest + 1

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot at increment ``as_of``."""
        increment = self.last_increment() if as_of is None else as_of
        if increment is None:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        commit = self._commit(increment)
        return self._scan(commit, commit["folders"])

    def insert(self, df: DataFrame, key: str) -> None:
        """Insert rows whose ``key`` is not yet in the table as the next increment. ``df`` must be deduplicated."""

        def insert_unmatched(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return target_df.unionByName(source_df.join(target_df, key, "left_anti"))

        self.merge(self.next_increment(), df, insert_unmatched)

    def accumulate(
        self,
        increment: int,
        changes_df: DataFrame,
        agg_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Aggregate ``changes_df`` into the table. ``agg_fn`` must reduce rows in the table's schema to one per key."""
        self.merge(
            increment,
            agg_fn(changes_df),
            lambda target_df, source_df: agg_fn(target_df.unionByName(source_df)),
        )

    def merge(
        self,
        increment: int,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the partitions affected by ``changes_df`` with ``merge_fn(their existing rows, changes_df)``.

        The first increment is written as is. Increments numbered at or below the latest committed one are ignored.
        """
        latest = self.last_increment()
        if latest is not None and increment <= latest:
            return
        if latest is None:
            self._write(increment, changes_df, kept={})
        elif self.partition is None:
            self._write(increment, merge_fn(self.read(latest), changes_df), kept={})
        else:
            commit = self._commit(latest)
            with cached(changes_df):
                affected_parts = {
                    row[_PARTITION_COLUMN]
                    for row in changes_df.select(self._part()).distinct().collect()
                }
                unchanged_folders = {
                    part: folder
                    for part, folder in commit["folders"].items()
                    if part not in affected_parts
                }
                target_df = self._scan(
                    commit, affected_parts & commit["folders"].keys()
                )
                self._write(
                    increment, merge_fn(target_df, changes_df), unchanged_folders
                )
        if self.versions_kept:
            self._expire()

    def superseded_folders(self, keep: int = 2) -> list[str]:
        """List folders eligible for cleanup because the latest ``keep`` versions no longer reference them."""
        snapshots = [
            set(self._commit(number)["folders"].values())
            for number in reversed(self._increments())
        ]
        return sorted(
            f"{self.path}/{folder}"
            for folder in set().union(*snapshots[keep:]).difference(*snapshots[:keep])
        )

    def _expire(self) -> None:
        """Delete expired versions written by this process. A folder dropped by a version is never referenced again."""
        increments = self._increments()
        for version, next_version in zip(
            increments[: -self.versions_kept], increments[1:]
        ):
            if not files.is_owned(self._commit_file(version)):
                continue
            in_use = set(self._commit(next_version)["folders"].values())
            attempts_in_use = {posixpath.dirname(folder) for folder in in_use}
            unused = set(self._commit(version)["folders"].values()) - in_use
            unused_attempts = {
                posixpath.dirname(folder) for folder in unused
            } - attempts_in_use
            for folder in unused_attempts | {
                folder
                for folder in unused
                if posixpath.dirname(folder) not in unused_attempts
            }:
                files.remove_if_owned(self.spark, f"{self.path}/{folder}")
            files.remove_if_owned(self.spark, self._commit_file(version))

    def _commit_file(self, increment: int) -> str:
        return f"{self.path}/commits/{increment}.json"

    def _increments(self) -> list[int]:
        return sorted(
            int(name.removesuffix(".json"))
            for name in files.list_folder(self.spark, f"{self.path}/commits")
        )

    def _part(self) -> Column:
        value = F.lit(None) if self.partition is None else self.partition
        return F.coalesce(value.cast("string"), F.lit("none")).alias(_PARTITION_COLUMN)

    def _commit(self, increment: int) -> dict:
        return json.loads(files.read_text(self.spark, self._commit_file(increment)))

    def _scan(self, commit: dict, parts: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        partition_paths = [
            f"{self.path}/{commit['folders'][part]}" for part in sorted(parts)
        ]
        with limit_listing_parallelism(self.spark):
            return self.spark.read.schema(schema).parquet(*partition_paths)

    def _write(self, increment: int, df: DataFrame, kept: dict[str, str]) -> None:
        attempt_dir = f"data/{increment}-{uuid.uuid4().hex[:12]}"
        files.register_owned_path(self.spark, f"{self.path}/{attempt_dir}")
        rebalanced_df = rebalance_for_write(
            df.select("*", self._part()), _PARTITION_COLUMN
        )
        save_parquet(
            df.sparkSession,
            rebalanced_df.write.partitionBy(_PARTITION_COLUMN),
            f"{self.path}/{attempt_dir}",
        )
        names = files.list_folder(self.spark, f"{self.path}/{attempt_dir}")
        new_folders = {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{attempt_dir}/{name}"
            for name in names
        }
        commit = {"schema": df.schema.jsonValue(), "folders": kept | new_folders}
        files.register_owned_path(self.spark, self._commit_file(increment))
        files.write_text_atomically(
            self.spark, self._commit_file(increment), json.dumps(commit)
        )
