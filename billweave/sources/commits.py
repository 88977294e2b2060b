"""Atomic commits across multiple Parquet tables.

Each load writes into a new folder and then publishes it by creating one empty marker file::

    <root>/data/0000000007-<attempt>/<table>/part-....parquet
    <root>/published/0000000007-<attempt>

Readers only see published folders, so a partially completed load has no effect and is safe to
retry. Loads must run sequentially: publishing fails if a conflicting commit is detected, but there
is no lock. This module never overwrites or deletes files.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, row_number

from billweave.operators.joins import join_skewed, union_all
from billweave.sources.paths import create_marker, join_path, list_names
from billweave.sources.tables import (
    empty_table,
    read_folders,
    write_table,
    write_tables,
)

# Commits normally store only deltas. A full snapshot is written at this interval to bound the
# number of deltas a reader has to merge.
COMMITS_PER_SNAPSHOT = 16

_STARTS_OVER = "_STARTS_OVER"

logger = logging.getLogger(__name__)


class CommitConflictError(RuntimeError):
    """Raised when another load published first, so this commit is based on stale table versions."""


@dataclass(frozen=True)
class TableSpec:
    """Specification of a table written by every commit in a log.

    Without a key, rows are appended. With a key, they are upserted: a new row replaces the existing
    row or, if ``totals`` defines an aggregate for each non-key column, is aggregated with it.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    totals: Mapping[str, Callable[[str], Column]] | None = None


@dataclass(frozen=True)
class Commit:
    """A folder of tables written by a single load."""

    spark: SparkSession
    root: str
    name: str

    @property
    def number(self) -> int:
        """The commit's zero-based sequence number."""
        return int(self.name.partition("-")[0])

    @property
    def folder(self) -> str:
        """The path of the folder containing the commit's tables."""
        return join_path(self.root, "data", self.name)

    def write(
        self, name: str, rows: DataFrame, apart_by: str | None = None
    ) -> DataFrame:
        """Write a table to this commit with ``write_table`` and return the stored table."""
        return write_table(rows, self.folder, name, apart_by)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the stored tables."""
        return write_tables(tables, self.folder)

    def start_over(self) -> None:
        """Write a reset marker that, once published, invalidates tables that earlier commits fully wrote or extended."""
        create_marker(self.spark, join_path(self.folder, _STARTS_OVER))

    def note(self, name: str, *values: int) -> None:
        """Record integer metadata that later loads can read with ``last_note`` once this commit is published."""
        create_marker(
            self.spark, join_path(self.folder, f"_{name}." + ".".join(map(str, values)))
        )

    def publish(self) -> None:
        """Atomically make everything written to this commit visible to readers."""
        if self.number < CommitLog(self.spark, self.root).next_number():
            raise CommitConflictError(
                f"{self.root} already has a commit {self.number}; run the load again"
            )
        create_marker(self.spark, join_path(self.root, "published", self.name))
        logger.info("Published %s", self.folder)


@dataclass(frozen=True)
class CommitLog:
    """The sequence of commits under a root folder."""

    spark: SparkSession
    root: str

    def published(self) -> list[Commit]:
        """Return the published commits, oldest first."""
        names = list_names(self.spark, join_path(self.root, "published"))
        return [Commit(self.spark, self.root, name) for name in names]

    def next_number(self) -> int:
        """Return the next commit number, or 0 if nothing has been published."""
        return max((commit.number for commit in self.published()), default=-1) + 1

    def begin(self, number: int | None = None) -> Commit:
        """Start a new, unpublished commit."""
        number = self.next_number() if number is None else number
        return Commit(self.spark, self.root, f"{number:010d}-{uuid4().hex}")

    def last_note(self, name: str) -> list[int] | None:
        """Return the latest metadata recorded under ``name``, or None if absent or reset by a later commit."""
        for commit in reversed(self.published()):
            entries = list_names(self.spark, commit.folder)
            for entry in entries:
                if entry.startswith(f"_{name}."):
                    return [int(value) for value in entry.split(".")[1:]]
            if _STARTS_OVER in entries:
                break
        return None

    def holds(self, name: str) -> bool:
        """Return whether the log contains a table that ``last_version`` can read under this name."""
        return bool(self._parts(name)[0])

    def last_version(
        self, name: str, schema: str, key: Sequence[str] = ()
    ) -> DataFrame | None:
        """Read a table's latest snapshot with later ``extend`` deltas applied, or return None if there is none."""
        data_paths, change_paths = self._parts(name)
        if not data_paths:
            return None
        df = read_folders(self.spark, schema, *data_paths)
        if not change_paths:
            return df
        versions = self.spark.read.schema(f"{schema}, commit_number bigint").parquet(
            *change_paths
        )
        return _upsert_rows(
            df,
            _merge_versions(versions, TableSpec(name, schema, tuple(key))).drop(
                "commit_number"
            ),
            key,
        )

    def extend(
        self,
        commit: Commit,
        name: str,
        current: DataFrame,
        added: DataFrame | None = None,
        changed: DataFrame | None = None,
        key: Sequence[str] = (),
        apart_by: str | None = None,
    ) -> DataFrame:
        """Upsert ``changed`` into a table's ``current`` rows by ``key``, then append ``added``.

        Writes only the deltas, unless the log has no snapshot yet or too many deltas, in which case
        it writes a full snapshot. Returns the full stored table.
        """
        data_paths, change_paths = self._parts(name)
        is_incremental = 0 < len(data_paths) + len(change_paths) < COMMITS_PER_SNAPSHOT
        if changed is not None:
            if is_incremental:
                versions = changed.withColumn(
                    "commit_number", lit(commit.number).cast("bigint")
                )
                changed = commit.write(f"{name}_changed", versions).drop(
                    "commit_number"
                )
            current = _upsert_rows(current, changed, key)
        if added is not None:
            added = union_all([current.limit(0), added])
            current = current.union(
                commit.write(f"{name}_added", added, apart_by)
                if is_incremental
                else added
            )
        return current if is_incremental else commit.write(name, current, apart_by)

    def read(self, table: TableSpec) -> DataFrame:
        """Read the current rows of a table."""
        if table.key:
            return _merge_versions(self._row_versions(table), table).drop(
                "commit_number"
            )
        return self._scan(self.published(), table.name, table.schema)

    def upsert(self, commit: Commit, table: TableSpec, changes: DataFrame) -> DataFrame:
        """Return the delta or snapshot to write under ``table.name`` to upsert ``changes``, one row per key."""
        versions = changes.withColumn(
            "commit_number", lit(commit.number).cast("bigint")
        )
        if commit.number == 0 or commit.number % COMMITS_PER_SNAPSHOT:
            return versions
        return _merge_versions(self._row_versions(table).unionByName(versions), table)

    def _parts(self, name: str) -> tuple[list[str], list[str]]:
        """Return a table's data paths (latest snapshot and later appends) and change paths (later upserts)."""
        append_paths, change_paths = [], []
        for commit in reversed(self.published()):
            entries = list_names(self.spark, commit.folder)
            if name in entries:
                return [*append_paths, join_path(commit.folder, name)], change_paths
            if _STARTS_OVER in entries:
                break
            append_paths += [
                join_path(commit.folder, entry)
                for entry in entries
                if entry == f"{name}_added"
            ]
            change_paths += [
                join_path(commit.folder, entry)
                for entry in entries
                if entry == f"{name}_changed"
            ]
        return [], []

    def _row_versions(self, table: TableSpec) -> DataFrame:
        commits = self.published()
        snapshot_number = max(
            (c.number for c in commits if c.number % COMMITS_PER_SNAPSHOT == 0),
            default=0,
        )
        recent_commits = [
            commit for commit in commits if commit.number >= snapshot_number
        ]
        return self._scan(
            recent_commits, table.name, f"{table.schema}, commit_number bigint"
        )

    def _scan(self, commits: list[Commit], name: str, schema: str) -> DataFrame:
        if not commits:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *[join_path(c.folder, name) for c in commits]
        )


def _upsert_rows(rows: DataFrame, changed: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        join_skewed(rows, changed, key, "left_anti")
        .select(*rows.columns)
        .unionByName(changed)
    )


def _merge_versions(versions: DataFrame, table: TableSpec) -> DataFrame:
    if table.totals is not None:
        agg_exprs = [
            agg_func(col_name).alias(col_name)
            for col_name, agg_func in table.totals.items()
        ]
        return versions.groupBy(*table.key).agg(
            *agg_exprs, F.max("commit_number").alias("commit_number")
        )
    commit_desc_window = Window.partitionBy(*table.key).orderBy(desc("commit_number"))
    return (
        versions.withColumn("_age", row_number().over(commit_desc_window))
        .filter("_age = 1")
        .drop("_age")
    )
