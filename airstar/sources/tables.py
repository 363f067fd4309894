"""Directory-based tables with atomic commits, so an interrupted job cannot corrupt them.

Every write goes to a hidden staging directory, which is then renamed to ``commit=N``. Readers never see partial writes,
no run modifies or deletes another run's files, and any tool can read the table as an ordinary partitioned directory.
Streams use the batch id as the commit number, which makes batch replays idempotent.

This assumes one writer per table and a file system with atomic directory renames, as Spark's checkpoints do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from airstar.operators.columns import create_empty_df, union_by_name
from airstar.operators.dedup import last_by_key
from airstar.schemas import BIGINT, BOOLEAN, struct
from airstar.sources.filesystem import FileSystem
from airstar.sources.formats import (
    BATCH_BYTES,
    PARQUET,
    FileFormat,
    stream_parquet,
    stream_reader,
)

COMMIT = "commit"

# An empty write contains only a header or footer, so anything larger is known to have rows without being read.
_MAX_EMPTY_BYTES = 128 * 1024


class _CommitFolder:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        self._files = FileSystem(spark, path)

    def commits(self) -> Iterator[int]:
        """Yield the completed commit numbers, latest first."""
        for name in self._files.names_descending(f"{self.path}/{COMMIT}=*"):
            yield int(name.removeprefix(f"{COMMIT}="))

    def next_commit(self) -> int:
        """Return the latest commit number plus one, or 0 if there are no commits."""
        return next(self.commits(), -1) + 1

    def is_replay(self, commit: int) -> bool:
        """Return whether ``commit`` is already written. Only the latest can be replayed; older ones raise an error."""
        latest_commit = self.next_commit() - 1
        if commit < latest_commit:
            raise ValueError(
                f"{self.path} is past commit {commit}. Was its stream started on another checkpoint?"
            )
        return commit == latest_commit

    def commit_path(self, commit: int) -> str:
        return f"{self.path}/{COMMIT}={commit:010}"

    def _write(
        self,
        df: DataFrame,
        commit: int,
        partition_by: Sequence[str] = (),
        keep_empty: bool = True,
    ) -> None:
        staging_path = self._files.draft(self.path)
        self.file_format.write(df, staging_path, partition_by)
        if keep_empty or self._holds_rows(staging_path):
            self._files.publish(staging_path, self.commit_path(commit))
        else:
            self._files.discard(staging_path)

    def _holds_rows(self, path: str) -> bool:
        if self._files.size(path) > _MAX_EMPTY_BYTES:
            return True
        return not self.file_format.read(self.spark.read, path, self.schema).isEmpty()

    def _read_commits(self, schema: StructType) -> DataFrame:
        schema = struct(schema, **{COMMIT: BIGINT})
        if self.next_commit() == 0:
            return create_empty_df(self.spark, schema)
        return self.file_format.read(self.spark.read, self.path, schema)


class AppendTable(_CommitFolder):
    """An append-only table. It is empty until the first append.

    ``base`` points to Parquet files with the table's historical rows; they are read in place and never copied or
    modified. ``widening`` enables schema evolution for Parquet: appends can add columns, which are null in older rows.
    Each file is sorted by ``sort_by``, which enables data skipping when a scan filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        base: str | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        widening: bool = False,
        file_format: FileFormat = PARQUET,
    ):
        super().__init__(spark, path, schema, file_format)
        self.base = base if base and FileSystem(spark, base).exists(base) else None
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.widening = widening
        # Every append writes all known columns, so the latest files are enough to infer the schema.
        if widening and (
            latest_path := next(map(self.commit_path, self.commits()), self.base)
        ):
            self.schema = spark.read.parquet(latest_path).schema

    def is_unwritten(self) -> bool:
        """Return whether the table has no base and no commits, so checks against existing rows can be skipped."""
        return self.base is None and self.next_commit() == 0

    def append(self, df: DataFrame, commit: int | None = None) -> None:
        """Append rows, matching columns by name. This is a no-op if ``commit`` is already written.

        An empty append is not committed unless it creates the table or adds columns.
        """
        if commit is None:
            commit = self.next_commit()
        elif self.is_replay(commit):
            return
        defines_schema = self.is_unwritten()
        if self.widening:
            df = union_by_name([create_empty_df(self.spark, self.schema), df])
            defines_schema |= df.columns != self.schema.names
            self.schema = df.schema
        if self.partition_by:
            # Rebalance to write few files per partition while letting Spark split skewed partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        self._write(
            df.select(*self.schema.names),
            commit,
            self.partition_by,
            keep_empty=defines_schema,
        )

    def history(self) -> DataFrame:
        """Return all rows with the ``commit`` number that added them (-1 for base rows)."""
        appended = self._read_commits(self.schema)
        if self.base is None:
            return appended
        return (
            PARQUET.read(self.spark.read, self.base, self.schema)
            .withColumn(COMMIT, lit(-1))
            .unionByName(appended)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the one preceding commit ``before``. Later appends do not affect it."""
        df = self.history()
        return (df if before is None else df.filter(col(COMMIT) < before)).select(
            *self.schema.names
        )

    def stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream the table, reading up to ``batch_bytes`` per micro-batch from each of the base and the appends."""
        self._files.make_folder(self.path)
        commit_glob = f"{self.path}/{COMMIT}=*"
        appended_stream = self.file_format.read(
            stream_reader(self.spark, batch_bytes), commit_glob, self.schema
        )
        if self.base is None:
            return appended_stream
        base_stream = stream_parquet(
            stream_reader(self.spark, batch_bytes), self.spark, self.base, self.schema
        )
        return base_stream.unionByName(appended_stream)

    def next_value(self, column: str) -> int:
        """Return the maximum of ``column`` plus one, or 0 for an empty table. The column must increase across commits.

        Only the latest non-empty commit is scanned, and runs that add nothing leave no empty commits to skip.
        """
        appends = (
            (self.file_format, self.commit_path(commit)) for commit in self.commits()
        )
        for file_format, path in chain(
            appends, [(PARQUET, self.base)] if self.base else []
        ):
            max_value = (
                file_format.read(self.spark.read, path, self.schema)
                .agg(F.max(column))
                .first()[0]
            )
            if max_value is not None:
                return max_value + 1
        return 0


class SnapshotTable(_CommitFolder):
    """A table that is fully replaced on each write. Only the latest commit is read, so older ones can be expired."""

    def replace(self, df: DataFrame) -> None:
        """Write a new snapshot. The current one stays readable until the write completes."""
        self._write(df.select(*self.schema.names), self.next_commit())

    def read(self) -> DataFrame:
        latest_commit = next(self.commits(), None)
        if latest_commit is None:
            return create_empty_df(self.spark, self.schema)
        return self.file_format.read(
            self.spark.read, self.commit_path(latest_commit), self.schema
        )

    def withdraw(self) -> None:
        """Delete the latest snapshot, which must have been written by this instance."""
        self._files.discard(self.commit_path(self.next_commit() - 1))


class KeyedTable(_CommitFolder):
    """A merge-on-read table with one row per key, updated by a stream with consecutive batch ids.

    Each commit stores only the changed rows, and reads return the latest version of each key. Every ``full_every``-th
    commit stores a full snapshot instead, so readers never need earlier commits and those can be expired.
    """

    REMOVED = "is_removed"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        full_every: int = 48,
    ):
        super().__init__(spark, path, schema)
        self.keys, self.full_every = keys, full_every

    def upsert(self, changes: DataFrame, commit: int) -> None:
        """Upsert one row per key. A row with ``is_removed`` set is a tombstone that deletes its key."""
        if self.is_replay(commit):
            # A replayed batch writes nothing, but must still be computed for the stream to rebuild its state.
            changes.write.format("noop").mode("append").save()
            return
        if self.REMOVED not in changes.columns:
            changes = changes.withColumn(self.REMOVED, lit(False))
        if commit > 0 and commit % self.full_every == 0:
            changes = self._current(
                self._versions(commit - 1).unionByName(
                    changes.withColumn(COMMIT, lit(commit))
                )
            )
        self._write(changes.select(*self.schema.names, self.REMOVED), commit)

    def read(
        self, before: int | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Return the current snapshot, or the one preceding commit ``before``.

        ``where`` is pushed down to the scan, so if it matches one version of a row it must match all later versions.
        """
        as_of_commit = (self.next_commit() if before is None else before) - 1
        return self._current(self._versions(as_of_commit).filter(where)).select(
            *self.schema.names
        )

    def _versions(self, as_of_commit: int) -> DataFrame:
        versions = self._read_commits(struct(self.schema, **{self.REMOVED: BOOLEAN}))
        return versions.filter(
            col(COMMIT).between(
                as_of_commit - as_of_commit % self.full_every, as_of_commit
            )
        )

    def _current(self, versions: DataFrame) -> DataFrame:
        return last_by_key(versions, self.keys, [COMMIT]).filter(~col(self.REMOVED))
