"""File-based output tables that tolerate job interruptions and reruns.

Each write is an ordinary Spark write to a new subdirectory, and is committed only once Spark creates its
_SUCCESS marker. Data is never renamed, overwritten or deleted, so an interrupted job cannot corrupt what readers
see, even on object stores. `obsolete_folders` lists unused directories for cleanup.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyfleet.sources.folders import is_file, glob_names, write_text_if_absent

# Batch ID for a table's seed rows, which precede the first streaming batch.
SEED_BATCH_ID = -1

# Number of commits merged by each compaction.
COMPACTION_FAN_IN = 16

_BATCHES, _SNAPSHOT = "batch_ids", "snapshot_id"
_COMMIT_DIR_PATTERN = re.compile(r"\w+=(-?\d+)_(-?\d+)_[0-9a-f]+")
_SAFE_DIR_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_.-]{0,99}\z"
_HASHED_NAME_MARKER = "~"


class Commit(NamedTuple):
    """A completed write covering batches `first` to `last`, inclusive."""

    first: int
    last: int
    path: str


@dataclass
class _TableStorage:
    """Base class that manages a table's commit directories and their file layout."""

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    _label: ClassVar[str] = _BATCHES

    def commits(self, before: int | None = None) -> list[Commit]:
        """Return completed, non-overlapping commits, oldest first, optionally limited to batch IDs below `before`."""
        selected: list[Commit] = []
        for commit in sorted(
            self._attempts(),
            key=lambda attempt: (attempt.first, -attempt.last, attempt.path),
        ):
            is_eligible = (before is None or commit.last < before) and (
                not selected or commit.first > selected[-1].last
            )
            if is_eligible and self._finished(commit):
                selected.append(commit)
        return selected

    def last_batch(self, among: Callable[[int], bool] = lambda batch_id: True) -> int:
        """Return the highest committed batch ID matching the `among` predicate, or -1 if there is none."""
        attempts_desc = sorted(self._attempts(), key=lambda attempt: -attempt.last)
        return next(
            (
                commit.last
                for commit in attempts_desc
                if among(commit.last) and self._finished(commit)
            ),
            -1,
        )

    def obsolete_folders(self) -> list[str]:
        """List directories unused by new readers. They are safe to delete once no job is reading or writing the table."""
        return sorted(
            {attempt.path for attempt in self._attempts()}
            - {commit.path for commit in self._current()}
        )

    def _current(self) -> list[Commit]:
        return self.commits()

    def _attempts(self, batch_glob: str = "*") -> list[Commit]:
        dir_names = glob_names(self.spark, f"{self.path}/{self._label}={batch_glob}_*")
        matches = filter(None, map(_COMMIT_DIR_PATTERN.fullmatch, dir_names))
        return [
            Commit(int(match[1]), int(match[2]), f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _finished(self, commit: Commit) -> bool:
        return is_file(self.spark, f"{commit.path}/_SUCCESS")

    @cached_property
    def _columns(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema.toNullable()
        )

    @cached_property
    def _text_partitions(self) -> list[str]:
        return [
            name
            for name in self.partition_by
            if isinstance(self._columns[name].dataType, StringType)
        ]

    def _new_commit(self, first: int, last: int) -> Commit:
        # Readers load either the latest snapshot or the batches, so mixing both in one directory would hide data.
        (other_label,) = {_BATCHES, _SNAPSHOT} - {self._label}
        if glob_names(self.spark, f"{self.path}/{other_label}=*/_SUCCESS"):
            raise ValueError(
                f"{self.path} cannot be both appended to and replaced as a whole; write to another folder"
            )
        return Commit(
            first,
            last,
            f"{self.path}/{self._label}={first}_{last}_{uuid.uuid4().hex[:12]}",
        )

    def _write(
        self, rows: DataFrame, first: int, last: int, skip_rebalance: bool = False
    ) -> Commit:
        commit = self._new_commit(first, last)
        rows = rows.to(self._columns)
        for name in self._text_partitions:
            # Partition values become directory names, so hash any that a file system might reject or alter.
            # The original value is stored in an extra column or, for text files, in a sidecar table.
            is_unsafe = ~F.col(name).rlike(_SAFE_DIR_NAME_PATTERN)
            rows = rows.withColumn(f"exact_{name}", F.when(is_unsafe, F.col(name)))
            rows = rows.withColumn(
                name,
                F.when(
                    is_unsafe, F.concat(F.lit(_HASHED_NAME_MARKER), F.sha1(name))
                ).otherwise(F.col(name)),
            )
            if self.format == "text":
                rows.select(name, f"exact_{name}").dropna().distinct().write.parquet(
                    self._exact_names(commit, name)
                )
                rows = rows.drop(f"exact_{name}")
        if self.partition_by and not skip_rebalance:
            # One task per output partition avoids small files; Spark splits partitions too large for one task.
            rows = rows.hint("rebalance", *self.partition_by)
        if self.partition_by or self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = (
            rows.write.format(self.format)
            .options(**self.options)
            .partitionBy(*self.partition_by)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            commit.path
        )
        return commit

    def _exact_names(self, commit: Commit, column: str) -> str:
        return f"{self.path}/_exact_{column}/{commit.path.rpartition('=')[2]}"

    def _has_hashed_folders(self, commit: Commit, column: str) -> bool:
        parent_glob = "*/" * self.partition_by.index(column)
        return bool(
            glob_names(
                self.spark,
                f"{commit.path}/{parent_glob}{column}={_HASHED_NAME_MARKER}*",
            )
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if self.format == "text" and self.partition_by:
            # With no partition directories, the text reader would treat the partition column as a second data column.
            commits = [
                commit
                for commit in commits
                if glob_names(self.spark, f"{commit.path}/*=*")
            ]
        if not commits:
            null_columns = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in self._columns
            ]
            return self.spark.range(1).select(null_columns).filter(F.lit(False))
        hashed_columns = [
            name
            for name in self._text_partitions
            if any(self._has_hashed_folders(commit, name) for commit in commits)
        ]
        read_schema = StructType(list(self._columns))
        for name in hashed_columns if self.format != "text" else ():
            read_schema.add(f"exact_{name}", StringType())
        reader = (
            self.spark.read.format(self.format)
            .options(basePath=self.path, **self.options)
            .schema(read_schema)
        )
        rows = reader.load([commit.path for commit in commits])
        for name in hashed_columns:
            # Use a union rather than coalesce so that filters on this column still get partition pruning.
            is_hashed = F.col(name).startswith(_HASHED_NAME_MARKER).eqNullSafe(True)
            hashed_rows = rows.filter(is_hashed)
            if self.format == "text":
                original_values = self.spark.read.parquet(
                    *[self._exact_names(commit, name) for commit in commits]
                )
                hashed_rows = hashed_rows.join(original_values.distinct(), name)
            rows = rows.filter(~is_hashed).union(
                hashed_rows.withColumn(name, F.col(f"exact_{name}")).select(
                    rows.columns
                )
            )
        return rows.select(self._columns.names)


class SnapshotTable(_TableStorage):
    """A table that is fully replaced by a new snapshot on each job run."""

    _label = _SNAPSHOT

    def replace(self, rows: DataFrame, skip_rebalance: bool = False) -> DataFrame:
        """Write a new snapshot, which may be derived from the current one, and return the stored rows.

        Set `skip_rebalance` to avoid a shuffle when each input partition maps to only a few output partitions.
        """
        version = 1 + max((attempt.last for attempt in self._attempts()), default=-1)
        return self._scan([self._write(rows, version, version, skip_rebalance)])

    def read(self, initial: DataFrame | None = None) -> DataFrame:
        """Read the latest committed snapshot, falling back to `initial` or an empty DataFrame."""
        current_commits = self._current()
        return (
            initial
            if initial is not None and not current_commits
            else self._scan(current_commits)
        )

    def _current(self) -> list[Commit]:
        return self.commits()[-1:]


@dataclass(kw_only=True)
class _BatchedTable(_TableStorage):
    """A table written in numbered batches, with optional tiered compaction.

    If `fan_in` is set, every `fan_in` commits in a tier are compacted into one using `merge`. Reads therefore
    open few directories, and write amplification is logarithmic.
    """

    merge: Callable[[DataFrame], DataFrame] = field(default=lambda rows: rows)
    fan_in: int | None = None

    def newest_writes(self) -> Iterator[DataFrame]:
        """Yield one DataFrame per commit, newest first."""
        before = None
        for commit in sorted(
            self._attempts(), key=lambda attempt: (-attempt.last, attempt.first)
        ):
            if (before is None or commit.last < before) and self._finished(commit):
                before = commit.first
                yield self._scan([commit])

    def _add(self, rows: DataFrame, batch_id: int) -> Commit:
        span = 1
        while self.fan_in and batch_id > 0 and batch_id % (span * self.fan_in) == 0:
            span *= self.fan_in
        to_compact = (
            [
                commit
                for commit in self.commits(batch_id)
                if commit.first >= batch_id - span
            ]
            if span > 1
            else []
        )
        if len(to_compact) > 1:
            self._write(
                self.merge(self._scan(to_compact)), batch_id - span, batch_id - 1
            )
        return self._write(rows, batch_id, batch_id)


@dataclass(kw_only=True)
class AppendTable(_BatchedTable):
    """An append-only table with idempotent batch writes.

    If `followed` is set, each committed batch writes a marker file containing its ID for downstream streams to watch.
    """

    followed: bool = False

    @property
    def tickets(self) -> str:
        """The directory containing the batch marker files."""
        return f"{self.path}/_tickets"

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows."""
        commit = self._commit_of(batch_id) or self._add(rows, batch_id)
        if self.followed:
            write_text_if_absent(
                self.spark, f"{self.tickets}/{batch_id}", str(batch_id)
            )
        return self._scan([commit])

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return self._commit_of(batch_id) is not None

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, optionally limited to batch IDs below `before`."""
        return self._scan(self.commits(before))

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches from their original, uncompacted commits."""
        return self._scan(list(filter(None, map(self._commit_of, batch_ids))))

    def batch_ids(self) -> list[int]:
        """Return the IDs of all committed batches."""
        return [
            batch_id
            for commit in self.commits()
            for batch_id in range(commit.first, commit.last + 1)
        ]

    def next_id(self, column: str) -> int:
        """Return max + 1 for a column that increases across batches, or 0 if it has no values yet."""
        max_ids = (rows.agg(F.max(column)).first()[0] for rows in self.newest_writes())
        return next((max_id + 1 for max_id in max_ids if max_id is not None), 0)

    def _commit_of(self, batch_id: int) -> Commit | None:
        return next(
            filter(self._finished, sorted(self._attempts(f"{batch_id}_{batch_id}"))),
            None,
        )


@dataclass(kw_only=True)
class KeyedTable(_BatchedTable):
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    Each batch writes only its own rows. Reads combine them with `merge`, an associative reduction to one
    row per key, such as a sum or last-write-wins. Tables that only receive new keys need no `merge`.
    """

    fan_in: int | None = COMPACTION_FAN_IN

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch with one row per key unless it is already committed, and return the rows of its commit."""
        existing_commits = [
            commit
            for commit in self.commits()
            if commit.first <= batch_id <= commit.last
        ]
        return self._scan(existing_commits or [self._add(rows, batch_id)])

    def read(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read one row per key, optionally from batch IDs below `before`. `only` filters keys before the merge."""
        commits = self.commits(before)
        rows = self._scan(commits)
        rows = only(rows) if only and commits else rows
        return (
            self.merge(rows).select(self._columns.names) if len(commits) > 1 else rows
        )

    def unmerged(self, before: int | None = None) -> DataFrame:
        """Read the stored rows without merging, so a key may appear once per commit."""
        return self._scan(self.commits(before))


class RetractableTable:
    """A keyed table whose rows can be updated or deleted by later batches.

    For rows that represent time intervals, `end` names the end-time column that `ending_from` filters on.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        end: str | None = None,
        **layout,
    ):
        self.keys, self.end = list(keys), end
        self.values = [
            name for name in StructType.fromDDL(schema).names if name not in keys
        ]
        revision_schema = (
            f"{schema}, revision BIGINT, retracted BOOLEAN, matters_until BIGINT"
        )
        layout = {"sort_by": ["matters_until"], **layout} if end else layout
        self.revisions = KeyedTable(
            spark, path, revision_schema, merge=self._newest, **layout
        )

    def revise(
        self, rows: DataFrame, batch_id: int, replaced: DataFrame | None = None
    ) -> None:
        """Upsert `rows`. If `replaced` is given, write only the diff against it, with tombstones for removed keys."""
        new_rows = rows.select(*self.keys, F.struct(*self.values).alias("new"))
        if replaced is None:
            changes = new_rows.withColumn("old", F.col("new"))
        else:
            old_rows = replaced.select(*self.keys, F.struct(*self.values).alias("old"))
            changes = new_rows.join(old_rows, self.keys, "full").filter(
                "NOT (new <=> old)"
            )
        # Use the later end time so that any read matching the old row also sees the revision that supersedes it.
        max_end_expr = (
            f"unix_micros(greatest(new.{self.end}, old.{self.end}))"
            if self.end
            else "bigint(NULL)"
        )
        metadata_exprs = (
            f"{batch_id}L AS revision",
            "new IS NULL AS retracted",
            f"{max_end_expr} AS matters_until",
        )
        self.revisions.upsert(
            changes.selectExpr(*self.keys, "new.*", *metadata_exprs), batch_id
        )

    def read(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current rows, excluding deleted ones. Takes the same options as `KeyedTable.read`."""
        return (
            self.revisions.read(before, only)
            .filter("NOT retracted")
            .drop("revision", "retracted", "matters_until")
        )

    def ending_from(
        self, min_end_us: Column, before: int, only: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Like `read`, but keep rows ending at or after the constant `min_end_us`. Predicate pushdown skips older data."""
        recent_rows = self.read(
            before, lambda rows: only(rows.filter(F.col("matters_until") >= min_end_us))
        )
        return recent_rows.filter(F.unix_micros(self.end) >= min_end_us)

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_revision = F.max_by(
            F.struct(*self.values, "revision", "retracted"), "revision"
        ).alias("row")
        latest_rows = rows.groupBy(*self.keys).agg(
            latest_revision, F.max("matters_until").alias("matters_until")
        )
        return latest_rows.select(*self.keys, "row.*", "matters_until")


def save(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    format: str = "parquet",
) -> DataFrame:
    """Write `rows` as a new snapshot of the table at `path` and return the stored rows."""
    return SnapshotTable(
        rows.sparkSession, path, rows.schema, partition_by, format=format
    ).replace(rows)


def load(
    spark: SparkSession, path: str, partition_by: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the latest Parquet snapshot written by `save`. `partition_by` maps partition columns to their types."""
    commits = SnapshotTable(spark, path, StructType()).commits()
    if not commits:
        raise FileNotFoundError(f"no finished table at {path}")
    partition_types = partition_by or {}
    file_rows = spark.read.parquet(commits[-1].path, recursiveFileLookup=True).drop(
        *[f"exact_{name}" for name in partition_types]
    )
    schema = file_rows.withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in partition_types.items()
        }
    ).schema
    return SnapshotTable(spark, path, schema, list(partition_types)).read()
