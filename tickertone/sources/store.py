"""Crash-safe output tables with atomic commits.

Spark's append mode duplicates rows when a job is rerun, and its overwrite mode deletes the old data before the
new data is durable. Instead, each write goes to a new numbered commit directory and becomes visible only once
that directory has a `_SUCCESS` marker. Commits are immutable. A store supports one writer at a time.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.sources import filesystem
from tickertone.sources.csv_folders import write_partitioned_csv

_COMMIT_NAME_PATTERN = re.compile(r"/commit=(\d+)-(full|part|from(\d+))-?([\w.-]*)$")
_COMMITS_PER_COMPACTION = 8


class Commit(NamedTuple):
    """A single write, which supersedes any earlier commits numbered `first` or higher.

    An overwrite (`full`) supersedes all earlier commits, an append (`part`) supersedes none, and a compaction
    (`from<first>`) supersedes the commits it merges.
    """

    number: int
    first: int
    label: str = ""

    @property
    def is_full(self) -> bool:
        return self.first == 0

    @property
    def is_fold(self) -> bool:
        return 0 < self.first < self.number

    @property
    def folder(self) -> str:
        commit_type = (
            "full" if self.is_full else f"from{self.first}" if self.is_fold else "part"
        )
        return f"commit={self.number:09d}-{commit_type}" + (
            f"-{self.label}" if self.label else ""
        )


_INITIAL_COMMIT = Commit(0, 0, "initial")


class CommitListing:
    """A store's commits from a single directory listing. `_SUCCESS` markers are checked lazily."""

    def __init__(self, spark: SparkSession, path: str, has_initial: bool = False):
        self._spark, self._path = spark, path
        matches = filter(
            None,
            map(
                _COMMIT_NAME_PATTERN.search, filesystem.find(spark, f"{path}/commit=*")
            ),
        )
        commits = [
            Commit(int(m[1]), 0 if m[2] == "full" else int(m[3] or m[1]), m[4])
            for m in matches
        ]
        self._newest_first = commits[::-1] + [_INITIAL_COMMIT] * has_initial
        # Never reuse the number of an incomplete commit, so its partial output cannot mix with a later write.
        self.next_number = commits[-1].number + 1 if commits else 1

    def live(self, after: int = -1, folded: bool = True) -> list[Commit]:
        """Return the live commits numbered above `after`. If `folded` is False, return them as before compaction."""
        commits, upper_bound = [], self.next_number
        for commit in self._newest_first:
            if (
                after < commit.number < upper_bound
                and (folded or not commit.is_fold)
                and self._is_finished(commit)
            ):
                commits.append(commit)
                upper_bound = commit.first
        return commits[::-1]

    def latest(self, label_pattern: str) -> Commit | None:
        """Return the latest completed commit with a non-empty label that matches the pattern, if any."""
        matching = (
            c
            for c in self._newest_first
            if c.label and re.fullmatch(label_pattern, c.label)
        )
        return next(filter(self._is_finished, matching), None)

    def _is_finished(self, commit: Commit) -> bool:
        return commit == _INITIAL_COMMIT or filesystem.exists(
            self._spark, f"{self._path}/{commit.folder}/_SUCCESS"
        )


@dataclass(frozen=True)
class Store:
    """A table stored as a directory of commits.

    Writes with a `label` are idempotent, so it is safe to resume a job or replay a batch.
    `initial` is an existing table used as the starting data without being copied. If `key` is set, appends
    upsert on that key. `arrange` repartitions rows before writing, and `sorted_by` sorts them within each file
    to enable data skipping on those columns. `small_csv_files` is for partitioned CSV stores whose rows are
    repartitioned by key: on a mounted disk, tasks write the files directly.
    """

    spark: SparkSession
    path: str
    schema: StructType
    initial: DataFrame | None = None
    key: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str | bool] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    arrange: Callable[[DataFrame], DataFrame] | None = None
    sorted_by: Sequence[str] = ()
    small_csv_files: bool = False

    def append(self, df: DataFrame, label: str = "") -> Commit:
        """Append rows. Parquet stores are compacted first if enough similarly sized commits have accumulated."""
        listing = self._listing()
        if existing_commit := listing.latest(re.escape(label)):
            return existing_commit
        while self.file_format == "parquet" and self._fold(listing):
            listing = self._listing()
        return self._write(
            self._arranged(df), Commit(listing.next_number, listing.next_number, label)
        )

    def replace(self, df: DataFrame, label: str = "") -> Commit:
        """Overwrite the table with `df`, which may be derived from this store."""
        listing = self._listing()
        existing_commit = listing.latest(re.escape(label))
        return existing_commit or self._write(
            self._arranged(df), Commit(listing.next_number, 0, label)
        )

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._listing().latest(re.escape(label)) is not None

    def exists(self) -> bool:
        """Return whether the store has any live commit, even an empty one."""
        return bool(self.live_commits())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_commits(*self.live_commits())

    def read_commits(self, *commits: Commit) -> DataFrame:
        """Read the rows of the given commits."""
        columns = self.schema.fieldNames()
        commit_dirs = [
            f"{self.path}/{commit.folder}"
            for commit in commits
            if commit != _INITIAL_COMMIT
        ]
        if commit_dirs:
            reader = self.spark.read.schema(self.schema).options(
                basePath=self.path, **self.options
            )
            df = reader.load(commit_dirs, self.file_format)
        else:
            df = self.spark.createDataFrame([], self.schema).limit(0)
        if self.key and len(commit_dirs) > 1:
            latest_row = F.max_by(
                F.struct(*(name for name in columns if name not in self.key)), "commit"
            )
            df = (
                df.groupBy(*self.key)
                .agg(latest_row.alias("_row"))
                .select(*self.key, "_row.*")
            )
        df = df.select(columns)
        return (
            df.unionByName(self.initial.select(columns))
            if _INITIAL_COMMIT in commits
            else df
        )

    def live_commits(self) -> list[Commit]:
        """Return the commits in the current snapshot. Compaction keeps their count logarithmic in the write count."""
        return self._listing().live()

    def writes(self, after: int = -1) -> list[Commit]:
        """Return the original, uncompacted commits numbered above `after` that have not been overwritten."""
        return self._listing().live(after, folded=False)

    def unapplied(self, source: "Store", prefix: str = "") -> dict[str, Commit]:
        """Return the `source` commits not yet applied to this store, keyed by the label to write each one with.

        If none have been applied yet, start from the compacted commits, since the originals may have expired.
        """
        last_applied = self._listing().latest(rf"{re.escape(prefix)}\d+")
        pending = (
            source.writes(int(last_applied.label.removeprefix(prefix)))
            if last_applied
            else source.live_commits()
        )
        return {f"{prefix}{commit.number}": commit for commit in pending}

    def _listing(self) -> CommitListing:
        return CommitListing(self.spark, self.path, self.initial is not None)

    def _fold(self, listing: CommitListing) -> bool:
        """Compact the latest commits unless one spans more than the rest combined, to limit write amplification."""
        candidates = [commit for commit in listing.live() if not commit.is_full][
            -_COMMITS_PER_COMPACTION:
        ]
        spans = [commit.number - commit.first + 1 for commit in candidates]
        if len(candidates) < _COMMITS_PER_COMPACTION or 2 * max(spans) > sum(spans):
            return False
        df = self.read_commits(*candidates)
        partitioned_df = (
            df.repartitionByRange(*self.sorted_by) if self.sorted_by else df
        )
        self._write(
            self._arranged(partitioned_df),
            Commit(listing.next_number, candidates[0].first),
        )
        return True

    def _arranged(self, df: DataFrame) -> DataFrame:
        partitioned_df = self.arrange(df) if self.arrange else df
        return (
            partitioned_df.sortWithinPartitions(*self.sorted_by)
            if self.sorted_by
            else partitioned_df
        )

    def _write(self, df: DataFrame, commit: Commit) -> Commit:
        if not re.fullmatch(r"[\w.-]*", commit.label):
            raise ValueError(
                f"a label is part of a folder name and cannot be {commit.label!r}"
            )
        df = df.select(self.schema.fieldNames())
        commit_dir = f"{self.path}/{commit.folder}"
        if self.small_csv_files and (
            local_path := filesystem.mounted_path(self.spark, commit_dir)
        ):
            write_partitioned_csv(df, local_path, self.partition_by, self.options)
        else:
            writer = df.write.options(**self.options).option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.save(
                commit_dir, self.file_format, partitionBy=list(self.partition_by)
            )
        return commit
