"""Output tables with atomic commits, so that failed or retried jobs leave no partial or duplicate data.

Each write goes to new ``commit=<name>`` Parquet directories and becomes visible only once its marker
exists in ``_commits``. Nothing is overwritten or deleted, so readers always see a consistent snapshot,
and the same code works on local disks, HDFS and object stores. A table supports one writer at a time.

A partition that has accumulated too many commits is compacted by the next write that touches it. Read and
compaction costs therefore scale with the partitions a job touches, not with the table size.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, substring_index, when
from pyspark.sql.types import StructType

from fleetgrain.operators.cleaning import deduplicate_by_key
from fleetgrain.sources import files

# A partition, or an unpartitioned table with keys, is compacted when its commit count exceeds this threshold.
MAX_MERGED_COMMITS = 20

# Commit kinds. Commits with the same number are ordered lexicographically by these values.
_DELTA = "adds"
_COMPACTION = "folds"
_SNAPSHOT = "whole"


class Commit(NamedTuple):
    """A completed write: a delta, a compaction that supersedes earlier commits in its partitions, or a full snapshot."""

    number: int
    kind: str
    attempt: str

    @classmethod
    def named(cls, name: str) -> Commit:
        """Parse a commit from its :attr:`name`."""
        number, kind, attempt = name.split("-")
        return cls(int(number), kind, attempt)

    @property
    def name(self) -> str:
        """The name used for the commit's marker file and data directories."""
        return f"{self.number:09d}-{self.kind}-{self.attempt}"

    @property
    def others(self) -> Commit:
        """The companion commit for rows written with this one but excluded from the table. It never gets a marker."""
        return self._replace(attempt=f"{self.attempt}others")


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table at ``path``. If ``keys`` is set, a row supersedes rows with the same key from earlier commits.

    Only writers need to specify ``keys`` and ``partition_by``; readers load them from the commit markers. The keys
    must determine the partition. Files are sorted by ``sort_by`` to enable data skipping on those columns.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    # SQL predicate. Non-matching rows are written and returned with their commit, but excluded from the table.
    only: str = "true"

    def exists(self, before: int | None = None) -> bool:
        """Return whether the table has any commits, counting only those numbered below ``before`` if given."""
        return bool(self._live(before))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self._rows_of(self._write(df, self._next_number(), _SNAPSHOT))

    def add(self, df: DataFrame, commit_number: int | None = None) -> DataFrame:
        """Append ``df``, or upsert it if the table has keys, and return the rows read back from storage.

        The write is skipped if ``commit_number`` is already committed, which makes batch retries idempotent.
        """
        existing_commits = [
            commit
            for commit in self._commits()
            if (commit.number, commit.kind) == (commit_number, _DELTA)
        ]
        commit = (
            existing_commits[0]
            if existing_commits
            else self._write(
                df,
                self._next_number() if commit_number is None else commit_number,
                _DELTA,
            )
        )
        # The table's commit count is an upper bound for that of any partition.
        exceeds_threshold = len(self._live(None)) > MAX_MERGED_COMMITS
        if exceeds_threshold and self.partition_by:
            self._compact_partitions_of(commit)
        elif exceeds_threshold and self.keys:
            self.compact()
        return self._rows_of(commit)

    def compact(self) -> None:
        """Rewrite the table as a single commit to avoid merge-on-read overhead."""
        latest_commit = self._live(None, required=True)[-1]
        metadata = self._layout(latest_commit)
        table = StoredTable(
            self.spark,
            self.path,
            tuple(metadata["keys"]),
            tuple(metadata["partition_by"]),
            self.sort_by,
        )
        table._write(self.read(), latest_commit.number, _SNAPSHOT)

    def live_folders(self) -> list[str]:
        """Return the table's live directories. Once a job finishes, all other ``commit=`` directories can be deleted."""
        return self._folders(self._live(None, required=True))

    def read(
        self, before: int | None = None, within: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the current table, or its state ``before`` a given commit number.

        ``within`` prunes to these values of the first partition column; other partitions are not listed.
        """
        commits = self._live(before, required=True)
        partition_globs = (
            [] if within is None else ["{" + ",".join(map(str, within)) + "}"]
        )
        return self._merged(commits, self._folders(commits, *partition_globs))

    def read_partitions(self, *partition_values: object) -> DataFrame:
        """Read the partitions matching these leading partition values, any of which may be ``*``."""
        commits = self._live(None, required=True)
        return self._merged(commits, self._folders(commits, *partition_values))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._write(df, self._next_number(), _COMPACTION)

    def _merged(
        self, commits: Sequence[Commit], commit_dirs: Sequence[str]
    ) -> DataFrame:
        keys = self._layout(commits[-1])["keys"]
        partitions = _group_by_partition(commit_dirs).values()
        if not keys or len(partitions) == len(commit_dirs):
            return self._scan(commits, commit_dirs).drop("commit")
        # A partition's first commit is usually by far its largest, so anti-join it instead of aggregating it.
        base_df = self._scan(commits, [dirs[0] for dirs in partitions]).drop("commit")
        delta_df = self._scan(
            commits, [commit_dir for dirs in partitions for commit_dir in dirs[1:]]
        )
        latest_first = -substring_index("commit", "-", 1).cast("bigint")
        upserts_df = deduplicate_by_key(
            delta_df.withColumn("commit", latest_first), keys, "commit"
        ).drop("commit")
        return upserts_df.unionByName(base_df.join(upserts_df, keys, "left_anti"))

    def _compact_partitions_of(self, commit: Commit) -> None:
        """Compact the partitions affected by ``commit`` that exceed ``MAX_MERGED_COMMITS``."""
        commits = self._live(commit.number + 1)
        affected_partitions = _group_by_partition(self._folders([commit]))
        partition_values = ",".join(
            {
                files.escape_glob(partition.split("/")[0].partition("=")[2])
                for partition in affected_partitions
            }
        )
        partitions = _group_by_partition(
            self._folders(commits, f"{{{partition_values}}}")
        )
        to_compact = [
            dirs
            for name, dirs in partitions.items()
            if name in affected_partitions and len(dirs) > MAX_MERGED_COMMITS
        ]
        if to_compact:
            self._write(
                self._merged(
                    commits, [commit_dir for dirs in to_compact for commit_dir in dirs]
                ),
                commit.number,
                _COMPACTION,
            )

    def _commits(self) -> list[Commit]:
        return [
            Commit.named(name)
            for name in files.find_paths(
                self.spark, files.join(self.path, "_commits"), "[0-9]*"
            )
        ]

    def _next_number(self) -> int:
        return max((commit.number + 1 for commit in self._commits()), default=0)

    def _live(self, before: int | None, required: bool = False) -> list[Commit]:
        commits = [
            commit
            for commit in self._commits()
            if before is None or commit.number < before
        ]
        if required and not commits:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        snapshot_index = max(
            (index for index, commit in enumerate(commits) if commit.kind == _SNAPSHOT),
            default=0,
        )
        return commits[snapshot_index:]

    def _marker(self, commit: Commit) -> str:
        return files.join(self.path, "_commits", commit.name)

    def _layout(self, commit: Commit) -> dict:
        return json.loads(files.read_text(self.spark, self._marker(commit)))

    def _write(self, df: DataFrame, commit_number: int, kind: str) -> Commit:
        commit = Commit(commit_number, kind, uuid.uuid4().hex[:12])
        # Rebalance to avoid small files while still splitting partitions that are too large for one task.
        output_df = (
            df.hint("rebalance", *self.partition_by) if self.partition_by else df
        )
        output_df = output_df.withColumn(
            "commit", when(expr(self.only), commit.name).otherwise(commit.others.name)
        )
        output_df = (
            output_df.sortWithinPartitions(*self.partition_by, "commit", *self.sort_by)
            if self.sort_by
            else output_df
        )
        output_df.write.partitionBy(*self.partition_by, "commit").mode(
            "append"
        ).parquet(str(self.path))
        metadata = {
            "schema": df.schema.jsonValue(),
            "keys": self.keys,
            "partition_by": self.partition_by,
        }
        files.write_whole(self.spark, self._marker(commit), json.dumps(metadata))
        return commit

    def _folders(
        self, commits: Sequence[Commit], *partition_globs: object
    ) -> list[str]:
        """List the commits' live directories, oldest first per partition. Globs filter the leading partition columns."""
        partition_by = self._layout(commits[-1])["partition_by"]
        glob_segments = [
            f"{name}={value}"
            for name, value in zip_longest(partition_by, partition_globs, fillvalue="*")
        ]
        glob_segments.append(
            f"commit={posixpath.commonprefix([commit.name for commit in commits])}*"
        )
        commit_dir_names = {f"commit={commit.name}" for commit in commits}
        matched_dirs = files.find_paths(self.spark, self.path, "/".join(glob_segments))
        live_dirs = []
        for dirs in _group_by_partition(
            commit_dir
            for commit_dir in matched_dirs
            if posixpath.basename(commit_dir) in commit_dir_names
        ).values():
            compaction_indices = [
                index
                for index, commit_dir in enumerate(dirs)
                if f"-{_COMPACTION}-" in posixpath.basename(commit_dir)
            ]
            live_dirs += dirs[max(compaction_indices, default=0) :]
        return live_dirs

    def _scan(self, commits: Sequence[Commit], commit_dirs: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._layout(commits[-1])["schema"]).add(
            "commit", "string"
        )
        reader = self.spark.read.schema(schema).option("basePath", str(self.path))
        paths = [
            files.escape_glob(files.join(self.path, commit_dir))
            for commit_dir in commit_dirs
        ]
        return reader.parquet(*paths).select(*schema.names)

    def _rows_of(self, commit: Commit) -> DataFrame:
        return self._scan([commit], self._folders([commit.others, commit])).drop(
            "commit"
        )


def _group_by_partition(commit_dirs: Iterable[str]) -> dict[str, list[str]]:
    partitions = defaultdict(list)
    for commit_dir in commit_dirs:
        partitions[posixpath.dirname(commit_dir)].append(commit_dir)
    return partitions


def store(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    """Overwrite ``table_name`` in a job's output directory with ``df`` and return the rows read back from storage."""
    return StoredTable(df.sparkSession, files.join(output_dir, table_name)).replace(df)
