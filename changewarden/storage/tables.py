"""Output tables with atomic commits, so an interrupted write can be retried safely.

Overwriting a directory deletes the old rows first, so a job that fails midway leaves neither
version. Here each write goes to its own directory and is visible only once its marker exists::

    verdicts/commit=000001/run_date=2025-03-04/part-....parquet
    verdicts/_commits/000001.replace

Files are never modified or deleted. A table supports one writer at a time. Columns marked as
secret are masked on write.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changewarden.errors import UsageError
from changewarden.functions.json_documents import UNLIMITED_STRING_OPTIONS
from changewarden.operators.joins import batch_range_filter, lookup_join
from changewarden.operators.secret_columns import mask_secret_columns
from changewarden.storage.folders import Location
from changewarden.storage.scratch import create_scratch_folder

COMMITS_PER_MERGE = 8

_log = logging.getLogger(__name__)


class _Commit(NamedTuple):
    """A completed write that supersedes all earlier commits numbered ``since`` or higher."""

    number: int
    mode: str
    since: int

    @classmethod
    def of(cls, marker: str) -> "_Commit":
        commit_range, mode = marker.split(".")
        first, _, last = commit_range.rpartition("-")
        return cls(int(last), mode, 0 if mode == "replace" else int(first or last))

    @property
    def writes(self) -> int:
        return self.number - self.since + 1


@dataclass(frozen=True)
class Table:
    """A table stored as a sequence of commits. Upserts match rows on the ``key`` columns."""

    location: Location
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    _live: list[_Commit] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._live_commits())

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the current snapshot; later writes do not affect the returned DataFrame.

        ``predicate`` is applied before commits are merged. If it matches a row, it must also match
        any row that supersedes it. Predicates on key columns always satisfy this.
        """
        return self._merged(self._live_commits(), predicate)

    def read_last_write(self) -> DataFrame:
        """Return only the rows written by the latest commit."""
        return self._load(self._live_commits()[-1:]).drop("commit")

    def replace(self, rows: DataFrame) -> "Table":
        """Replace the contents of the table with ``rows``."""
        return self._commit(rows, "replace")

    def append(self, rows: DataFrame) -> "Table":
        """Append rows without checking for existing keys."""
        return self._commit(rows, "append")

    def upsert(self, rows: DataFrame) -> "Table":
        """Insert rows, replacing all existing rows with a matching key."""
        return self._commit(rows, "upsert")

    def upsert_changed(self, rows: DataFrame) -> "Table":
        """Upsert only new or changed rows. The input must have unique keys."""
        return self.upsert(rows.subtract(self.read()) if self.exists() else rows)

    def insert_new(self, rows: DataFrame) -> "Table":
        """Insert only rows with new keys, leaving existing rows unchanged."""
        return self.append(self.without_stored_keys(rows))

    def without_stored_keys(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table."""
        if not self.exists():
            return rows
        existing_keys = self.read(batch_range_filter(rows, self.key[0])).select(
            *self.key
        )
        return lookup_join(rows, existing_keys, self.key, "left_anti").select(
            *rows.columns
        )

    def compact(self) -> list[str]:
        """Rewrite the table as one commit and return the paths of obsolete directories."""
        self.replace(self.read())
        current = self._live_commits()[0].number
        return [
            self._folder(number).path for number in self._numbers() if number < current
        ]

    def merge_recent(self, *sort_cols: str) -> None:
        """Compact recent commits into one sorted commit once enough of similar size accumulate.

        When called after every batch, both the active commit count and write amplification grow
        logarithmically with the number of batches. ``sort_cols`` defaults to the key columns.
        """
        sort_cols = sort_cols or self.key
        while (
            len(recent := self._live_commits()[-COMMITS_PER_MERGE:])
            == COMMITS_PER_MERGE
        ):
            oldest, newest = recent[0], recent[-1]
            if (
                oldest.writes > 2 * newest.writes
                or len({commit.mode for commit in recent}) > 1
            ):
                return
            rows = (
                self._merged(recent)
                .repartitionByRange(*sort_cols)
                .sortWithinPartitions(*sort_cols)
            )
            self._commit(rows, newest.mode, oldest.since)

    def _merged(
        self, commits: list[_Commit], predicate: Column | None = None
    ) -> DataFrame:
        rows = (
            self._load(commits)
            if predicate is None
            else self._load(commits).filter(predicate)
        )
        columns = rows.drop("commit").columns
        upsert_numbers = [
            commit.number for commit in commits[1:] if commit.mode == "upsert"
        ]
        if upsert_numbers:
            latest_upserts = (
                rows.filter(F.col("commit").isin(upsert_numbers))
                .groupBy(*self.key)
                .agg(F.max("commit").alias("newest_commit"))
            )
            rows = lookup_join(rows, latest_upserts, self.key).filter(
                F.col("commit") >= F.coalesce("newest_commit", "commit")
            )
        return rows.select(*columns)

    def _commit(self, rows: DataFrame, mode: str, since: int | None = None) -> "Table":
        last_number = max((commit.number for commit in self._live_commits()), default=0)
        number = next(n for n in count(last_number + 1) if not self._folder(n).exists())
        folder = self._folder(number)
        rows = mask_secret_columns(rows)
        if self.partition_by:
            # Rebalance to avoid small files while splitting partitions too large for one task.
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.save(
            folder.path, self.file_format, partitionBy=list(self.partition_by)
        )
        metadata = {
            "key": list(self.key),
            "partition_by": list(self.partition_by),
            "file_format": self.file_format,
            "schema": rows.schema.jsonValue(),
        }
        (folder / "_table.json").create(json.dumps(metadata))
        marker = f"{since:06d}-{number:06d}.{mode}" if since else f"{number:06d}.{mode}"
        (self.location / "_commits" / marker).create()
        self._note(_Commit.of(marker))
        _log.info("committed %s (%s)", folder.path, mode)
        return self

    def _load(self, commits: list[_Commit]) -> DataFrame:
        schema = StructType.fromJson(self._description()["schema"]).add(
            "commit", "integer"
        )
        return self.location.spark.read.load(
            [self._folder(commit.number).path for commit in commits],
            format=self.file_format,
            schema=schema,
            basePath=self.location.path,
            mode="FAILFAST",
            **UNLIMITED_STRING_OPTIONS,
        ).select(*schema.names)

    def _folder(self, number: int) -> Location:
        return self.location / f"commit={number:06d}"

    def _numbers(self) -> list[int]:
        """Return the commit numbers of all write attempts, including incomplete ones."""
        folders = (name for name in self.location.names() if name.startswith("commit="))
        return [int(name.removeprefix("commit=")) for name in folders]

    def _note(self, commit: _Commit) -> None:
        while self._live and self._live[-1].number >= commit.since:
            self._live.pop()
        self._live.append(commit)

    def _live_commits(self) -> list[_Commit]:
        """Return the active commits, refreshing the cached list only after an external write."""
        last_number = self._live[-1].number if self._live else 0
        if (
            not self._folder(last_number).exists()
            or self._folder(last_number + 1).exists()
        ):
            self._live.clear()
            for commit in sorted(map(_Commit.of, (self.location / "_commits").names())):
                self._note(commit)
        return list(self._live)

    def _description(self) -> dict:
        commits = self._live_commits()
        if not commits:
            raise UsageError(f"no table has been written to {self.location.path}")
        return json.loads(
            (self._folder(commits[-1].number) / "_table.json").read_text()
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table using the key, partitioning and format in its metadata."""
        location = Location(spark, str(path))
        metadata = cls(location)._description()
        return cls(
            location, metadata["key"], metadata["partition_by"], metadata["file_format"]
        )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return the job's output location, falling back to a scratch directory for trial runs."""
    return (
        Location(spark, str(output_dir))
        if output_dir
        else create_scratch_folder(spark, "output")
    )
