"""Parquet tables with atomic, idempotent writes.

Each write goes to a new numbered subdirectory and is committed once the table's small manifest file
references it. The manifest stores ranges of commit numbers and each stream's last batch id, so
write cost does not grow with the number of batches. Concurrent writers are not supported.

A replaced directory is deleted after a grace period that lets readers finish, and only by the
process that wrote it. Directories from earlier runs must be cleaned up separately.
"""

import re
import time
from collections import defaultdict, deque
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerfline import storage

Combine = Callable[[DataFrame], DataFrame]

# Label for a commit that rewrites earlier commits without changing their rows.
COMPACTED = "compacted"

_COMMIT_FOLDER_PATTERN = r"commit=(\d+)"
_BATCH_LABEL_PATTERN = re.compile(r"(.+)\.(\d+)")


@dataclass(frozen=True)
class Commit:
    """One commit, covering ``span`` writes if it replaced others. Batch commits have no label."""

    number: int
    span: int
    label: str
    path: str


@dataclass
class _Manifest:
    live: list[list[int]] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    labels: dict[str, str] = field(default_factory=dict)
    schema: dict | None = None
    partition_by: Sequence[str] = ()

    @property
    def newest(self) -> int:
        return self.live[-1][1] if self.live else 0

    def label_of(self, number: int) -> str:
        return self.labels.get(str(number), "")

    def enter(self, number: int, label: str, replacing_from: int) -> None:
        ranges = ([first, min(last, replacing_from - 1)] for first, last in self.live)
        self.live = [[first, last] for first, last in ranges if first <= last]
        first = (
            self.live.pop()[0] if self.live and self.newest == number - 1 else number
        )
        self.live.append([first, number])
        if batch_match := _BATCH_LABEL_PATTERN.fullmatch(label):
            self.last_batches[batch_match[1]] = int(batch_match[2])
        elif label:
            self.labels[str(number)] = label


@dataclass
class _LocalCommits:
    """The contiguous range of commits this process made to a table, and those since replaced."""

    numbers: range = range(0)
    replaced: deque[tuple[float, str]] = field(default_factory=deque)


_local_commits: defaultdict[str, _LocalCommits] = defaultdict(_LocalCommits)


def source_folder_name() -> Column:
    """Return the commit directory name for each row of ``FolderTable.read``."""
    return F.regexp_extract(
        "_metadata.file_path", rf".*/({_COMMIT_FOLDER_PATTERN})/", 1
    )


@dataclass(frozen=True)
class FolderTable:
    """A table stored at ``path``. Schema and partitioning default to those of the last write.

    A ``<stream>.<number>`` label identifies a micro-batch. Each stream must write its batches in order.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    partition_by: Sequence[str] = ()
    grace_seconds: float = 900

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the current snapshot of the table, or only the given commits."""
        schema = self.schema or self._pointer().schema
        if schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        paths = [
            commit.path for commit in (self.commits() if commits is None else commits)
        ]
        return self._scan(paths, self.schema or StructType.fromJson(schema))

    def append(self, rows: DataFrame, label: str) -> None:
        """Append ``rows`` unless a write with this ``label`` has already been committed."""
        if not self.has(label):
            self.write(rows, label)

    def write(
        self,
        rows: DataFrame,
        label: str = "",
        replacing: Sequence[Commit] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Commit ``rows``, atomically superseding ``replacing``, which must be the latest commits.

        ``check`` validates the written data before the commit and can abort it by raising.
        """
        manifest = self._pointer()
        previous_number = manifest.newest
        number = previous_number + 1
        while storage.exists(self.spark, self._folder(number)):
            number += 1
        manifest.schema = rows.schema.jsonValue()
        manifest.partition_by = self.partition_by or manifest.partition_by
        rows.write.partitionBy(*manifest.partition_by).parquet(self._folder(number))
        if check:
            check(self._scan([self._folder(number)], rows.schema))
        manifest.enter(
            number, label, min((commit.number for commit in replacing), default=number)
        )
        storage.write_json(self.spark, self._pointer_path, asdict(manifest))
        self._tidy(previous_number, number, replacing)

    def has(self, label: str) -> bool:
        """Return whether a write with this ``label`` has been committed."""
        manifest = self._pointer()
        if batch_match := _BATCH_LABEL_PATTERN.fullmatch(label):
            return int(batch_match[2]) <= manifest.last_batches.get(batch_match[1], -1)
        return label in manifest.labels.values()

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return self._pointer().newest

    def partitioning(self) -> Sequence[str]:
        """Return the partition columns."""
        return self.partition_by or self._pointer().partition_by

    def commits(self) -> list[Commit]:
        """Return the table's live commits, oldest first."""
        manifest = self._pointer()
        numbers = [
            number for first, last in manifest.live for number in range(first, last + 1)
        ]
        return [
            Commit(
                number,
                number - previous_number,
                manifest.label_of(number),
                self._folder(number),
            )
            for previous_number, number in zip([0, *numbers], numbers)
        ]

    def obsolete_folders(self) -> list[str]:
        """List replaced and orphaned directories, which can be deleted once no job reads them."""
        live_numbers = {commit.number for commit in self.commits()}
        latest = max(live_numbers, default=0)
        names = storage.list_names(self.spark, self.path)
        numbers = [
            int(match[1])
            for name in names
            if (match := re.fullmatch(_COMMIT_FOLDER_PATTERN, name))
        ]
        return [
            self._folder(number)
            for number in numbers
            if number < latest and number not in live_numbers
        ]

    @property
    def _pointer_path(self) -> str:
        return f"{self.path}/_current.json"

    def _pointer(self) -> _Manifest:
        return _Manifest(**storage.read_json(self.spark, self._pointer_path) or {})

    def _folder(self, number: int) -> str:
        return f"{self.path}/commit={number:08d}"

    def _scan(self, paths: Sequence[str], schema: StructType | str) -> DataFrame:
        options = {"basePath": self.path} if paths else {}
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*paths)
            .drop("commit")
        )

    def _tidy(
        self, previous_number: int, number: int, replaced: Sequence[Commit]
    ) -> None:
        local = _local_commits[self.path]
        now = time.monotonic()
        is_contiguous = previous_number + 1 == local.numbers.stop
        local.numbers = range(
            local.numbers.start if is_contiguous else number, number + 1
        )
        if not is_contiguous:
            local.replaced.clear()
        local.replaced.extend(
            (now, commit.path) for commit in replaced if commit.number in local.numbers
        )
        while local.replaced and now - local.replaced[0][0] >= self.grace_seconds:
            storage.remove(self.spark, local.replaced.popleft()[1])


@dataclass(frozen=True)
class MergeTable:
    """A keyed merge-on-read table that supports upserts without a full rewrite each time.

    ``combine`` reduces rows to one per key, e.g. the latest version or the sum of counts. It must
    give the same result when reapplied to its own output in any grouping. A merge rewrites only
    the latest commits, including each while its span is at most the accumulated span. After n
    merges, a row has been rewritten about log2(n) times and a read combines about log2(n) commits.
    """

    files: FolderTable
    combine: Combine

    def merge(self, rows: DataFrame, label: str = "") -> None:
        """Merge ``rows`` into the table. Idempotent when a ``label`` is given."""
        if label and self.files.has(label):
            return
        commits = self.files.commits()
        commits_to_merge = []
        span = 1
        while commits and commits[-1].span <= span:
            span += commits[-1].span
            commits_to_merge.append(commits.pop())
        if commits_to_merge:
            rows = rows.unionByName(self.files.read(commits_to_merge))
        self.files.write(self.combine(rows), label, replacing=commits_to_merge)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        commits = self.files.commits()
        rows = self.files.read(commits)
        is_combined = len(commits) <= 1 and all(
            commit.label != COMPACTED for commit in commits
        )
        return rows if is_combined else self.combine(rows)
