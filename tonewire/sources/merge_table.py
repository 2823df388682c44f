"""Upserts into plain Parquet directories."""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from tonewire.config import validate_count, validate_location
from tonewire.operators.bloom import split_by_bloom_filter
from tonewire.sources.layouts import MERGED, ensure_layout
from tonewire.sources.storage import exists, join_path, list_names

VERSION_COLUMN = "table_version"

# Reduces rows to one per key. Must be associative: merging subsets first gives the same result.
MergeFn = Callable[[DataFrame], DataFrame]

_PART_NAME_PATTERN = re.compile(r"(\d+)-(\d+)-[0-9a-f]+")
_WRITE_SUCCESS_FILE = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def latest_version_by(keys: Sequence[str]) -> MergeFn:
    """Return a last-write-wins merge function that keeps the latest version of each key."""

    def keep_latest(df: DataFrame) -> DataFrame:
        latest = max_by(struct(*df.columns), VERSION_COLUMN).alias("latest")
        return df.groupBy(*keys).agg(latest).select("latest.*")

    return keep_latest


def _with_version(df: DataFrame, version: int) -> DataFrame:
    return df.withColumn(VERSION_COLUMN, lit(version).cast("long"))


class _Part(NamedTuple):
    """A directory of changes up to a version. Supersedes all earlier parts at lower levels."""

    version: int
    level: int
    path: str


class MergeTable:
    """A single-writer, merge-on-read table with one row per key.

    Each merge writes only its changes to a new part directory, so its cost scales with the batch
    rather than the table. Readers reduce the parts to one row per key with ``merge_fn``. Once a
    level accumulates ``fan_in`` parts, they are compacted into one part at the next level, so the
    number of parts to read grows logarithmically with the number of merges.

    If ``keys`` is set, reads avoid shuffling most of the table: from the oldest compacted part,
    only rows that may be affected by later changes are shuffled.

    A part is committed only once Spark has written its ``_SUCCESS`` marker. Data files are
    immutable, so an interrupted merge leaves the previous state readable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: MergeFn,
        fan_in: int = 8,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = validate_location(path)
        self.fold = merge_fn
        self.keys = keys
        self.fan_in = validate_count(fan_in, "Fan-in", minimum=2)

    def exists(self) -> bool:
        """Whether anything has been merged yet."""
        return bool(self._current_parts())

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        *delta_parts, base_part = parts = self._readable_parts()
        if not delta_parts:
            return self._stored([base_part]).drop(VERSION_COLUMN)
        if not (self.keys and base_part.level):
            return self.fold(self._stored(parts)).drop(VERSION_COLUMN)
        changes = self._stored(delta_parts)
        candidates, unchanged = split_by_bloom_filter(
            self._stored([base_part]), changes, self.keys
        )
        return unchanged.drop(VERSION_COLUMN).unionByName(
            self.fold(candidates.union(changes)).drop(VERSION_COLUMN)
        )

    def compact(self) -> str:
        """Compact the table into one directory that any Parquet reader can use; return its path.

        This is a write operation and must not run concurrently with a merge.
        """
        parts = self._readable_parts()
        if len(parts) == 1:
            return parts[0].path
        return self._store(self.read(), parts[0].version, parts[-1].level + 1)

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes``, which must contain at most one row per key.

        ``version`` defaults to the next version. A repeat of the latest version is skipped, which
        makes micro-batch replays idempotent.

        Raises:
            ValueError: if ``version`` is older than the latest, e.g. after a lost checkpoint.
        """
        parts = self._current_parts()
        latest_version = parts[0].version if parts else -1
        version = latest_version + 1 if version is None else version
        if version < latest_version:
            raise ValueError(
                f"Got version {version} for {self.path}, which is at {latest_version}."
            )
        if version == latest_version:
            # A stateful query only updates its state store if the micro-batch is evaluated.
            changes.write.format("noop").mode("append").save()
            return

        level = 0
        while sum(part.level == level for part in parts) + 1 >= self.fan_in:
            level += 1
        if level:
            versioned = _with_version(changes, version)
            paths_to_compact = (part.path for part in parts if part.level < level)
            existing = changes.sparkSession.read.schema(versioned.schema).parquet(
                *paths_to_compact
            )
            changes = self.fold(versioned.union(existing))
        self._store(changes, version, level)

    def superseded_folders(self) -> list[str]:
        """Return the directories that new readers no longer use, for a retention job to expire."""
        active_parts = self._current_parts()
        candidates = (
            part
            for part in self._parts()
            if active_parts and part.version <= active_parts[0].version
        )
        return [part.path for part in candidates if part not in active_parts]

    def _store(self, df: DataFrame, version: int, level: int) -> str:
        ensure_layout(self.spark, self.path, MERGED)
        part_path = join_path(self.path, f"{version:012d}-{level}-{uuid.uuid4().hex}")
        _with_version(df, version).write.option(_WRITE_SUCCESS_FILE, True).parquet(
            part_path
        )
        return part_path

    def _stored(self, parts: Sequence[_Part]) -> DataFrame:
        return self.spark.read.parquet(*(part.path for part in parts))

    def _readable_parts(self) -> list[_Part]:
        if not (parts := self._current_parts()):
            raise FileNotFoundError(f"Nothing has been merged into {self.path} yet.")
        return parts

    def _current_parts(self) -> list[_Part]:
        """Return the committed parts that have not been superseded, newest first."""
        active_parts = []
        for part in self._parts():
            is_superseded = active_parts and part.level < active_parts[-1].level
            if not is_superseded and exists(
                self.spark, join_path(part.path, "_SUCCESS")
            ):
                active_parts.append(part)
        return active_parts

    def _parts(self) -> list[_Part]:
        matches = filter(
            None, map(_PART_NAME_PATTERN.fullmatch, list_names(self.spark, self.path))
        )
        parts = (
            _Part(int(match[1]), int(match[2]), join_path(self.path, match[0]))
            for match in matches
        )
        return sorted(parts, reverse=True)
