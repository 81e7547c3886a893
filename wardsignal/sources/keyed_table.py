"""A Parquet table that supports upserts and deletes by key."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardsignal.config import HOUR_MS
from wardsignal.session import repartition_by_keys
from wardsignal.sources import files
from wardsignal.sources.sinks import store_parquet

PERIOD_MS = 7 * 24 * HOUR_MS

_CHANGES_DIR_PATTERN = re.compile(r"changes-(\d+)-(\d+)")
_COMMIT_MARKER_FILE = "_complete.json"


class VersionRange(NamedTuple):
    """The inclusive range of merge versions stored in one change directory."""

    first: int
    last: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one change directory per version and the latest row per key on read.

    The cost of a merge scales with the size of the change, not of the table. A directory is visible
    only once it has a commit marker, and retrying a merge overwrites its own directory, so an
    interrupted job can safely be rerun. When a read would need more than ``most_folders``
    directories, the newer ones are compacted into one. The superseded directories are no longer
    read and may be archived.

    If ``precedence`` columns are set, reads return the row that ranks highest on them instead of
    the latest one. ``time`` optionally names a key column used to partition each merge by week, so
    that key lookups scan only the matching partitions.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    time: str | None = None
    most_folders: int = 20

    def merge(
        self, version: int, updates_df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``updates_df`` and delete any keys in ``replacing`` that it does not contain."""
        if any(version_range.last > version for version_range in self.versions()):
            raise ValueError(f"{self.path} already holds a version after {version}")
        if self.precedence and replacing is not None:
            raise ValueError("a deletion cannot be ranked by precedence columns")
        self._make_room(self.versions(before=version))

        changes_df = updates_df.withColumn("_deleted", F.lit(False))
        if replacing is not None:
            deleted_keys_df = replacing.select(*self.keys).subtract(
                updates_df.select(*self.keys)
            )
            tombstones_df = deleted_keys_df.withColumn("_deleted", F.lit(True))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("_version", F.lit(version).cast("long"))
        if self.precedence:
            changes_df = self._winners(repartition_by_keys(changes_df, self.keys))
        self._write(changes_df, VersionRange(version, version))

    def read(
        self, *, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding version ``before``.

        ``matching`` filters the result with a null-safe semi join on a subset of the key columns.
        """
        version_ranges = self.versions(before)
        if not version_ranges:
            raise FileNotFoundError(f"nothing is stored at {self.path}")
        changes_df = self._scan(version_ranges, matching)
        if matching is None:
            changes_df = repartition_by_keys(changes_df, self.keys)
        else:
            join_conditions = [
                changes_df[key].eqNullSafe(matching[key]) for key in matching.columns
            ]
            changes_df = changes_df.join(matching, join_conditions, "left_semi")
        return (
            self._winners(changes_df)
            .filter("NOT _deleted")
            .drop("_deleted", "_version")
        )

    def merged_rows(
        self, *, since: int = 0, near: DataFrame | None = None
    ) -> DataFrame:
        """Return rows from directories containing version ``since`` or later, without deduplicating.

        This avoids a shuffle and suits append-only tables. If ``near`` is given, only the weekly
        partitions matching its ``time`` column are read.
        """
        version_ranges = [
            version_range
            for version_range in self.versions()
            if version_range.last >= since
        ]
        if not version_ranges:
            raise FileNotFoundError(
                f"nothing is stored at {self.path} from version {since} on"
            )
        return (
            self._scan(version_ranges, near)
            .filter("NOT _deleted")
            .drop("_deleted", "_version")
        )

    def versions(self, before: int | None = None) -> list[VersionRange]:
        """Return the minimal list of committed version ranges covering all merges, oldest first."""
        matches = map(
            _CHANGES_DIR_PATTERN.fullmatch, files.list_dir(self.spark, self.path)
        )
        candidate_ranges = [
            VersionRange(*map(int, match.groups())) for match in matches if match
        ]
        selected_ranges: list[VersionRange] = []
        for version_range in sorted(candidate_ranges, key=lambda r: (-r.last, r.first)):
            is_eligible = before is None or version_range.last < before
            if is_eligible and files.exists(
                self.spark, f"{self._folder(version_range)}/{_COMMIT_MARKER_FILE}"
            ):
                selected_ranges.insert(0, version_range)
                before = version_range.first
        return selected_ranges

    def _make_room(self, version_ranges: list[VersionRange]) -> None:
        """Compact directories at the limit, skipping leading ones larger than all newer ones combined."""
        if len(version_ranges) < max(self.most_folders, 2):
            return
        sizes = [
            files.size_in_bytes(self.spark, self._folder(version_range))
            for version_range in version_ranges
        ]
        while len(version_ranges) > 2 and sizes[0] > sum(sizes[1:]):
            version_ranges, sizes = version_ranges[1:], sizes[1:]
        compacted_df = self._winners(
            repartition_by_keys(self._scan(version_ranges), self.keys)
        )
        self._write(
            compacted_df, VersionRange(version_ranges[0].first, version_ranges[-1].last)
        )

    def _winners(self, changes_df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row with the highest precedence, then the latest version.

        If a shuffle is needed, Spark first reduces each task's output to one row per key.
        """
        sort_order = map(F.desc, [*self.precedence, "_version"])
        rank = F.row_number().over(Window.partitionBy(*self.keys).orderBy(*sort_order))
        return changes_df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")

    def _scan(
        self, version_ranges: Sequence[VersionRange], matching: DataFrame | None = None
    ) -> DataFrame:
        paths = [self._folder(version_range) for version_range in version_ranges]
        schema = StructType.fromJson(
            files.read_json(self.spark, f"{paths[-1]}/{_COMMIT_MARKER_FILE}")
        )
        if matching is not None and self.time in matching.columns:
            periods = matching.select(self._period()).distinct().collect()
            partition_names = {f"period={period}" for (period,) in periods}
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in partition_names.intersection(
                    files.list_dir(self.spark, path)
                )
            ]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _write(self, changes_df: DataFrame, version_range: VersionRange) -> None:
        path = self._folder(version_range)
        if self.time is None:
            store_parquet(changes_df, path)
        else:
            partitioned_df = changes_df.withColumn("period", self._period()).hint(
                "rebalance", "period"
            )
            store_parquet(partitioned_df, path, partition_by="period")
        files.create_json_atomic(
            self.spark, f"{path}/{_COMMIT_MARKER_FILE}", changes_df.schema.jsonValue()
        )

    def _period(self) -> Column:
        return F.expr(f"coalesce(floor({self.time} / {PERIOD_MS}), 0)")

    def _folder(self, version_range: VersionRange) -> str:
        return f"{self.path}/changes-{version_range.first}-{version_range.last}"
