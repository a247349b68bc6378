"""Atomic commits to a Parquet table, for jobs that must be safe to interrupt and retry.

Each commit writes its rows to a new directory and then publishes a manifest of the directories that make up
the table. Until the manifest is published, readers and retries see the previous snapshot::

    <table>/write=<id>/<partition>=<value>/part-*.parquet
    <table>/_versions/0000000007.json

Superseded directories stay on disk for readers of older snapshots; ``unused_folders`` lists them for the
storage retention policy. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trailset.sources.folders import Folder
from trailset.sources.parquet import (
    Schema,
    as_struct_type,
    empty_dataframe,
    write_parquet,
)
from trailset.sources.pruning import bloom_filter_by_keys

SMALL_FILE_BYTES = 16 * 1024 * 1024
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partitions = Collection[str | None]


class VersionedTable:
    """The latest snapshot of the table at ``path``, optionally partitioned by a date or bucket column.

    ``progress`` holds job-defined checkpoint metadata, such as the last day processed. It is committed
    atomically with the data, so the two are always consistent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        max_rows_per_file: int = 10_000_000,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = as_struct_type(schema)
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.max_rows_per_file = max_rows_per_file
        self._versions = Folder(spark, f"{path}/_versions")
        manifest_files = [
            name for name in self._versions.names() if name.endswith(".json")
        ]
        manifest = (
            json.loads(self._versions.read_text(manifest_files[-1]))
            if manifest_files
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.folders: list[str] = manifest.get("folders", [])
        self.progress: dict[str, Any] = manifest.get("progress", {})

    def partitions(self) -> set[str | None]:
        return set(self.writes_by_partition())

    def writes_by_partition(self) -> Counter[str | None]:
        """Count the writes that contribute rows to each partition."""
        return Counter(map(_parse_partition_value, self.folders))

    def partitions_of(self, rows: DataFrame) -> set[str | None]:
        """Collect the distinct partition values in ``rows``; there is at most one per calendar day or bucket."""
        return {
            value
            for (value,) in rows.select(col(self.partition_by).cast("string"))
            .distinct()
            .collect()
        }

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read this snapshot, optionally pruned to ``partitions``. Later commits do not affect the result."""
        return self._read(self._folders_in(partitions))

    def read_alongside(self, rows: DataFrame) -> DataFrame:
        """Read the table, pruned to the partitions present in ``rows``."""
        return self.read(
            self.partitions_of(rows) if self.partition_by and self.folders else None
        )

    def append(self, rows: DataFrame, **progress: Any) -> None:
        self._publish(self._write(rows), removed=[], progress=progress)

    def replace(
        self, rows: DataFrame, partitions: Partitions | None = None, **progress: Any
    ) -> None:
        """Overwrite the given partitions, or the whole table by default, with ``rows``."""
        self._publish(
            self._write(rows), removed=self._folders_in(partitions), progress=progress
        )

    def insert_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert one row for each non-null key not already in the table. Keys must determine the partition."""
        existing_keys = (
            bloom_filter_by_keys(self.read_alongside(rows), rows, keys)
            .select(*keys)
            .distinct()
        )
        self.append(
            rows.dropDuplicates(list(keys)).join(existing_keys, list(keys), "anti")
        )

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> None:
        """Compact partitions with multiple small files, skipping directories whose average file size is large."""
        root = Folder(self.spark, self.path)
        small_file_counts: dict[str | None, dict[str, int]] = defaultdict(dict)
        for folder in self.folders:
            file_count, total_bytes = root.files_and_bytes(folder)
            if total_bytes < file_count * small_file_bytes:
                small_file_counts[_parse_partition_value(folder)][folder] = file_count
        to_compact = [
            folder
            for counts in small_file_counts.values()
            if sum(counts.values()) > 1
            for folder in counts
        ]
        if to_compact:
            self._publish(
                self._write(self._read(to_compact)), removed=to_compact, progress={}
            )

    def unused_folders(self) -> list[str]:
        """List directories orphaned by later commits or aborted writes, safe to delete while no job is running."""
        write_dirs = [
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith("write=")
        ]
        on_disk = {
            folder
            for write_dir in write_dirs
            for folder in self._folders_of_write(write_dir)
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(on_disk.difference(self.folders))
        ]

    def _folders_in(self, partitions: Partitions | None) -> list[str]:
        return [
            folder
            for folder in self.folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]

    def _folders_of_write(self, write_dir: str) -> list[str]:
        if self.partition_by is None:
            return [write_dir]
        names = Folder(self.spark, f"{self.path}/{write_dir}").names()
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders]).select(
            self.schema.names
        )

    def _write(self, rows: DataFrame) -> list[str]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        partition_by = [self.partition_by] if self.partition_by else []
        rows = rows.select(self.schema.names)
        if partition_by:
            rows = rows.hint("rebalance", *partition_by).sortWithinPartitions(
                *partition_by, *self.sort_by
            )
        write_parquet(
            rows,
            f"{self.path}/{write_dir}",
            partition_by,
            maxRecordsPerFile=self.max_rows_per_file,
        )
        return self._folders_of_write(write_dir)

    def _publish(
        self, added: list[str], removed: Sequence[str], progress: dict[str, Any]
    ) -> None:
        version = self.version + 1
        folders = sorted(set(self.folders).difference(removed).union(added))
        progress = {**self.progress, **progress}
        manifest = {"version": version, "folders": folders, "progress": progress}
        self._versions.publish_text(
            f"{version:010d}.json", json.dumps(manifest, indent=1)
        )
        self.version, self.folders, self.progress = version, folders, progress


def _parse_partition_value(folder: str) -> str | None:
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else value
