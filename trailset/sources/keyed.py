"""A keyed table whose upsert cost scales with the number of changed rows rather than the table size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, lit, row_number
from pyspark.sql.types import LongType, StructField, StructType

from trailset.sources.parquet import Schema, as_struct_type
from trailset.sources.pruning import filter_by_keys
from trailset.sources.versioned import VersionedTable

# Sized for a few million customers. Create larger tables with more buckets, about one per gigabyte.
BUCKETS = 16


def customer_bucket(num_buckets: int) -> str:
    """Return a SQL expression that hashes ``customer_id`` to a bucket."""
    return f"pmod(xxhash64(customer_id), {num_buckets})"


class UpsertTable:
    """A merge-on-read table: batches append new row versions, and reads return the latest version of each key.

    Batches must arrive in increasing ID order, with one row per key. Rows are partitioned by ``part``, an integer
    SQL expression over the keys; an existing table keeps its original expression. A partition with more than
    ``fold_every`` writes is compacted to one version per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        fold_every: int = 32,
        part: str = "0",
    ) -> None:
        fields = [
            *as_struct_type(schema),
            StructField("batch_id", LongType()),
            StructField("part", LongType()),
        ]
        self.table = VersionedTable(
            spark, path, StructType(fields), partition_by="part", sort_by=keys
        )
        self.keys = list(keys)
        self.fold_every = fold_every
        self._part = expr(self.table.progress.setdefault("part", part)).cast("bigint")

    @property
    def last_batch(self) -> int | None:
        return self.table.progress.get("batch_id")

    def has_batch(self, batch_id: int) -> bool:
        return self.last_batch is not None and batch_id <= self.last_batch

    def upsert(self, df: DataFrame, batch_id: int, keep: Column | str = "true") -> None:
        """Upsert a batch; replays are idempotent for readers. Compaction drops rows that do not satisfy ``keep``."""
        batch_df = df.withColumns(
            {"batch_id": lit(batch_id).cast("bigint"), "part": self._part}
        )
        self.table.append(batch_df, batch_id=batch_id)
        to_compact = {
            part
            for part, writes in self.table.writes_by_partition().items()
            if writes > self.fold_every
        }
        if to_compact:
            self.table.replace(
                self._newest(self.table.read(to_compact)).filter(keep), to_compact
            )

    def versions(self) -> DataFrame:
        """Return current and superseded row versions with their ``batch_id``, without a shuffle."""
        return self.table.read().drop("part")

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self.versions()).drop("batch_id")

    def read_matching(self, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the latest rows that match ``keys_df`` on ``keys``, scanning only the relevant partitions."""
        pruned_df = self.table.read_alongside(keys_df.withColumn("part", self._part))
        return self._newest(filter_by_keys(pruned_df, keys_df, keys)).drop(
            "batch_id", "part"
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        if all(writes == 1 for writes in self.table.writes_by_partition().values()):
            return versions
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("batch_id"))
        )
        return versions.withColumn("age", version_rank).filter("age = 1").drop("age")
