"""Shared streaming utilities: file sources and query configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trailset.session import overridden
from trailset.sources.folders import Folder
from trailset.sources.logs import LAYOUTS, ActionLogs, table_path
from trailset.sources.parquet import read_with_file_schema
from trailset.sources.schemas import INPUT_SCHEMAS, conform_to_schema

MAX_FILES_PER_BATCH = 10_000
NO_FILES_ERROR_CLASSES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
# Use RocksDB, as state without a watermark outgrows the heap. Changelog checkpointing uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_table(
    spark: SparkSession, data_dir: str, table: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Read an input table as a stream with its declared schema, up to ``max_files`` files per micro-batch.

    A streaming read would fill missing columns with nulls, so the schema of existing files is validated at startup.
    """
    schema = INPUT_SCHEMAS[table]
    path = table_path(data_dir, table)
    try:
        schema = read_with_file_schema(spark, path).schema
    except AnalysisException as error:
        if error.getCondition() not in NO_FILES_ERROR_CLASSES:
            raise
    if not Folder(spark, path).exists():
        # The file source requires a directory or glob, so address a single file with a glob that matches only it.
        path = table_path(data_dir, f"{{{table}}}")
    return conform_to_schema(
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(path),
        table,
    )


def stream_action_logs(
    spark: SparkSession, data_dir: str, max_files: int = MAX_FILES_PER_BATCH
) -> ActionLogs:
    return ActionLogs(
        *(stream_table(spark, data_dir, layout.table, max_files) for layout in LAYOUTS)
    )


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint, trigger and state settings for a streaming query.

    ``checkpoint`` is a directory on shared storage; reuse it to resume. ``every`` is the trigger interval, such as
    ``"1 minute"``; if unset, the query processes the available files and stops. ``state_partitions`` is fixed on
    the first run of a stateful query. The state store holds only hourly counts, so a few partitions suffice.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int = 8

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def start_with_state(
        self, spark: SparkSession, writer: DataStreamWriter
    ) -> StreamingQuery:
        """Start a stateful query using the RocksDB state store."""
        with overridden(
            spark,
            {
                **STATE_SETTINGS,
                "spark.sql.shuffle.partitions": str(self.state_partitions),
            },
        ):
            return self.start(writer)
