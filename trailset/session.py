"""Spark session helpers. The library runs on any session; ``build_session`` is a convenience."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from math import ceil
from types import ModuleType

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from trailset.settings import DEFAULT_SPEC, HistorySpec

# Spark sizes tasks by shuffle bytes. A narrow row takes about 12 bytes there, but hundreds in sorts and hash tables.
ROWS_PER_TASK = 500_000
# Scan and shuffle partition sizes small enough for a task to sort narrow rows in memory.
NARROW_TASKS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def build_session(
    spec: HistorySpec = DEFAULT_SPEC,
    app_name: str = "trailset",
    enable_ui: bool = False,
) -> SparkSession:
    """Build a session tuned for the jobs. Master, memory and shuffle partitions are left to ``spark-submit``.

    The Spark UI opens a port, so it is disabled unless ``enable_ui`` is set.
    """
    settings = {
        "spark.ui.enabled": str(enable_ui).lower(),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # Spark only pushes a top-k window limit below the shuffle for k up to this threshold.
        "spark.sql.optimizer.windowGroupLimitThreshold": str(
            max(1000, spec.max_actions)
        ),
    }
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for stages that must not be coalesced into fewer tasks."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partitions needed to sort or aggregate this many narrow rows with bounded memory per task."""
    return max(ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings that have no per-write or per-stream option.

    Settings already at the requested value are skipped, so overlapping contexts cannot restore each other's override.
    """
    previous_values = {
        name: old
        for name, value in settings.items()
        if (old := spark.conf.get(name, None)) != value
    }
    try:
        for name in previous_values:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def partitioning_for_rows(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Temporarily size scans and implicit shuffles (e.g. for windows) based on ``estimate_num_partitions``."""
    num_partitions = estimate_num_partitions(spark, rows)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return nullcontext()
    return overridden(
        spark,
        {
            **NARROW_TASKS,
            "spark.sql.shuffle.partitions": str(
                max(num_partitions, get_shuffle_partitions(spark))
            ),
        },
    )


def register_pickle_by_value(module: ModuleType) -> None:
    """Serialize a self-contained module with the tasks that use it, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(module)
