"""Staging and caching for reused intermediate results. Both tolerate executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from trailset.session import get_shuffle_partitions
from trailset.sources.parquet import write_table

MIN_ROWS_PER_FILE = 20_000


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet, under the shared folder named in ``spark.checkpoint.dir``.

    All paths of one application have a common parent, which can be reclaimed once the application has ended.
    Only a local session without that setting falls back to a temporary folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = _local_fallback()
    return f"{root.rstrip('/')}/trailset/{sc.applicationId}/{label}-{uuid.uuid4().hex}"


@cache
def _local_fallback() -> str:
    return tempfile.mkdtemp(prefix="trailset-")


def stage(frame: DataFrame, label: str, at_most: int | None = None) -> DataFrame:
    """Materialize ``frame`` to shared scratch storage and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics. If ``at_most``, an upper bound on
    the row count, is small, the result is computed at full parallelism and then repartitioned to avoid small files.
    """
    if at_most is not None and at_most < MIN_ROWS_PER_FILE * get_shuffle_partitions(
        frame.sparkSession
    ):
        frame = frame.repartition(at_most // MIN_ROWS_PER_FILE + 1)
    return write_table(
        frame, scratch_folder(frame.sparkSession, label), compression="snappy"
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
