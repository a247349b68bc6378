"""The main job: build one training row per shown item, with the customer's actions before the impression day.

It can run as a one-off build, a scheduled daily job or a resumable backfill. All three write the same
layout: Parquet partitioned by ``dt``.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from trailset.functions.sequences import count_occurrences
from trailset.operators.actions import get_valid_actions
from trailset.operators.histories import point_in_time_histories
from trailset.operators.impressions import shown_carousels, shown_items
from trailset.operators.training_rows import (
    CUSTOMER_DAY,
    plan_files,
    build_partitioned_training_rows,
)
from trailset.session import overridden, partitioning_for_rows
from trailset.settings import ACTION_TYPES, DEFAULT_SPEC, Day, HistorySpec, as_date
from trailset.sources.folders import Folder
from trailset.sources.logs import ActionLogs, in_partitions
from trailset.sources.parquet import (
    PADDED_ROWS,
    UNSORTED_WRITE,
    count_rows,
    clear_day_partitions,
    empty_dataframe,
    read_day_partitions,
    write_parquet,
)
from trailset.sources.schemas import TRAINING_SET, conform_to_schema

logger = logging.getLogger(__name__)


class VolumeError(RuntimeError):
    """Raised when the output row count does not match the number of shown items."""


@dataclass(frozen=True)
class JobResult:
    """A job's output rows, metrics and per-stage durations in ``seconds``."""

    rows: DataFrame
    metrics: dict[str, float]
    seconds: dict[str, float] = field(default_factory=dict)


@contextmanager
def timed(seconds: dict[str, float], stage: str) -> Iterator[None]:
    """Record the block's elapsed time in ``seconds[stage]``."""
    start_time = time.perf_counter()
    yield
    seconds[stage] = time.perf_counter() - start_time


def report_job_result(
    job_name: str, rows: DataFrame, metrics: dict[str, float], **seconds: float
) -> JobResult:
    logger.info("%s finished: %s", job_name, json.dumps(metrics | seconds))
    return JobResult(rows, metrics, seconds)


def build_training_set(
    impressions: DataFrame,
    clicks: DataFrame,
    carts: DataFrame,
    orders: DataFrame,
    output: str,
    spec: HistorySpec = DEFAULT_SPEC,
    coerce: bool = False,
) -> JobResult:
    """Write the training rows for all impression days to the new folder ``output``.

    Type mismatches, such as timestamps stored as strings, raise ``SchemaError`` unless ``coerce`` enables casting.
    """
    logs = ActionLogs(clicks, carts, orders, coerce)
    return _run(
        "training set",
        conform_to_schema(impressions, "impression_log", coerce),
        logs,
        output,
        spec,
    )


def run_day(
    impressions: DataFrame,
    clicks: DataFrame,
    carts: DataFrame,
    orders: DataFrame,
    output: str,
    day: Day,
    spec: HistorySpec = DEFAULT_SPEC,
    coerce: bool = False,
) -> JobResult:
    """Overwrite one daily partition of ``output``, using only the action partitions that arrived before that day.

    Later partitions are deliberately ignored so that reruns are reproducible. A day with no shown items is left
    empty.
    """
    day = as_date(day)
    logs = ActionLogs(clicks, carts, orders, coerce).arrived_between(
        spec.window_start(day), day - timedelta(days=1)
    )
    impressions = conform_to_schema(impressions, "impression_log", coerce).filter(
        col("dt") == day.isoformat()
    )
    return _run(
        f"run of {day}", impressions, logs, output, spec, only_day=day.isoformat()
    )


def backfill(
    impressions: DataFrame,
    clicks: DataFrame,
    carts: DataFrame,
    orders: DataFrame,
    output: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
    spec: HistorySpec = DEFAULT_SPEC,
    days_per_step: int = 31,
    coerce: bool = False,
) -> list[str]:
    """Backfill incomplete impression days in a date range (unbounded by default) and return the days processed.

    Each step reads the actions once for ``days_per_step`` days, validates the output row counts and writes completion
    markers under ``output/_complete``. Partial output from an interrupted step has no marker, so the next run
    overwrites it.
    """
    if days_per_step < 1:
        raise ValueError(f"days_per_step must be positive, got {days_per_step}")
    actions = get_valid_actions(ActionLogs(clicks, carts, orders, coerce))
    impressions = conform_to_schema(impressions, "impression_log", coerce).filter(
        in_partitions("dt", first_day, last_day)
    )
    markers = Folder(impressions.sparkSession, f"{output}/_complete")
    markers.create()
    pending_counts = count_by_day(impressions.filter(~col("dt").isin(markers.names())))
    days = sorted(pending_counts)
    for start in range(0, len(days), days_per_step):
        step_counts = {
            day: pending_counts[day] for day in days[start : start + days_per_step]
        }
        _write_rows_with_counts(
            impressions.filter(col("dt").isin(list(step_counts))),
            step_counts,
            actions,
            output,
            spec,
            replace=True,
        )
        validate_daily_row_counts(impressions.sparkSession, output, step_counts)
        for day, row_count in step_counts.items():
            markers.publish_text(day, json.dumps({"training_rows": row_count}))
        logger.info("backfill completed %s to %s", min(step_counts), max(step_counts))
    return days


def read_training_set(
    spark: SparkSession, path: str, between: tuple[Day, Day] | None = None
) -> DataFrame:
    return read_day_partitions(spark, path, TRAINING_SET, between)


def daily_summary(training_set: DataFrame) -> DataFrame:
    """Return daily counts of rows, purchases, distinct customers and filled sequence slots per action type."""
    slot_counts = [
        F.sum(count_occurrences("action_types", code)).alias(f"{name}_slots")
        for name, code in ACTION_TYPES.items()
    ]
    return training_set.groupBy("dt").agg(
        count("*").alias("training_rows"),
        F.sum("is_order").alias("ordered_rows"),
        count_distinct("customer_id").alias("customers"),
        *slot_counts,
    )


def write_training_rows(
    impressions: DataFrame,
    actions: DataFrame,
    output: str,
    spec: HistorySpec,
    replace: bool = False,
    batch_id: int | None = None,
) -> dict[str, int]:
    """Write one row per shown item in ``impressions`` and return the row count per day.

    If ``batch_id`` is set, rows go to a subpartition of their day, alongside the stream's other micro-batches.
    """
    rows_by_day = count_by_day(impressions)
    _write_rows_with_counts(
        impressions, rows_by_day, actions, output, spec, replace, batch_id
    )
    return rows_by_day


def count_by_day(impressions: DataFrame) -> dict[str, int]:
    """Count shown items per impression day."""
    return dict(shown_items(impressions).groupBy("dt").count().collect())


def validate_daily_row_counts(
    spark: SparkSession, output: str, rows_by_day: Mapping[str, int]
) -> None:
    """Raise ``VolumeError`` unless each day in ``rows_by_day`` has the expected row count in ``output``."""
    if rows_by_day:
        training_set = read_training_set(
            spark, output, between=(min(rows_by_day), max(rows_by_day))
        )
        counts = dict(
            training_set.filter(col("dt").isin(list(rows_by_day)))
            .groupBy("dt")
            .count()
            .collect()
        )
        for day, expected_count in rows_by_day.items():
            if counts.get(day, 0) != expected_count:
                raise VolumeError(
                    f"{day} holds {counts.get(day, 0)} rows for {expected_count} shown items"
                )


def build_carousel_histories(
    carousels: DataFrame, days: Collection[str], actions: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Build a history for each customer-day in the ``shown_carousels`` output, whose dates must be in ``days``."""
    known_range = (min(days), max(days)) if days else None
    return point_in_time_histories(
        actions, carousels.select(*CUSTOMER_DAY).distinct(), spec, known_range
    )


def write_joined(
    carousels: DataFrame,
    histories: DataFrame,
    rows_by_day: Mapping[str, int],
    output: str,
    length: int,
    replace: bool = False,
    batch_id: int | None = None,
) -> None:
    """Join ``shown_carousels`` with histories padded to ``length``; write one row per item, partitioned by ``dt``."""
    spark = carousels.sparkSession
    if not rows_by_day:
        write_parquet(empty_dataframe(spark, TRAINING_SET), output, ["dt"], replace)
        return
    files_by_day = plan_files(rows_by_day, spark.sparkContext.defaultParallelism)
    rows = build_partitioned_training_rows(carousels, histories, length, files_by_day)
    batch_columns = {} if batch_id is None else {"batch_id": lit(batch_id)}
    with overridden(rows.sparkSession, UNSORTED_WRITE):
        write_parquet(
            rows.withColumns(batch_columns),
            output,
            ["dt", *batch_columns],
            replace,
            **PADDED_ROWS,
        )


def _write_rows_with_counts(
    impressions: DataFrame,
    rows_by_day: Mapping[str, int],
    actions: DataFrame,
    output: str,
    spec: HistorySpec,
    replace: bool,
    batch_id: int | None = None,
) -> None:
    carousels = shown_carousels(impressions)
    histories = build_carousel_histories(carousels, rows_by_day, actions, spec)
    with partitioning_for_rows(impressions.sparkSession, actions.count()):
        write_joined(
            carousels,
            histories,
            rows_by_day,
            output,
            spec.max_actions,
            replace,
            batch_id,
        )


def _run(
    job_name: str,
    impressions: DataFrame,
    logs: ActionLogs,
    output: str,
    spec: HistorySpec,
    only_day: str | None = None,
) -> JobResult:
    """Count shown items, write the training rows and validate the output row count.

    Histories are built and written in the same Spark job, so both steps are timed together.
    """
    spark, durations = impressions.sparkSession, {}
    with timed(durations, "impression_processing_sec"):
        rows_by_day = count_by_day(impressions)
    with timed(durations, "training_data_creation_sec"):
        _write_rows_with_counts(
            impressions,
            rows_by_day,
            get_valid_actions(logs),
            output,
            spec,
            replace=only_day is not None,
        )
        if only_day and not rows_by_day:
            clear_day_partitions(spark, output, [only_day])
    with timed(durations, "volume_check_sec"):
        training_set = read_training_set(
            spark, output, between=only_day and (only_day, only_day)
        )
        counts = count_rows(
            {
                "impression_log": impressions,
                **logs.by_name(),
                "training_rows": training_set,
            }
        )
    expected_count = sum(rows_by_day.values())
    if counts["training_rows"] != expected_count:
        raise VolumeError(
            f"the output holds {counts['training_rows']} rows for {expected_count} shown items"
        )
    return report_job_result(job_name, training_set, counts, **durations)
