"""Run the main job stage by stage, reporting record counts and durations to locate data loss and bottlenecks.

Each stage materializes its result in scratch space so it can be timed in isolation. This requires an extra copy
of the actions; ``build_training_set`` writes the same rows without one.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from trailset.operators.actions import ACTION_COLUMNS, get_valid_actions
from trailset.operators.impressions import shown_carousels
from trailset.plans.training_set import (
    count_by_day,
    build_carousel_histories,
    read_training_set,
    timed,
    write_joined,
)
from trailset.session import partitioning_for_rows
from trailset.settings import DEFAULT_SPEC, HistorySpec
from trailset.sources.logs import LOG_TABLES, ActionLogs, read_folder
from trailset.sources.parquet import count_rows, write_table
from trailset.sources.scratch import scratch_folder, stage


class StageReport(NamedTuple):
    stage: str
    records_in: int
    records_out: int
    seconds: float


def run_in_stages(
    spark: SparkSession,
    impression_folder: str,
    click_folder: str,
    cart_folder: str,
    order_folder: str,
    output: str,
    spec: HistorySpec = DEFAULT_SPEC,
    coerce: bool = False,
) -> list[StageReport]:
    """Write the training set from four log folders, flat or partitioned by date, to the new folder ``output``.

    The stages transform log rows into valid actions, carousels into shown items, actions into history entries, and
    shown items into output rows. Type mismatches raise ``SchemaError`` unless ``coerce`` enables casting.
    """
    folders = zip(
        (impression_folder, click_folder, cart_folder, order_folder), LOG_TABLES
    )
    impressions, *action_logs = (
        read_folder(spark, folder, table, coerce) for folder, table in folders
    )
    logs = ActionLogs(*action_logs)
    record_counts = []
    durations = {}

    with timed(durations, "action_processing"):
        actions = write_table(
            get_valid_actions(logs).select(*ACTION_COLUMNS),
            scratch_folder(spark, "actions"),
        )
        action_count = actions.count()
        record_counts.append((sum(count_rows(logs.by_name()).values()), action_count))
    with timed(durations, "impression_processing"):
        carousels = stage(shown_carousels(impressions), "carousels")
        rows_by_day = count_by_day(carousels)
        record_counts.append((impressions.count(), sum(rows_by_day.values())))
    with timed(durations, "recent_actions"), partitioning_for_rows(spark, action_count):
        histories = stage(
            build_carousel_histories(carousels, rows_by_day, actions, spec).drop(
                "action_times"
            ),
            "histories",
        )
        record_counts.append(
            (action_count, histories.agg(F.sum(size("action_types"))).first()[0] or 0)
        )
    with timed(durations, "training_data_creation"):
        write_joined(carousels, histories, rows_by_day, output, spec.max_actions)
        record_counts.append(
            (sum(rows_by_day.values()), read_training_set(spark, output).count())
        )
    return [
        StageReport(name, *counts, elapsed)
        for (name, elapsed), counts in zip(durations.items(), record_counts)
    ]


def report_table(spark: SparkSession, stages: list[StageReport]) -> DataFrame:
    """Convert stage reports to a DataFrame with one row per stage."""
    return spark.createDataFrame(
        pa.Table.from_pylist([report._asdict() for report in stages])
    )
