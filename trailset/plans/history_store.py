"""Two compact storage formats for point-in-time histories, with readers that restore the dense format.

The dense training set repeats a padded history for every shown item. The *sparse* store keeps it once per
customer-day, unpadded. The *delta* store keeps only the actions since the customer's previous impression day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from trailset.functions.clock import day_literal, format_day
from trailset.functions.sequences import SEQUENCE_COLUMNS, pad_sequences
from trailset.operators.actions import get_valid_actions
from trailset.operators.deltas import (
    DELTA_SCHEMA,
    prune_actions_to_spans,
    decode_deltas,
    delta_spans,
    encode_deltas,
    filter_spans_with_actions,
)
from trailset.operators.histories import point_in_time_histories
from trailset.operators.impressions import customer_days, shown_carousels
from trailset.operators.training_rows import training_rows
from trailset.settings import DEFAULT_SPEC, Day, HistorySpec, as_date
from trailset.sources.logs import ActionLogs, in_partitions
from trailset.sources.parquet import read_day_partitions, write_day_partitions
from trailset.sources.schemas import IMPRESSION_LOG
from trailset.sources.scratch import stage

HISTORY_SCHEMA = "dt string, customer_id bigint, history_length int, action_items array<bigint>, action_types array<int>"


def write_sparse_histories(
    impressions: DataFrame,
    logs: ActionLogs,
    path: str,
    spec: HistorySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write each customer-day's unpadded history, partitioned by ``dt``, and return the written table."""
    histories = point_in_time_histories(
        get_valid_actions(logs), customer_days(impressions), spec
    )
    rows = histories.select(
        format_day("day").alias("dt"),
        "customer_id",
        size("action_items").alias("history_length"),
        *SEQUENCE_COLUMNS,
    )
    write_day_partitions(rows, path)
    return read_day_partitions(impressions.sparkSession, path, HISTORY_SCHEMA)


def write_sparse_training_set(
    impressions: DataFrame,
    logs: ActionLogs,
    base_path: str,
    spec: HistorySpec = DEFAULT_SPEC,
) -> None:
    """Write a training set as ``base_path/histories`` and ``base_path/shown_items`` (one item array per carousel)."""
    write_sparse_histories(impressions, logs, f"{base_path}/histories", spec)
    write_day_partitions(
        shown_carousels(impressions).drop("day"), f"{base_path}/shown_items"
    )


def read_dense_training_set(
    spark: SparkSession,
    base_path: str,
    length: int,
    day_range: tuple[Day, Day] | None = None,
) -> DataFrame:
    """Build training rows using only a sparse store, truncating and padding sequences to ``length``."""
    day = col("dt").cast("date")
    carousels = read_day_partitions(
        spark, f"{base_path}/shown_items", IMPRESSION_LOG, day_range
    )
    histories = read_day_partitions(
        spark, f"{base_path}/histories", HISTORY_SCHEMA, day_range
    )
    return training_rows(
        carousels.withColumn("day", day), histories.withColumn("day", day), length
    )


def write_deltas(
    impressions: DataFrame,
    logs: ActionLogs,
    path: str,
    spec: HistorySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write each customer-day's delta, partitioned by ``dt``, and return the written table."""
    write_day_partitions(
        encode_deltas(
            get_valid_actions(logs), delta_spans(customer_days(impressions), spec), spec
        ),
        path,
    )
    return read_day_partitions(impressions.sparkSession, path, DELTA_SCHEMA)


def extend_deltas(
    impressions: DataFrame,
    logs: ActionLogs,
    path: str,
    first_day: Day,
    spec: HistorySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Add impression days on or after ``first_day`` to a delta store and return the full table.

    The store must already reflect all partitions that arrived before ``first_day``; rows without an arrival day
    count as on time. Stored deltas whose span contains a late-arriving action are re-encoded, so the result matches
    a full rebuild. Only the actions needed for restated and new deltas are shuffled, and only those deltas'
    partitions are rewritten. The operation is idempotent.
    """
    spark = impressions.sparkSession
    prior_deltas = read_day_partitions(spark, path, DELTA_SCHEMA).filter(
        col("dt") < as_date(first_day).isoformat()
    )
    new_days = customer_days(impressions.filter(in_partitions("dt", first_day, None)))
    spans = delta_spans(
        new_days.union(prior_deltas.select("customer_id", col("dt").cast("date"))), spec
    )
    is_new = col("day") >= day_literal(first_day)
    new_actions = get_valid_actions(logs.arrived_between(first_day, None))
    spans = stage(
        spans.filter(is_new).union(
            filter_spans_with_actions(spans.filter(~is_new), new_actions)
        ),
        "delta-spans",
    )

    restated_keys = spans.filter(~is_new).select(
        "customer_id", format_day("day").alias("dt")
    )
    restated_days = [day for (day,) in restated_keys.select("dt").distinct().collect()]
    unchanged = prior_deltas.filter(col("dt").isin(restated_days)).join(
        restated_keys, ["dt", "customer_id"], "anti"
    )
    encoded = encode_deltas(
        prune_actions_to_spans(get_valid_actions(logs), spans), spans, spec
    )
    write_day_partitions(
        encoded.unionByName(stage(unchanged, "unchanged-deltas")), path, replace=True
    )
    return read_day_partitions(spark, path, DELTA_SCHEMA)


def rebuild_from_deltas(
    spark: SparkSession, path: str, spec: HistorySpec = DEFAULT_SPEC
) -> DataFrame:
    """Rebuild each customer-day's padded history using only a delta store, including the number of deltas used."""
    histories = decode_deltas(read_day_partitions(spark, path, DELTA_SCHEMA), spec)
    return histories.select(
        format_day("day").alias("dt"),
        "customer_id",
        "deltas_used",
        *pad_sequences(spec.max_actions),
    )
