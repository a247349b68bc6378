"""Delta encoding: for each impression day, store only the actions since the customer's previous impression day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    date_sub,
    expr,
    greatest,
    lag,
    size,
    to_date,
)

from trailset.functions.clock import format_day
from trailset.operators.histories import (
    slice_histories,
    lookback_spans,
    build_period_blocks,
)
from trailset.settings import DEFAULT_SPEC, HistorySpec
from trailset.sources.pruning import bloom_filter_by_keys

DELTA_SCHEMA = (
    "dt string, customer_id bigint, previous_dt string, "
    "delta_items array<bigint>, delta_types array<int>, delta_times array<timestamp_ntz>"
)
_ARRAYS = ("items", "types", "times")


def delta_spans(
    customer_days: DataFrame, spec: HistorySpec = DEFAULT_SPEC
) -> DataFrame:
    """Build spans starting at the customer's ``previous_day``, capped at the lookback window."""
    previous_day = lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    span_start = greatest("previous_day", date_sub("day", spec.lookback_days))
    return customer_days.withColumn("previous_day", previous_day).withColumn(
        "since", span_start
    )


def filter_spans_with_actions(spans: DataFrame, actions: DataFrame) -> DataFrame:
    """Keep the spans that contain at least one of the customer's ``actions``."""
    active_days = actions.select(
        col("customer_id").alias("actor"), to_date("action_time").alias("action_day")
    )
    join_condition = expr(
        "customer_id = actor AND action_day >= since AND action_day < day"
    )
    return spans.join(active_days.distinct(), join_condition, "semi")


def prune_actions_to_spans(actions: DataFrame, spans: DataFrame) -> DataFrame:
    """Use a Bloom filter at scan time to prune actions in months that overlap none of the customer's spans."""
    months = expr(
        "explode(sequence(year(since) * 12 + month(since), year(day) * 12 + month(day)))"
    )
    with_month = actions.withColumn(
        "month", expr("year(action_time) * 12 + month(action_time)")
    )
    return bloom_filter_by_keys(
        with_month, spans.withColumn("month", months), ["customer_id", "month"]
    ).drop("month")


def encode_deltas(
    actions: DataFrame, spans: DataFrame, spec: HistorySpec = DEFAULT_SPEC
) -> DataFrame:
    """Encode each span from ``delta_spans`` as one ``DELTA_SCHEMA`` row. No action is stored twice."""
    return slice_histories(
        build_period_blocks(actions, spans, spec), spans, spec.max_actions
    ).select(
        format_day("day").alias("dt"),
        "customer_id",
        format_day("previous_day").alias("previous_dt"),
        *[col(f"action_{name}").alias(f"delta_{name}") for name in _ARRAYS],
    )


def decode_deltas(deltas: DataFrame, spec: HistorySpec = DEFAULT_SPEC) -> DataFrame:
    """Reconstruct each customer-day's point-in-time history from the deltas, with a ``deltas_used`` count.

    A customer's deltas do not overlap in time, so they can be used directly as timeline blocks.
    """
    with_day = deltas.withColumn("day", col("dt").cast("date"))
    blocks = with_day.filter("size(delta_times) > 0").selectExpr(
        "customer_id",
        *[f"delta_{name} AS action_{name}" for name in _ARRAYS],
        "array_repeat(day, size(delta_times)) AS delta_days",
    )
    histories = slice_histories(
        blocks,
        lookback_spans(with_day.select("customer_id", "day"), spec),
        spec.max_actions,
    )
    return histories.withColumn("deltas_used", size(array_distinct("delta_days"))).drop(
        "since", "delta_days"
    )
