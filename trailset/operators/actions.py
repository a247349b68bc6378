"""Combine the click, add-to-cart and order logs into a single action table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from trailset.functions.clock import day_literal, start_of_day
from trailset.functions.parsing import parse_partition_day
from trailset.settings import ACTION_TYPES, Day
from trailset.sources.logs import ORDERS, ActionLogs, LogLayout

ACTION_COLUMNS = ("customer_id", "item_id", "action_time", "action_type")
IS_COMPLETE = (
    "customer_id IS NOT NULL AND item_id IS NOT NULL AND action_time IS NOT NULL"
)


def union_action_logs(logs: ActionLogs) -> DataFrame:
    """Union the three logs without validation, returning the action columns, raw ``dt`` and ``source_table``."""
    return logs.stack(
        lambda log, layout: log.selectExpr(
            "customer_id",
            f"{layout.item} AS item_id",
            f"{layout.time} AS action_time",
            f"{layout.action_type} AS action_type",
            f"{layout.partition} AS dt",
            f"'{layout.table}' AS source_table",
        )
    )


def get_valid_actions(logs: ActionLogs) -> DataFrame:
    """Return the actions eligible for a history: those with a non-null customer, item and timestamp.

    Duplicates are kept. Adds ``arrival_day``, the row's partition date, which is null if that date is invalid.
    """
    valid_actions = union_action_logs(logs).filter(IS_COMPLETE)
    return valid_actions.select(
        *ACTION_COLUMNS, parse_partition_day(col("dt")).alias("arrival_day")
    )


def build_unified_actions(logs: ActionLogs) -> DataFrame:
    """Build the published action table ``(customer_id, item_id, timestamp, dt, action_type)``.

    Both ids are required, but the timestamp may be null. For orders, ``dt`` is derived from ``order_date``.
    """

    def normalise_log(log: DataFrame, layout: LogLayout) -> DataFrame:
        dt = col(layout.partition)
        return log.filter(
            f"customer_id IS NOT NULL AND {layout.item} IS NOT NULL"
        ).select(
            "customer_id",
            col(layout.item).alias("item_id"),
            col(layout.time).alias("timestamp"),
            (parse_partition_day(dt).cast("string") if layout is ORDERS else dt).alias(
                "dt"
            ),
            lit(layout.action_type).alias("action_type"),
        )

    return logs.stack(normalise_log)


def filter_by_time_range(
    actions: DataFrame, start: Day, end: Day | None = None
) -> DataFrame:
    """Keep actions from midnight on ``start`` (inclusive) to midnight on ``end`` (exclusive), if given."""
    in_range = col("action_time") >= start_of_day(day_literal(start))
    if end is not None:
        in_range &= col("action_time") < start_of_day(day_literal(end))
    return actions.filter(in_range)


def counts_by_type(suffix: str, condition: str = "true") -> list[Column]:
    """Build ``click_<suffix>``, ``cart_<suffix>`` and ``order_<suffix>`` counts of rows matching ``condition``."""
    return [
        count_if((col("action_type") == code) & expr(condition)).alias(
            f"{name}_{suffix}"
        )
        for name, code in ACTION_TYPES.items()
    ]
