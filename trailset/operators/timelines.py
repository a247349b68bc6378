"""Order-dependent operations on full timelines: sessionization, transitions and as-of lookups.

A window partitioned by customer would send a shared guest account to a single task. Skewed timelines are therefore
bucketed into half-hour slots. Rows are processed within their slot, and only the slot summaries, at most a few
rows per half hour, are sorted per customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from trailset.functions.clock import floor_to_minutes
from trailset.functions.sequences import ENTRY_FIELDS
from trailset.operators.actions import ACTION_COLUMNS, counts_by_type
from trailset.operators.skew import salted_lookup_join, split_by_hot_keys
from trailset.session import estimate_num_partitions
from trailset.settings import ACTION_TYPES, DEFAULT_SPEC, ORDER
from trailset.sources.pruning import bloom_filter_by_keys
from trailset.sources.scratch import stage

SLOT_MINUTES = 30
CUSTOMER_ITEM_KEY = ["customer_id", "item_id"]


def sessionize(actions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Return one row per session: a customer's consecutive actions with no gap longer than ``gap_minutes``.

    Non-skewed customers need a single shuffle. For hot customers the slot length equals the gap, so a slot never
    spans two sessions and each session is a sequence of slots. The partition count scales with the action count.
    """
    spark = actions.sparkSession
    regular_actions, hot_actions = split_by_hot_keys(
        actions.select(*ACTION_COLUMNS), ["customer_id"]
    )
    regular_actions = regular_actions.repartition(
        estimate_num_partitions(spark, actions.count()), "customer_id"
    )
    with_slot = stage(
        hot_actions.withColumn("slot", floor_to_minutes("action_time", gap_minutes)),
        "hot-timelines",
    )
    slots = _with_session_number(
        with_slot.groupBy("customer_id", "slot").agg(*_time_bound_aggs()),
        "first",
        "last",
        gap_minutes,
    )
    num_hot_partitions = estimate_num_partitions(spark, with_slot.count())
    hot_sessions = _aggregate_sessions(
        salted_lookup_join(
            with_slot, slots, ["customer_id", "slot"], partitions=num_hot_partitions
        )
    )
    return _aggregate_sessions(
        _with_session_number(regular_actions, "action_time", "action_time", gap_minutes)
    ).union(hot_sessions)


def _time_bound_aggs() -> list[Column]:
    return [F.min("action_time").alias("first"), F.max("action_time").alias("last")]


def _with_session_number(
    intervals: DataFrame, start_column: str, end_column: str, gap_minutes: int
) -> DataFrame:
    """Add ``session_number`` to each customer's time intervals, bounded by ``start_column`` and ``end_column``."""
    customer_window = Window.partitionBy("customer_id").orderBy(start_column)
    is_same_session = col(start_column) <= lag(end_column).over(customer_window) + expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    flagged = intervals.withColumn("starts", when(is_same_session, 0).otherwise(1))
    return flagged.withColumn(
        "session_number", F.sum("starts").over(customer_window).cast("int")
    )


def _aggregate_sessions(actions: DataFrame) -> DataFrame:
    session_keys = ["customer_id", "session_number"]
    per_item = actions.groupBy(*session_keys, "item_id").agg(
        *_time_bound_aggs(), *counts_by_type("count")
    )
    return per_item.groupBy(*session_keys).agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        *[F.sum(f"{name}_count").alias(f"{name}_count") for name in ACTION_TYPES],
        count("*").alias("distinct_items"),
    )


def transition_counts(actions: DataFrame) -> DataFrame:
    """Count direct transitions between different items, returning ``(item_id, next_item, transitions)``."""
    regular_actions, hot_actions = split_by_hot_keys(
        actions.select(*ACTION_COLUMNS), ["customer_id"]
    )
    next_item = lead("item_id").over(
        Window.partitionBy("customer_id").orderBy(*ENTRY_FIELDS)
    )
    transitions = regular_actions.select("item_id", next_item.alias("next_item")).union(
        _transitions_by_slot(hot_actions)
    )
    return (
        transitions.filter("item_id != next_item")
        .groupBy("item_id", "next_item")
        .agg(count("*").alias("transitions"))
    )


def _transitions_by_slot(actions: DataFrame) -> DataFrame:
    """Return ``(item_id, next_item)`` for each pair of consecutive actions.

    Actions are deduplicated first, since duplicates are adjacent, share an item and produce no transition.
    """
    deduplicated = actions.distinct().withColumn(
        "slot", floor_to_minutes("action_time", SLOT_MINUTES)
    )
    slot_window = Window.partitionBy("customer_id", "slot").orderBy(*ENTRY_FIELDS)
    with_next_item = deduplicated.select(
        "customer_id",
        "slot",
        "item_id",
        row_number().over(slot_window).alias("place"),
        lead("item_id").over(slot_window).alias("next_item"),
    )
    # The last action of a slot is followed by the first action of the customer's next slot.
    customer_window = Window.partitionBy("customer_id").orderBy("slot", "place")
    cross_slot_transitions = (
        with_next_item.filter("place = 1 OR next_item IS NULL")
        .withColumn("following", lead("item_id").over(customer_window))
        .filter("next_item IS NULL")
        .selectExpr("item_id", "following AS next_item")
    )
    return with_next_item.select("item_id", "next_item").union(cross_slot_transitions)


def attribute_orders(
    actions: DataFrame, lookback_days: int = DEFAULT_SPEC.lookback_days
) -> DataFrame:
    """Return each order with the customer's last click, last cart and click count for that item in the lookback.

    To avoid joining orders to clicks, running totals are evaluated at two timestamps and subtracted: the order
    time and the instant before its lookback window starts.
    """
    lookback = expr(f"INTERVAL {lookback_days} DAYS")
    orders = actions.filter(col("action_type") == ORDER).select(
        *CUSTOMER_ITEM_KEY, col("action_time").alias("order_time")
    )
    touchpoints = actions.filter(col("action_type") != ORDER).select(*ACTION_COLUMNS)
    touchpoints = salted_lookup_join(
        bloom_filter_by_keys(touchpoints, orders, CUSTOMER_ITEM_KEY),
        orders.select(*CUSTOMER_ITEM_KEY).distinct(),
        CUSTOMER_ITEM_KEY,
        "semi",
    )

    before_window_start = col("order_time") - lookback - expr("INTERVAL 1 MICROSECOND")
    as_of_points = orders.withColumn(
        "action_time", explode(array("order_time", before_window_start))
    )
    counts_by_time = (
        touchpoints.unionByName(as_of_points, allowMissingColumns=True)
        .groupBy(*CUSTOMER_ITEM_KEY, "action_time", "order_time")
        .agg(*counts_by_type("count"))
    )
    is_order = col("action_time") == col("order_time")
    per_order = (
        _with_running_totals(stage(counts_by_time, "moments"))
        .filter("order_time IS NOT NULL")
        .groupBy(*CUSTOMER_ITEM_KEY, "order_time")
        .agg(
            *[
                F.max(when(col(name) >= col("order_time") - lookback, col(name))).alias(
                    name
                )
                for name in ("last_click_time", "last_cart_time")
            ],
            F.sum(when(is_order, col("clicks")).otherwise(-col("clicks"))).alias(
                "prior_clicks"
            ),
        )
    )
    return salted_lookup_join(orders, per_order, [*CUSTOMER_ITEM_KEY, "order_time"])


def _with_running_totals(counts_by_time: DataFrame) -> DataFrame:
    """Add ``clicks``, ``last_click_time`` and ``last_cart_time`` up to and including each row's time."""
    with_slot = counts_by_time.withColumn(
        "slot", floor_to_minutes("action_time", SLOT_MINUTES)
    )
    aggs = {
        "clicks": F.sum("click_count"),
        "last_click_time": F.max(when(col("click_count") > 0, col("action_time"))),
        "last_cart_time": F.max(when(col("cart_count") > 0, col("action_time"))),
    }
    prior_slots_window = (
        Window.partitionBy(*CUSTOMER_ITEM_KEY)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = (
        with_slot.groupBy(*CUSTOMER_ITEM_KEY, "slot")
        .agg(*[agg.alias(name) for name, agg in aggs.items()])
        .select(
            *CUSTOMER_ITEM_KEY,
            "slot",
            coalesce(F.sum("clicks").over(prior_slots_window), lit(0)).alias(
                "earlier_clicks"
            ),
            F.max("last_click_time").over(prior_slots_window).alias("earlier_click"),
            F.max("last_cart_time").over(prior_slots_window).alias("earlier_cart"),
        )
    )
    slot_window = Window.partitionBy(*CUSTOMER_ITEM_KEY, "slot").orderBy("action_time")
    return with_slot.join(prior_totals, [*CUSTOMER_ITEM_KEY, "slot"]).withColumns(
        {
            "clicks": col("earlier_clicks") + aggs["clicks"].over(slot_window),
            "last_click_time": greatest(
                "earlier_click", aggs["last_click_time"].over(slot_window)
            ),
            "last_cart_time": greatest(
                "earlier_cart", aggs["last_cart_time"].over(slot_window)
            ),
        }
    )
