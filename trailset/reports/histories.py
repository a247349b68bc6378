"""Reports on history coverage, storage cost, and data leakage from using a single cutoff."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    expr,
    inline,
    least,
    lit,
    median,
    size,
    to_date,
)

from trailset.functions.clock import format_day, start_of_day
from trailset.functions.sequences import count_occurrences
from trailset.operators.actions import filter_by_time_range
from trailset.operators.deltas import delta_spans
from trailset.operators.histories import (
    count_actions_in_spans,
    day_range,
    histories_since_cutoff,
    point_in_time_histories,
)
from trailset.operators.impressions import (
    customer_days,
    shown_carousels,
    valid_carousels,
)
from trailset.operators.training_rows import join_histories
from trailset.settings import ACTION_TYPES, DEFAULT_SPEC, ORDER, Day, HistorySpec


def coverage_by_day(
    impressions: DataFrame, actions: DataFrame, spec: HistorySpec = DEFAULT_SPEC
) -> DataFrame:
    """Report empty and full history counts, median length, action type counts and mean recency per impression day."""
    histories = point_in_time_histories(actions, customer_days(impressions), spec)
    history_stats = histories.selectExpr(
        "day",
        "action_types",
        "size(action_types) AS length",
        "get(action_times, 0) AS last_action_time",
    )
    return history_stats.groupBy(format_day("day").alias("dt")).agg(
        count("*").alias("customers"),
        count_if(col("length") == 0).alias("cold_customers"),
        count_if(col("length") == spec.max_actions).alias("full_customers"),
        # The exact median keeps one counter per distinct length, so its state is at most max_actions + 1 counters.
        median("length").alias("median_length"),
        *[
            F.sum(count_occurrences("action_types", code)).alias(f"{name}_entries")
            for name, code in ACTION_TYPES.items()
        ],
        avg(datediff("day", to_date("last_action_time"))).alias("mean_idle_days"),
    )


def length_tradeoff(
    impressions: DataFrame,
    actions: DataFrame,
    lookbacks: Sequence[int] = (30, 90, 365),
    lengths: Sequence[int] = (50, 200, 1000, 2000),
) -> DataFrame:
    """Count retained actions, truncated actions and padding for each lookback window and sequence length."""
    window_starts = {f"since_{days}": date_sub("day", days) for days in lookbacks}
    spans = customer_days(impressions).withColumns(window_starts)
    span_counts = count_actions_in_spans(
        actions,
        spans,
        {f"in_{days}": f"since_{days}" for days in lookbacks},
        max(lookbacks),
    )
    metrics_sql = ", ".join(
        f"""struct(
            {days} AS lookback_days,
            {length} AS max_actions,
            count_if(in_{days} = 0) AS cold_days,
            count_if(in_{days} > {length}) AS truncated_days,
            sum(least(in_{days}, {length})) AS kept_actions,
            sum(in_{days}) - sum(least(in_{days}, {length})) AS lost_actions,
            {length} * count(*) - sum(least(in_{days}, {length})) AS padding_slots)"""
        for days in lookbacks
        for length in lengths
    )
    return (
        span_counts.selectExpr(f"array({metrics_sql}) AS choices")
        .select(inline("choices"))
        .fillna(0)
    )


def storage_footprint(
    impressions: DataFrame, actions: DataFrame, spec: HistorySpec = DEFAULT_SPEC
) -> DataFrame:
    """Count the sequence entries required by dense, sparse and delta storage per impression day."""
    item_count = coalesce(array_size(array_compact("impressions.item_id")), lit(0))
    daily_impressions = (
        valid_carousels(impressions)
        .groupBy("customer_id", "day")
        .agg(F.sum(item_count).alias("shown"))
    )
    spans = delta_spans(daily_impressions, spec).withColumn(
        "window_start", date_sub("day", spec.lookback_days)
    )
    span_counts = count_actions_in_spans(
        actions, spans, {"sparse": "window_start", "delta": "since"}, spec.lookback_days
    )
    return span_counts.groupBy(format_day("day").alias("dt")).agg(
        (F.sum("shown") * spec.max_actions).alias("dense_entries"),
        *[
            F.sum(least(kind, lit(spec.max_actions))).alias(f"{kind}_entries")
            for kind in ("sparse", "delta")
        ],
    )


def leak_audit(
    impressions: DataFrame,
    actions: DataFrame,
    cutoff: Day,
    spec: HistorySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Count single-cutoff history entries dated on or after each impression day, and the labels they leak.

    Leaked entries are the most recent in a history, so actions before the first impression day can be skipped.
    """
    carousels = shown_carousels(impressions).select(
        "dt", "day", "customer_id", "impressions"
    )
    first_day, _ = day_range(carousels)
    histories = histories_since_cutoff(
        filter_by_time_range(actions, first_day), cutoff, spec
    )
    leaked_entries = F.filter(
        "entries", lambda entry: entry["action_time"] >= start_of_day(col("day"))
    )
    customer_leakage = (
        join_histories(carousels, histories, ["customer_id"])
        .withColumn("leaked", coalesce(leaked_entries, array()))
        .withColumn(
            "ordered", expr("filter(impressions, shown -> shown.is_order).item_id")
        )
        .withColumn(
            "revealed",
            expr(
                f"filter(ordered, item -> exists(leaked, e -> e.item_id = item AND e.action_type = {ORDER}))"
            ),
        )
        .groupBy("dt", "customer_id")
        .agg(
            F.max(size("leaked")).alias("leaked"),
            F.sum(size("ordered")).alias("ordered"),
            F.sum(size("revealed")).alias("revealed"),
        )
    )
    return customer_leakage.groupBy("dt").agg(
        count("*").alias("customers"),
        count_if(col("leaked") > 0).alias("leaking_customers"),
        F.sum("leaked").alias("leaked_actions"),
        F.sum("ordered").alias("ordered_items"),
        F.sum("revealed").alias("revealed_labels"),
    )
