"""Reports on the data volume and arrival times of each log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    date_sub,
    datediff,
    element_at,
    explode,
    expr,
    lead,
    lit,
    sequence,
    to_date,
    unix_date,
    when,
)

from trailset.functions.clock import format_day
from trailset.functions.parsing import parse_partition_day
from trailset.operators.actions import (
    IS_COMPLETE,
    counts_by_type,
    union_action_logs,
    filter_by_time_range,
    get_valid_actions,
)
from trailset.operators.histories import (
    count_actions_in_spans,
    lookback_spans,
    collect_latest_actions,
)
from trailset.operators.impressions import shown_items
from trailset.settings import DEFAULT_SPEC, Day, HistorySpec
from trailset.sources.logs import ActionLogs
from trailset.sources.pruning import bloom_filter_by_keys
from trailset.sources.scratch import stage


def run_volumes(
    impressions: DataFrame, logs: ActionLogs, spec: HistorySpec = DEFAULT_SPEC
) -> DataFrame:
    """Return counts of input records, valid actions and resulting training rows as ``(metric, records)``."""
    impression_counts = (
        shown_items(impressions)
        .groupBy("customer_id", "day")
        .agg(count("*").alias("shown"))
    )
    action_counts = count_actions_in_spans(
        get_valid_actions(logs),
        lookback_spans(impression_counts, spec),
        {"actions": "since"},
        spec.lookback_days,
    )
    totals = [
        union_action_logs(logs).agg(
            *counts_by_type("rows"), *counts_by_type("actions", IS_COMPLETE)
        ),
        impressions.selectExpr(
            "count(*) AS impression_rows",
            "count_if(coalesce(array_size(impressions), 0) = 0) AS empty_lists",
            "sum(array_size(impressions)) AS list_elements",
        ),
        action_counts.selectExpr(
            "sum(shown) AS training_rows",
            "sum(shown) FILTER (WHERE actions = 0) AS rows_without_history",
        ),
    ]
    metrics = (df.unpivot([], df.columns, "metric", "records") for df in totals)
    return reduce(DataFrame.union, metrics).fillna(0)


def partition_health(impressions: DataFrame, logs: ActionLogs) -> DataFrame:
    """Classify each log's daily row count against the prior week as missing, no_baseline, low, high or ok."""
    records = (
        union_action_logs(logs)
        .select("source_table", "dt")
        .union(impressions.select(lit("impression_log"), "dt"))
    )
    daily_counts = (
        records.groupBy("source_table", "dt")
        .count()
        .groupBy("source_table", parse_partition_day(col("dt")).alias("delivery_day"))
        .agg(F.sum("count").alias("rows"))
        .filter("delivery_day IS NOT NULL")
    )
    # From here on, each log has one row per calendar day.
    log_window = Window.partitionBy("source_table")
    gap_end = coalesce(
        date_sub(lead("delivery_day").over(log_window.orderBy("delivery_day")), 1),
        "delivery_day",
    )
    date_spine = (
        daily_counts.withColumn("gap_end", gap_end)
        .withColumn(
            "day_number",
            explode(sequence(unix_date("delivery_day"), unix_date("gap_end"))),
        )
        .withColumn("day", date_from_unix_date("day_number"))
        .withColumn("row_count", expr("if(day = delivery_day, rows, 0)"))
    )
    prior_week_window = log_window.orderBy("day").rowsBetween(-7, -1)
    prior_week_rows = when(
        count("*").over(prior_week_window) == 7,
        F.sum("row_count").over(prior_week_window),
    )
    status_sql = """
        CASE WHEN row_count = 0 THEN 'missing'
             WHEN coalesce(prior_week_rows, 0) = 0 THEN 'no_baseline'
             WHEN 2 * 7 * row_count < prior_week_rows THEN 'low'
             WHEN 7 * row_count > 2 * prior_week_rows THEN 'high'
             ELSE 'ok' END
    """
    return date_spine.select(
        "source_table",
        format_day("day").alias("dt"),
        "row_count",
        prior_week_rows.alias("prior_week_rows"),
    ).withColumn("status", expr(status_sql))


def arrival_lags(actions: DataFrame) -> DataFrame:
    """Count actions by type and arrival lag in days, with the cumulative share at each lag."""
    lag_counts = (
        actions.groupBy(
            "action_type",
            datediff("arrival_day", to_date("action_time")).alias("lag_days"),
        )
        .agg(count("*").alias("actions"))
        .filter("lag_days IS NOT NULL")
    )
    type_window = Window.partitionBy("action_type")
    cumulative_share = F.sum("actions").over(type_window.orderBy("lag_days")) / F.sum(
        "actions"
    ).over(type_window)
    return lag_counts.withColumn("arrived_share", cumulative_share)


def hot_customers(
    actions: DataFrame,
    day: Day,
    spec: HistorySpec = DEFAULT_SPEC,
    max_share: float = 0.05,
) -> DataFrame:
    """Return customers exceeding ``spec.max_actions`` or ``max_share`` of actions in ``day``'s lookback window."""
    recent_actions = filter_by_time_range(actions, spec.window_start(day), day)
    agg_exprs = count("*").alias("actions"), count_distinct(
        to_date("action_time")
    ).cast("int").alias("active_days")
    activity = stage(recent_actions.groupBy("customer_id").agg(*agg_exprs), "activity")
    hot_keys = activity.withColumn(
        "action_share", col("actions") / activity.agg(F.sum("actions")).scalar()
    ).filter((col("actions") > spec.max_actions) | (col("action_share") > max_share))
    oldest_kept_times = collect_latest_actions(
        bloom_filter_by_keys(recent_actions, hot_keys), spec.max_actions
    ).select(
        "customer_id",
        element_at("entries", -1)["action_time"].alias("oldest_kept_time"),
    )
    return hot_keys.join(oldest_kept_times, "customer_id").select(
        "customer_id", "actions", "action_share", "active_days", "oldest_kept_time"
    )
