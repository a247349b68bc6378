"""Incremental refresh of an existing training set with new actions, carousels and label corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trailset.operators.actions import ACTION_COLUMNS, get_valid_actions
from trailset.operators.deltas import filter_spans_with_actions
from trailset.operators.feeds import (
    accepted_lines,
    deduplicate_rankings,
    parse_action_feed,
    parse_impression_feed,
)
from trailset.operators.histories import lookback_spans
from trailset.operators.impressions import shown_carousels
from trailset.operators.skew import salted_lookup_join
from trailset.plans.training_set import (
    JobResult,
    validate_daily_row_counts,
    read_training_set,
    report_job_result,
    write_training_rows,
)
from trailset.settings import DEFAULT_SPEC, HistorySpec
from trailset.sources.logs import ActionLogs
from trailset.sources.parquet import count_rows, clear_day_partitions
from trailset.sources.pruning import bloom_filter_by_keys
from trailset.sources.schemas import conform_to_schema
from trailset.sources.scratch import stage


def refresh_training_set(
    impressions: DataFrame,
    clicks: DataFrame,
    carts: DataFrame,
    orders: DataFrame,
    impression_feed: DataFrame,
    action_feed: DataFrame,
    output_path: str,
    spec: HistorySpec = DEFAULT_SPEC,
) -> JobResult:
    """Rewrite the days affected by the two feeds in the training set at ``output_path``, built from the four logs.

    Malformed lines are skipped. Actions missing from the logs are inserted once, and a ranking's last line replaces
    all carousels with its ID. A day is affected if it gains or loses a carousel, or if a new action falls within the
    lookback window of one of its customers. Pass all lines received since the build; reruns are then idempotent.
    """
    spark = impressions.sparkSession
    logs = ActionLogs(clicks, carts, orders)
    impressions = conform_to_schema(impressions, "impression_log")
    log_actions = get_valid_actions(logs).select(*ACTION_COLUMNS)

    feed_actions = stage(
        accepted_lines(parse_action_feed(action_feed)).select(*ACTION_COLUMNS),
        "delivered-actions",
    )
    existing_actions = bloom_filter_by_keys(
        log_actions, feed_actions, ACTION_COLUMNS
    ).distinct()
    new_actions = stage(
        feed_actions.distinct().join(existing_actions, list(ACTION_COLUMNS), "anti"),
        "new-actions",
    )
    feed_carousels = stage(
        accepted_lines(parse_impression_feed(impression_feed)), "delivered-carousels"
    )
    updates = stage(
        deduplicate_rankings(feed_carousels.filter("ranking_id IS NOT NULL")).select(
            impressions.columns
        ),
        "updates",
    )
    carousels = salted_lookup_join(
        impressions, updates.select("ranking_id"), ["ranking_id"], "anti"
    ).unionByName(updates)

    affected_days = _find_affected_days(
        shown_carousels(impressions), updates, new_actions, spec
    )
    affected_carousels = stage(
        carousels.filter(col("dt").isin(affected_days)), "touched-carousels"
    )
    rows_by_day = write_training_rows(
        affected_carousels,
        log_actions.unionByName(new_actions),
        output_path,
        spec,
        replace=True,
    )
    clear_day_partitions(spark, output_path, set(affected_days) - set(rows_by_day))
    validate_daily_row_counts(
        spark, output_path, dict.fromkeys(affected_days, 0) | rows_by_day
    )

    training_set = read_training_set(spark, output_path)
    tables = {
        "impression_log": impressions,
        **logs.by_name(),
        "impression_feed_read": impression_feed,
        "impression_feed_accepted": feed_carousels,
        "rankings_upserted": updates,
        "action_feed_read": action_feed,
        "action_feed_accepted": feed_actions,
        "actions_added": new_actions,
        "training_rows": training_set,
    }
    rewrite_metrics = {
        "days_rewritten": len(affected_days),
        "rows_rewritten": sum(rows_by_day.values()),
    }
    return report_job_result(
        "refresh", training_set, count_rows(tables) | rewrite_metrics
    )


def _find_affected_days(
    existing_carousels: DataFrame,
    updates: DataFrame,
    new_actions: DataFrame,
    spec: HistorySpec,
) -> list[str]:
    ranking_days = (
        bloom_filter_by_keys(existing_carousels, updates, ["ranking_id"])
        .select("ranking_id", "dt")
        .distinct()
    )
    replaced_rankings = ranking_days.join(
        updates.select("ranking_id"), "ranking_id", "semi"
    )
    customer_days = (
        bloom_filter_by_keys(existing_carousels, new_actions)
        .select("customer_id", "day", "dt")
        .distinct()
    )
    affected_spans = filter_spans_with_actions(
        lookback_spans(customer_days, spec), new_actions
    )
    days = (
        shown_carousels(updates)
        .select("dt")
        .union(replaced_rankings.select("dt"))
        .union(affected_spans.select("dt"))
    )
    return sorted(day for (day,) in days.distinct().collect())
