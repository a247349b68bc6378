"""Streaming queries that process all available input files and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailset.queries.common import (
    ACTION_CTES,
    HISTORY_ARRAYS_SQL,
    DAY_AFTER_PERIOD,
    IMPRESSION_CTES,
    ranked_sql,
)
from trailset.queries.feeds import ACTION_LINE_TERMS
from trailset.queries.training_sets import (
    TRAINING_SET_POINT_IN_TIME_SQL,
    UNIFY_ACTIONS_SQL,
)
from trailset.settings import DEFAULT_SPEC, Day
from trailset.sources.logs import read_action_logs
from trailset.sources.parquet import read_or_empty
from trailset.sources.schemas import TRAINING_SET
from trailset.sources.scratch import scratch_folder
from trailset.streaming import ingest, live_tables, purchases
from trailset.streaming.runtime import StreamRunConfig, stream_action_logs, stream_table


def _output_and_run(spark: SparkSession, label: str) -> tuple[str, StreamRunConfig]:
    base_dir = scratch_folder(spark, label)
    return f"{base_dir}/output", StreamRunConfig(f"{base_dir}/checkpoint")


def stream_unify_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three action logs into one action table with exactly-once semantics."""
    output_path, run_config = _output_and_run(spark, "unified-actions")
    ingest.start_unified_actions(
        stream_action_logs(spark, data_dir), output_path, run_config
    ).awaitTermination()
    return read_or_empty(spark, output_path, ingest.UNIFIED_SCHEMA)


STREAM_UNIFY_ACTIONS_SQL = UNIFY_ACTIONS_SQL


def stream_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows from the carousel impression stream and the static action logs."""
    output_path, run_config = _output_and_run(spark, "training-rows")
    impressions = stream_table(spark, data_dir, "impression_log")
    ingest.start_training_rows(
        impressions, read_action_logs(spark, data_dir), output_path, run_config
    ).awaitTermination()
    return read_or_empty(spark, output_path, TRAINING_SET)


STREAM_TRAINING_ROWS_SQL = TRAINING_SET_POINT_IN_TIME_SQL


def stream_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw action feed lines to a typed table or a quarantine table, and count the outcomes per day."""
    output_path, run_config = _output_and_run(spark, "feed-quarantine")
    ingest.start_feed_routing(
        stream_table(spark, data_dir, "action_feed"), output_path, run_config
    ).awaitTermination()
    return ingest.line_outcomes(ingest.read_feed_tables(spark, output_path))


STREAM_FEED_QUARANTINE_SQL = f"""
    WITH {ACTION_LINE_TERMS}
    SELECT received_at::DATE::VARCHAR AS received_day, coalesce(reject_reason, 'accepted') AS outcome,
           count(*) AS line_count, min(line_id) AS first_line, max(line_id) AS last_line
    FROM action_lines GROUP BY ALL"""


def stream_shown_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirm purchases of shown items with a stream-stream join of impressions and orders."""
    output_path, run_config = _output_and_run(spark, "order-matches")
    streams = [
        stream_table(spark, data_dir, table)
        for table in ("impression_log", "order_log")
    ]
    purchases.start_order_matching(*streams, output_path, run_config).awaitTermination()
    return purchases.read_matches(spark, output_path)


STREAM_SHOWN_ORDER_MATCH_SQL = f"""
    WITH {IMPRESSION_CTES}
    SELECT dt, ranking_id, s.customer_id, item_id, is_order, simple_id, occurred_at AS order_time
    FROM shown s JOIN order_log o
      ON o.customer_id = s.customer_id AND config_id = item_id AND occurred_at >= day AND occurred_at < day + 2"""


def stream_recent_actions(
    spark: SparkSession, data_dir: str, day: Day = DAY_AFTER_PERIOD
) -> DataFrame:
    """Maintain each customer's latest 1000 actions since the start of the lookback window for ``day``."""
    output_path, run_config = _output_and_run(spark, "recent-actions")
    logs = stream_action_logs(spark, data_dir)
    window_start = DEFAULT_SPEC.window_start(day)
    live_tables.start_recent_actions(
        logs, window_start, output_path, run_config
    ).awaitTermination()
    return live_tables.read_recent_actions(spark, output_path)


STREAM_RECENT_ACTIONS_SQL = f"""
    WITH {ACTION_CTES},
    recent AS (
        SELECT *, count(*) OVER (PARTITION BY customer_id) AS actions_seen
        FROM actions WHERE action_time >= DATE '{DAY_AFTER_PERIOD}' - 365)
    SELECT customer_id, actions_seen, max(action_time) AS last_action_time, {HISTORY_ARRAYS_SQL}
    FROM {ranked_sql("true", source="recent")} GROUP BY ALL"""


def stream_hourly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain action log row counts per event-time hour, updating them as late rows arrive."""
    output_path, run_config = _output_and_run(spark, "hourly-volumes")
    live_tables.start_hourly_volumes(
        stream_action_logs(spark, data_dir), output_path, run_config
    ).awaitTermination()
    return live_tables.hourly_volumes_table(spark, output_path).read()


STREAM_HOURLY_VOLUMES_SQL = f"""
    WITH {ACTION_CTES}
    SELECT date_trunc('hour', action_time) AS hour_start, action_type, count(*) AS row_count,
           count(*) FILTER (customer_id IS NULL OR item_id IS NULL) AS invalid_rows
    FROM log_rows WHERE action_time IS NOT NULL GROUP BY ALL"""


def stream_customer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect customers with 20 or more clicks in a one-hour sliding window over the click stream."""
    output_path, run_config = _output_and_run(spark, "bursts")
    live_tables.start_bursts(
        stream_table(spark, data_dir, "click_log"), output_path, run_config
    ).awaitTermination()
    return live_tables.bursts_table(spark, output_path).read()


STREAM_CUSTOMER_BURSTS_SQL = """
    WITH windows AS (
        SELECT customer_id, click_time,
               time_bucket(INTERVAL 30 MINUTE, click_time) - to_minutes(unnest([0, 30])) AS window_start
        FROM click_log WHERE customer_id IS NOT NULL AND item_id IS NOT NULL AND click_time IS NOT NULL)
    SELECT customer_id, window_start, count(*) AS click_count, min(click_time) AS first_click,
           max(click_time) AS last_click
    FROM windows GROUP BY ALL HAVING count(*) >= 20"""
