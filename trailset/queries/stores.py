"""Queries that persist histories and actions to tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from trailset.plans import action_store, history_store
from trailset.plans.history_state import HistoryState
from trailset.plans.restatement import RestatableHistories
from trailset.queries.common import (
    ACTION_CTES,
    HISTORY_ARRAYS_SQL,
    CUTOFF,
    DAY_AFTER_PERIOD,
    LAST_WEEK_START,
    LAST_YEAR_FILTER,
    PERIOD_START,
    COMMON_CTES,
    entries_sql,
    padded_sql,
    ranked_sql,
)
from trailset.settings import Day, as_date
from trailset.sources.logs import in_partitions, read_action_logs, read_impressions
from trailset.sources.scratch import scratch_folder

MONTH_START = "2025-02-01"


def history_sparse_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each point-in-time history once per customer and impression day, without padding."""
    impressions = read_impressions(spark, data_dir)
    logs = read_action_logs(spark, data_dir)
    return history_store.write_sparse_histories(
        impressions, logs, scratch_folder(spark, "sparse-histories")
    )


HISTORY_SPARSE_STORE_SQL = f"""
    WITH {COMMON_CTES}
    SELECT dt, customer_id, coalesce(len(h.action_items), 0)::INT AS history_length,
           coalesce(h.action_items, []) AS action_items, coalesce(h.action_types, []) AS action_types
    FROM customer_days LEFT JOIN histories h USING (dt, customer_id)"""


def history_delta_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta-encode histories: each customer-day stores only the actions since the customer's previous impression day."""
    impressions = read_impressions(spark, data_dir)
    logs = read_action_logs(spark, data_dir)
    return history_store.write_deltas(
        impressions, logs, scratch_folder(spark, "deltas")
    )


HISTORY_DELTA_ENCODE_SQL = f"""
    WITH {COMMON_CTES},
    deltas AS (
        SELECT dt, customer_id, {HISTORY_ARRAYS_SQL}, list(action_time ORDER BY place) AS times
        FROM {entries_sql("previous_day IS NULL OR action_time >= previous_day")} GROUP BY ALL)
    SELECT dt, customer_id, previous_day::VARCHAR AS previous_dt, coalesce(action_items, []) AS delta_items,
           coalesce(action_types, []) AS delta_types, coalesce(times, []) AS delta_times
    FROM customer_days LEFT JOIN deltas USING (dt, customer_id)"""


def history_delta_extend(
    spark: SparkSession, data_dir: str, first_day: Day = LAST_WEEK_START
) -> DataFrame:
    """Write the deltas as of ``first_day``, then incrementally add later days and late-arriving actions."""
    impressions = read_impressions(spark, data_dir)
    logs = read_action_logs(spark, data_dir)
    path = scratch_folder(spark, "deltas")
    initial_impressions = impressions.filter(~in_partitions("dt", first_day, None))
    history_store.write_deltas(initial_impressions, logs.as_known_on(first_day), path)
    return history_store.extend_deltas(impressions, logs, path, first_day)


HISTORY_DELTA_EXTEND_SQL = HISTORY_DELTA_ENCODE_SQL


def history_delta_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deltas, then rebuild the full padded histories using only those deltas."""
    path = scratch_folder(spark, "deltas")
    history_store.write_deltas(
        read_impressions(spark, data_dir), read_action_logs(spark, data_dir), path
    )
    return history_store.rebuild_from_deltas(spark, path)


HISTORY_DELTA_REBUILD_SQL = f"""
    WITH {COMMON_CTES},
    used AS (
        SELECT e.dt, e.customer_id, count(DISTINCT d.day) AS deltas
        FROM entries e JOIN customer_days d ON d.customer_id = e.customer_id AND e.action_time < d.day
        WHERE d.previous_day IS NULL OR e.action_time >= d.previous_day GROUP BY ALL)
    SELECT dt, customer_id, coalesce(deltas, 0)::INT AS deltas_used,
           {padded_sql("action_items")} AS action_items, {padded_sql("action_types")} AS action_types
    FROM customer_days LEFT JOIN histories USING (dt, customer_id) LEFT JOIN used USING (dt, customer_id)"""


def history_late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write histories as of their impression day, merge late-arriving actions, and return the changed histories."""
    logs = read_action_logs(spark, data_dir)
    store = RestatableHistories(spark, scratch_folder(spark, "restatement"))
    store.write_first_version(read_impressions(spark, data_dir), logs)
    return store.merge_late_actions(logs)


HISTORY_LATE_RESTATEMENT_SQL = f"""
    WITH {COMMON_CTES},
    first_version AS (
        SELECT dt, customer_id, {HISTORY_ARRAYS_SQL} FROM {entries_sql("arrival_day IS NULL OR arrival_day < d.day")} GROUP BY ALL)
    SELECT dt, customer_id, coalesce(len(f.action_items), 0)::INT AS old_length,
           len(h.action_items)::INT AS new_length, h.action_items, h.action_types
    FROM histories h LEFT JOIN first_version f USING (dt, customer_id)
    WHERE h.action_items IS DISTINCT FROM f.action_items OR h.action_types IS DISTINCT FROM f.action_types"""


def history_state_upsert(
    spark: SparkSession, data_dir: str, first_day: Day = LAST_WEEK_START, days: int = 7
) -> DataFrame:
    """Initialise the history state from data before ``first_day``, then upsert ``days`` daily partitions in order."""
    logs = read_action_logs(spark, data_dir)
    state = HistoryState(spark, scratch_folder(spark, "history-state"))
    state.start(logs, before=first_day)
    for offset in range(days):
        state.apply_day(logs, as_date(first_day) + timedelta(days=offset))
    return state.histories()


HISTORY_STATE_UPSERT_SQL = f"""
    WITH {ACTION_CTES}
    SELECT customer_id, max(action_time) AS last_action_time, {HISTORY_ARRAYS_SQL}
    FROM {ranked_sql(f"{LAST_YEAR_FILTER} AND arrival_day < DATE '{DAY_AFTER_PERIOD}'")} GROUP BY customer_id"""


def action_partition_range_read(
    spark: SparkSession, data_dir: str, first: Day = MONTH_START, last: Day = CUTOFF
) -> DataFrame:
    """Write all actions partitioned by arrival day, then read only the partitions from ``first`` to ``last``."""
    path = scratch_folder(spark, "actions-by-day")
    action_store.write_by_arrival_day(read_action_logs(spark, data_dir), path)
    return action_store.read_arrival_days(spark, path, first, last)


ACTION_PARTITION_RANGE_READ_SQL = f"""
    WITH {ACTION_CTES}
    SELECT arrival_day::VARCHAR AS dt, customer_id, item_id, action_time, action_type
    FROM actions WHERE arrival_day BETWEEN DATE '{MONTH_START}' AND DATE '{CUTOFF}'"""


def action_store_expire_and_compact(
    spark: SparkSession, data_dir: str, earliest_served_day: Day = PERIOD_START
) -> DataFrame:
    """Append each log to an action store, expire old actions, compact it, and summarise it by day and action type."""
    store = action_store.ActionStore(spark, scratch_folder(spark, "action-store"))
    store.append_each_log(read_action_logs(spark, data_dir))
    store.expire(earliest_served_day)
    store.compact()
    return store.daily_contents()


ACTION_STORE_EXPIRE_AND_COMPACT_SQL = f"""
    WITH {ACTION_CTES}
    SELECT action_time::DATE::VARCHAR AS action_day, action_type, count(*) AS actions,
           count(DISTINCT customer_id) AS customers, min(action_time) AS first_time, max(action_time) AS last_time
    FROM actions WHERE action_time >= DATE '{PERIOD_START}' - 365 GROUP BY ALL"""
