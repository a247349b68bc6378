"""Queries that check the volume and quality of the input logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailset.queries.common import (
    ACTION_CTES,
    DAY_AFTER_PERIOD,
    LAST_YEAR_FILTER,
    COMMON_CTES,
    day_sql,
    read_actions,
)
from trailset.reports import quality, volumes
from trailset.settings import Day
from trailset.sources.logs import read_action_logs, read_impressions
from trailset.sources.parquet import write_table
from trailset.sources.schemas import INPUT_SCHEMAS
from trailset.sources.scratch import scratch_folder


def run_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report eleven row counts for a pipeline run, from raw inputs to training rows."""
    return volumes.run_volumes(
        read_impressions(spark, data_dir), read_action_logs(spark, data_dir)
    )


RUN_VOLUME_REPORT_SQL = f"""
    WITH {COMMON_CTES}
    SELECT 'click_rows' AS metric, count(*) AS records FROM click_log
    UNION ALL SELECT 'cart_rows', count(*) FROM cart_log
    UNION ALL SELECT 'order_rows', count(*) FROM order_log
    UNION ALL SELECT 'impression_rows', count(*) FROM impression_log
    UNION ALL SELECT 'click_actions', count(*) FROM actions WHERE action_type = 1
    UNION ALL SELECT 'cart_actions', count(*) FROM actions WHERE action_type = 2
    UNION ALL SELECT 'order_actions', count(*) FROM actions WHERE action_type = 3
    UNION ALL SELECT 'empty_lists', count(*) FROM impression_log WHERE coalesce(len(impressions), 0) = 0
    UNION ALL SELECT 'list_elements', count(*) FROM elements
    UNION ALL SELECT 'training_rows', count(*) FROM shown
    UNION ALL SELECT 'rows_without_history', count(*) FROM shown ANTI JOIN entries USING (dt, customer_id)"""


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag date partitions of each input log that are missing or have unusually low or high row counts."""
    return volumes.partition_health(
        read_impressions(spark, data_dir), read_action_logs(spark, data_dir)
    )


DAILY_VOLUME_CHECK_SQL = f"""
    WITH {ACTION_CTES},
    delivered AS (
        SELECT source_table, {day_sql("raw_dt[:10]")} AS day, count(*) AS n
        FROM (SELECT source_table, raw_dt FROM log_rows UNION ALL SELECT 'impression_log', dt FROM impression_log)
        GROUP BY ALL),
    calendar AS (
        SELECT source_table, min(day) AS first_day,
               unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM delivered GROUP BY source_table),
    counted AS (
        SELECT source_table, day::VARCHAR AS dt, coalesce(n, 0) AS row_count,
               CASE WHEN day >= first_day + 7 THEN sum(coalesce(n, 0)) OVER (
                   PARTITION BY source_table ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
               END::BIGINT AS prior_week_rows
        FROM calendar LEFT JOIN delivered USING (source_table, day))
    SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN coalesce(prior_week_rows, 0) = 0 THEN 'no_baseline'
                   WHEN row_count < prior_week_rows / 14 THEN 'low'
                   WHEN row_count > 2 * prior_week_rows / 7 THEN 'high' ELSE 'ok' END AS status
    FROM counted"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag in days between event time and arrival, to help size the reprocessing window."""
    return volumes.arrival_lags(read_actions(spark, data_dir))


LATE_ARRIVAL_PROFILE_SQL = f"""
    WITH {ACTION_CTES},
    lags AS (
        SELECT action_type, (arrival_day - action_time::DATE)::INT AS lag_days,
               cume_dist() OVER (PARTITION BY action_type ORDER BY arrival_day - action_time::DATE) AS share
        FROM actions WHERE arrival_day IS NOT NULL)
    SELECT action_type, lag_days, count(*) AS actions, max(share) AS arrived_share FROM lags GROUP BY ALL"""


def hot_customer_report(
    spark: SparkSession, data_dir: str, day: Day = DAY_AFTER_PERIOD
) -> DataFrame:
    """Report customers who exceed the sequence length or cause data skew, with their oldest retained action time."""
    return volumes.hot_customers(read_actions(spark, data_dir), day)


HOT_CUSTOMER_REPORT_SQL = f"""
    WITH {ACTION_CTES},
    activity AS (
        SELECT customer_id, count(*) AS actions, count(*) / sum(count(*)) OVER () AS action_share,
               count(DISTINCT action_time::DATE)::INT AS active_days
        FROM actions WHERE {LAST_YEAR_FILTER} GROUP BY customer_id)
    SELECT * FROM activity
    JOIN (SELECT customer_id, min(action_time) AS oldest_kept_time FROM final_entries GROUP BY ALL) USING (customer_id)
    WHERE actions > 1000 OR action_share > 0.05"""


def invalid_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records that are invalid for training to a quarantine table, with their rejection reasons."""
    invalid_df = quality.invalid_records(
        read_impressions(spark, data_dir), read_action_logs(spark, data_dir)
    )
    return write_table(
        invalid_df.hint("rebalance"), scratch_folder(spark, "invalid-records")
    )


INVALID_RECORD_QUARANTINE_SQL = f"""
    WITH {COMMON_CTES},
    records AS (
        SELECT source_table,
               CASE WHEN customer_id IS NULL THEN 'null_customer' WHEN item_id IS NULL THEN 'null_item'
                    WHEN action_time IS NULL THEN 'null_time' END AS reason,
               raw_dt AS dt, customer_id, item_id, action_time, NULL::VARCHAR AS ranking_id, NULL::INT AS list_position
        FROM log_rows
        UNION ALL
        SELECT 'impression_log',
               CASE WHEN day IS NULL THEN 'bad_dt' WHEN customer_id IS NULL THEN 'null_customer'
                    WHEN coalesce(len(impressions), 0) = 0 THEN 'empty_list' END,
               dt, customer_id, NULL, NULL, ranking_id, NULL
        FROM carousels
        UNION ALL
        SELECT 'impression_log', 'null_item', dt, customer_id, NULL, NULL, ranking_id, list_position
        FROM elements WHERE day IS NOT NULL AND customer_id IS NOT NULL AND item_id IS NULL)
    SELECT * FROM records WHERE reason IS NOT NULL"""


def id_narrowing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that overflow int32 and count the IDs each would collide with after downcasting."""
    return quality.int32_overflow_ids(
        read_impressions(spark, data_dir), read_action_logs(spark, data_dir)
    )


ID_NARROWING_AUDIT_SQL = f"""
    WITH {COMMON_CTES},
    ids AS (
        SELECT 'customer' AS id_kind, customer_id AS full_id FROM log_rows
        UNION SELECT 'customer', customer_id FROM impression_log
        UNION SELECT 'item', item_id FROM log_rows
        UNION SELECT 'item', item_id FROM elements)
    SELECT id_kind, full_id, (xor(full_id & 4294967295, 2147483648) - 2147483648)::INT AS narrowed_id,
           count(*) OVER (PARTITION BY id_kind, full_id & 4294967295) - 1 AS clashing_ids
    FROM ids QUALIFY full_id NOT BETWEEN -2147483648 AND 2147483647"""


def ranking_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ranking IDs, distinguishing exact duplicates from conflicting versions."""
    return quality.duplicate_ranking_ids(read_impressions(spark, data_dir))


RANKING_ID_CONFLICTS_SQL = """
    SELECT *, greatest(customer_values, dt_values, list_values) > 1 AS conflicting FROM (
        SELECT ranking_id, count(*) AS row_count, count(DISTINCT [customer_id]) AS customer_values,
               count(DISTINCT [dt]) AS dt_values, count(DISTINCT [impressions::VARCHAR]) AS list_values
        FROM impression_log WHERE ranking_id IS NOT NULL GROUP BY ranking_id HAVING count(*) > 1)"""


def item_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that occur in each combination of the four logs."""
    return quality.item_coverage(
        read_impressions(spark, data_dir), read_action_logs(spark, data_dir)
    )


ITEM_ID_COVERAGE_SQL = f"""
    WITH {COMMON_CTES},
    seen AS (
        SELECT bool_or(action_type = 0) AS in_impressions, bool_or(action_type = 1) AS in_clicks,
               bool_or(action_type = 2) AS in_carts, bool_or(action_type = 3) AS in_orders, count(*) AS mentions
        FROM (SELECT item_id, action_type FROM log_rows UNION ALL SELECT item_id, 0 FROM elements)
        WHERE item_id IS NOT NULL GROUP BY item_id)
    SELECT in_impressions, in_clicks, in_carts, in_orders, count(*) AS products, sum(mentions)::BIGINT AS occurrences
    FROM seen GROUP BY ALL"""


def repeated_action_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of duplicate actions, which use up history slots, and timestamps that need a tie-breaker."""
    return quality.duplicate_actions(read_actions(spark, data_dir))


REPEATED_ACTION_REPORT_SQL = f"""
    WITH {ACTION_CTES},
    compared AS (
        SELECT *, count(*) OVER (PARTITION BY customer_id, action_time, item_id, action_type) AS copies,
               count(*) OVER (PARTITION BY customer_id, action_time) AS simultaneous
        FROM actions)
    SELECT action_time::DATE::VARCHAR AS action_day, count(*) AS actions,
           count(*) - count(DISTINCT (customer_id, action_time, item_id, action_type)) AS surplus,
           max(copies) AS most_copies,
           count(DISTINCT (customer_id, action_time)) FILTER (simultaneous > copies) AS tied_moments
    FROM compared GROUP BY ALL"""


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values in every input column, including nested impression fields."""
    return quality.column_profile(
        read_impressions(spark, data_dir), read_action_logs(spark, data_dir)
    )


def _profile_sql(table: str, label: str, source: str, column: str) -> str:
    return f"""
        SELECT '{table}' AS source_table, '{label}' AS column_name, count(*) AS value_count,
               count(*) FILTER ({column} IS NULL) AS null_count, count(DISTINCT {column}) AS distinct_count
        FROM {source}"""


INPUT_COLUMN_PROFILE_SQL = f"WITH {COMMON_CTES}" + " UNION ALL ".join(
    [
        _profile_sql(table, column, table, column)
        for table in ("click_log", "cart_log", "order_log", "impression_log")
        for column in INPUT_SCHEMAS[table].names
        if column != "impressions"
    ]
    + [
        _profile_sql("impression_log", f"impressions.{field}", "elements", field)
        for field in ("item_id", "is_order")
    ]
)
