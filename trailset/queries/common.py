"""Default dates, readers and SQL fragments shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailset.operators.actions import get_valid_actions
from trailset.operators.histories import histories_as_of
from trailset.settings import Day
from trailset.sources.logs import read_action_logs

# The default reporting period: four weeks of impressions, with a cutoff in the middle.
PERIOD_START = "2025-02-15"
CUTOFF = "2025-02-28"
LAST_WEEK_START = "2025-03-08"
DAY_AFTER_PERIOD = "2025-03-15"


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_actions(read_action_logs(spark, data_dir))


def read_histories(spark: SparkSession, data_dir: str, day: Day) -> DataFrame:
    return histories_as_of(read_actions(spark, data_dir), day)


def day_sql(expr: str) -> str:
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS DATE) END"


def padded_sql(array_expr: str, length: int = 1000) -> str:
    return f"list_resize(coalesce({array_expr}, []), {length}, 0)"


def ranked_sql(condition: str, source: str = "actions") -> str:
    """Build a subquery for each customer's latest 1000 actions matching ``condition``, with the rank in ``place``."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {NEWEST_FIRST}) AS place
        FROM {source} WHERE {condition} QUALIFY place <= 1000)"""


def entries_sql(
    condition: str = "true", days_table: str = "customer_days", source: str = "actions"
) -> str:
    """Build a subquery for each customer-day's history entries, using only actions matching ``condition``."""
    return f"""(
        SELECT d.dt, d.day, a.*, row_number() OVER (PARTITION BY d.customer_id, d.day ORDER BY {NEWEST_FIRST}) AS place
        FROM {days_table} d JOIN {source} a
          ON a.customer_id = d.customer_id AND action_time >= d.day - 365 AND action_time < d.day
        WHERE {condition} QUALIFY place <= 1000)"""


def training_rows_sql(
    impressions: str = "shown", histories: str = "histories", length: int = 1000
) -> str:
    return f"""
        SELECT dt, customer_id, ranking_id, item_id AS impression_item, (is_order IS TRUE)::INT AS is_order,
               {padded_sql("action_items", length)} AS action_items,
               {padded_sql("action_types", length)} AS action_types
        FROM {impressions} LEFT JOIN {histories} USING (dt, customer_id)"""


NEWEST_FIRST = "action_time DESC, action_type DESC, item_id DESC"
HISTORY_ARRAYS_SQL = "list(item_id ORDER BY place) AS action_items, list(action_type ORDER BY place) AS action_types"
LAST_YEAR_FILTER = f"action_time >= DATE '{DAY_AFTER_PERIOD}' - 365 AND action_time < DATE '{DAY_AFTER_PERIOD}'"

ACTION_CTES = f"""
    log_rows AS (
        SELECT 'click_log' AS source_table, dt AS raw_dt, customer_id, item_id, click_time AS action_time,
               1 AS action_type FROM click_log
        UNION ALL SELECT 'cart_log', dt, customer_id, config_id, occurred_at, 2 FROM cart_log
        UNION ALL SELECT 'order_log', order_date, customer_id, config_id, occurred_at, 3 FROM order_log),
    actions AS (
        SELECT customer_id, item_id, action_time, action_type, {day_sql("raw_dt[:10]")} AS arrival_day
        FROM log_rows WHERE customer_id IS NOT NULL AND item_id IS NOT NULL AND action_time IS NOT NULL),
    cutoff_entries AS {ranked_sql(f"action_time >= DATE '{CUTOFF}' - 365")},
    final_entries AS {ranked_sql(LAST_YEAR_FILTER)}"""

IMPRESSION_CTES = f"""
    carousels AS (SELECT *, {day_sql("dt")} AS day, row_number() OVER () AS carousel FROM impression_log),
    elements AS (
        SELECT * EXCLUDE (element), element.item_id, element.is_order
        FROM (SELECT * EXCLUDE (impressions), unnest(impressions) AS element,
                     generate_subscripts(impressions, 1)::INT AS list_position FROM carousels)),
    shown AS (SELECT * FROM elements WHERE item_id IS NOT NULL AND customer_id IS NOT NULL AND day IS NOT NULL),
    customer_days AS (
        SELECT *, lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS previous_day
        FROM (SELECT DISTINCT customer_id, dt, day FROM carousels WHERE customer_id IS NOT NULL AND day IS NOT NULL))"""

COMMON_CTES = f"""{ACTION_CTES}, {IMPRESSION_CTES},
    entries AS {entries_sql()},
    histories AS (SELECT dt, customer_id, {HISTORY_ARRAYS_SQL} FROM entries GROUP BY ALL)"""
