"""Queries on customer-product interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailset.operators import audiences, timelines
from trailset.queries.common import (
    ACTION_CTES,
    DAY_AFTER_PERIOD,
    IMPRESSION_CTES,
    COMMON_CTES,
    read_actions,
    read_histories,
)
from trailset.reports import items
from trailset.settings import Day
from trailset.sources.logs import read_impressions, read_table

_TRANSITIONS_TERM = """
    moves AS MATERIALIZED (
        SELECT item_id, next_item, count(*) AS transitions,
               count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS share
        FROM (SELECT item_id, lead(item_id) OVER (
                  PARTITION BY customer_id ORDER BY action_time, action_type, item_id) AS next_item FROM actions)
        WHERE item_id <> next_item GROUP BY item_id, next_item)"""


def _read_carts_and_orders(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in ("cart_log", "order_log")]


def action_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's actions, starting a new session after more than 30 minutes of inactivity."""
    return timelines.sessionize(read_actions(spark, data_dir))


ACTION_SESSIONS_SQL = f"""
    WITH {ACTION_CTES},
    gaps AS (SELECT *, lag(action_time) OVER (PARTITION BY customer_id ORDER BY action_time) AS previous FROM actions),
    numbered AS (
        SELECT *, count(*) FILTER (previous IS NULL OR action_time > previous + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY customer_id ORDER BY action_time) AS session
        FROM gaps)
    SELECT customer_id, session::INT AS session_number, min(action_time) AS session_start,
           max(action_time) AS session_end, count(*) FILTER (action_type = 1) AS click_count,
           count(*) FILTER (action_type = 2) AS cart_count, count(*) FILTER (action_type = 3) AS order_count,
           count(DISTINCT item_id) AS distinct_items
    FROM numbered GROUP BY ALL"""


def order_last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the customer's latest click and add-to-cart for that product in the preceding year."""
    return timelines.attribute_orders(read_actions(spark, data_dir))


ORDER_LAST_CLICK_ATTRIBUTION_SQL = f"""
    WITH {ACTION_CTES}, purchases AS (SELECT *, row_number() OVER () AS purchase FROM actions WHERE action_type = 3)
    SELECT o.customer_id, o.item_id, o.action_time AS order_time,
           max(a.action_time) FILTER (a.action_type = 1) AS last_click_time,
           max(a.action_time) FILTER (a.action_type = 2) AS last_cart_time,
           count(*) FILTER (a.action_type = 1) AS prior_clicks
    FROM purchases o LEFT JOIN actions a ON a.customer_id = o.customer_id AND a.item_id = o.item_id
     AND a.action_time BETWEEN o.action_time - INTERVAL 365 DAY AND o.action_time
    GROUP BY purchase, o.customer_id, o.item_id, o.action_time"""


def open_carts_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products carted but not yet ordered as of each customer-day, flagging those shown in a carousel."""
    return items.abandoned_carts(
        read_impressions(spark, data_dir), *_read_carts_and_orders(spark, data_dir)
    )


OPEN_CARTS_POINT_IN_TIME_SQL = f"""
    WITH {IMPRESSION_CTES},
    carted AS (
        SELECT d.dt, day, customer_id, config_id AS item_id, max(occurred_at) AS last_cart_time
        FROM customer_days d JOIN cart_log USING (customer_id)
        WHERE config_id IS NOT NULL AND occurred_at >= day - 365 AND occurred_at < day GROUP BY ALL)
    SELECT dt, customer_id, item_id, last_cart_time, EXISTS (
        SELECT 1 FROM shown s WHERE s.dt = c.dt AND s.customer_id = c.customer_id AND s.item_id = c.item_id
    ) AS was_shown
    FROM carted c WHERE NOT EXISTS (
        SELECT 1 FROM order_log o WHERE o.customer_id = c.customer_id AND o.config_id = c.item_id
                                    AND o.occurred_at >= c.last_cart_time AND o.occurred_at < c.day)"""


def item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's click-to-cart-to-order conversion funnel and impression count."""
    return items.funnel(
        read_impressions(spark, data_dir), read_actions(spark, data_dir)
    )


ITEM_FUNNEL_SQL = f"""
    WITH {COMMON_CTES},
    clicks AS (SELECT customer_id, item_id, min(action_time) AS since FROM actions WHERE action_type = 1 GROUP BY ALL),
    carts AS (
        SELECT customer_id, item_id, min(action_time) AS since FROM clicks c JOIN actions USING (customer_id, item_id)
        WHERE action_type = 2 AND action_time >= c.since GROUP BY ALL),
    purchases AS (
        SELECT DISTINCT customer_id, item_id FROM carts JOIN actions USING (customer_id, item_id)
        WHERE action_type = 3 AND action_time >= since)
    SELECT item_id, (SELECT count(*) FROM shown WHERE item_id = i.item_id) AS shown,
           (SELECT count(*) FROM clicks WHERE item_id = i.item_id) AS clicked,
           (SELECT count(*) FROM carts WHERE item_id = i.item_id) AS then_carted,
           (SELECT count(*) FROM purchases WHERE item_id = i.item_id) AS then_ordered,
           (SELECT count(DISTINCT customer_id) FROM actions WHERE item_id = i.item_id AND action_type = 3) AS buyers
    FROM (SELECT item_id FROM actions UNION SELECT item_id FROM shown) i"""


def item_activity_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all customers' actions on each shown product over the year before the impression day."""
    return items.activity_before_shown(
        read_impressions(spark, data_dir), read_actions(spark, data_dir)
    )


ITEM_ACTIVITY_POINT_IN_TIME_SQL = f"""
    WITH {COMMON_CTES}
    SELECT dt, s.item_id, count(*) FILTER (action_type = 1) AS click_count,
           count(*) FILTER (action_type = 2) AS cart_count, count(*) FILTER (action_type = 3) AS order_count,
           count(DISTINCT customer_id) AS customers, max(action_time) AS last_action_time
    FROM (SELECT DISTINCT dt, day, item_id FROM shown) s
    LEFT JOIN actions a ON a.item_id = s.item_id AND action_time >= day - 365 AND action_time < day
    GROUP BY ALL"""


def item_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in each action log's product distribution (Jensen-Shannon divergence)."""
    return items.weekly_drift(read_actions(spark, data_dir))


ITEM_MIX_DRIFT_SQL = f"""
    WITH {ACTION_CTES},
    shares AS (
        SELECT action_type, week, item_id, count(*) AS n,
               count(*) / sum(count(*)) OVER (PARTITION BY action_type, week) AS p
        FROM (SELECT *, date_trunc('week', action_time)::DATE AS week FROM actions)
        GROUP BY action_type, week, item_id),
    compared AS (
        SELECT *, (coalesce(p, 0) + coalesce(q, 0)) / 2 AS middle
        FROM shares FULL JOIN (SELECT action_type, week + 7 AS week, item_id, p AS q FROM shares)
        USING (action_type, week, item_id))
    SELECT action_type, week::VARCHAR AS week_start, sum(n)::BIGINT AS actions,
           count(*) FILTER (q IS NULL) AS entering_items,
           (sum(p * log2(p / middle)) + sum(q * log2(q / middle))) / 2 AS divergence
    FROM compared GROUP BY action_type, week HAVING count(p) > 0 AND count(q) > 0"""


def item_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ten most frequent successors in customer action sequences."""
    return items.top_transitions(read_actions(spark, data_dir))


ITEM_TRANSITIONS_SQL = f"""
    WITH {ACTION_CTES}, {_TRANSITIONS_TERM}
    SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY transitions DESC, next_item))::INT AS next_rank,
           next_item, transitions, share
    FROM moves QUALIFY next_rank <= 10"""


def item_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products with PageRank over the item transition graph, as a fallback for cold-start customers."""
    return items.transition_rank(read_actions(spark, data_dir))


def _rank_step_sql(step: int) -> str:
    return f"""
    scores_{step + 1} AS MATERIALIZED (
        SELECT item_id, 0.15 / size + 0.85 * (coalesce(inflow, 0) + (
            SELECT coalesce(sum(score), 0) FROM scores_{step} ANTI JOIN moves USING (item_id)) / size) AS score
        FROM catalogue LEFT JOIN (
            SELECT next_item AS item_id, sum(score * share) AS inflow
            FROM moves JOIN scores_{step} USING (item_id) GROUP BY next_item) USING (item_id))"""


ITEM_TRANSITION_RANK_SQL = f"""
    WITH {ACTION_CTES}, {_TRANSITIONS_TERM},
    catalogue AS MATERIALIZED (SELECT item_id, count(*) OVER () AS size FROM (SELECT DISTINCT item_id FROM actions)),
    scores_0 AS (SELECT item_id, 1 / size AS score FROM catalogue),
    {",".join(map(_rank_step_sql, range(20)))}
    SELECT item_id, score,
           (SELECT coalesce(sum(transitions), 0)::BIGINT FROM moves WHERE next_item = s.item_id) AS transitions_in
    FROM scores_20 s"""


def items_sharing_histories(
    spark: SparkSession, data_dir: str, day: Day = DAY_AFTER_PERIOD
) -> DataFrame:
    """Return the ten products that most often co-occur with each product in customer histories."""
    return audiences.top_k_audience_overlaps(read_histories(spark, data_dir, day))


AUDIENCE_OVERLAPS_SQL = f"""
    WITH {ACTION_CTES},
    members AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS audience
        FROM (SELECT DISTINCT customer_id, item_id FROM final_entries))
    SELECT a.item_id, b.item_id AS other_item, least(a.audience, b.audience) AS smaller_audience,
           count(*) AS shared_customers, count(*) / (a.audience + b.audience - count(*)) AS jaccard
    FROM members a JOIN members b ON a.customer_id = b.customer_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.audience, b.audience"""

ITEMS_SHARING_HISTORIES_SQL = f"""
    SELECT item_id,
           (row_number() OVER (PARTITION BY item_id ORDER BY shared_customers DESC, other_item))::INT AS neighbour_rank,
           other_item, shared_customers, jaccard
    FROM ({AUDIENCE_OVERLAPS_SQL}) QUALIFY neighbour_rank <= 10"""


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IDs of relisted products into connected components linked by shared variants."""
    return items.identity_groups(*_read_carts_and_orders(spark, data_dir))


PRODUCT_IDENTITY_GROUPS_SQL = """
    WITH RECURSIVE listings AS (
        SELECT * FROM (SELECT config_id, simple_id FROM cart_log UNION SELECT config_id, simple_id FROM order_log)
        WHERE config_id > 0),
    reachable(config_id, other) AS (
        SELECT config_id, config_id FROM listings
        UNION
        SELECT r.config_id, b.config_id
        FROM reachable r JOIN listings a ON a.config_id = r.other JOIN listings b ON b.simple_id = a.simple_id)
    SELECT config_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reachable GROUP BY config_id"""
