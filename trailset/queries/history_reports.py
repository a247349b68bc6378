"""Queries that profile customer histories and their relationship to the purchase labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailset.queries.common import (
    CUTOFF,
    IMPRESSION_CTES,
    COMMON_CTES,
    entries_sql,
    read_actions,
)
from trailset.reports import histories, labels
from trailset.settings import Day
from trailset.sources.logs import read_impressions, read_table


def history_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cold-start customers, full-length sequences and history composition per impression day."""
    return histories.coverage_by_day(
        read_impressions(spark, data_dir), read_actions(spark, data_dir)
    )


HISTORY_COVERAGE_BY_DAY_SQL = f"""
    WITH {COMMON_CTES},
    measured AS (
        SELECT dt, customer_id, count(place) AS length, count(*) FILTER (action_type = 1) AS clicks,
               count(*) FILTER (action_type = 2) AS carts, count(*) FILTER (action_type = 3) AS bought,
               min(day - action_time::DATE) AS idle_days
        FROM customer_days LEFT JOIN entries USING (dt, day, customer_id) GROUP BY ALL)
    SELECT dt, count(*) AS customers, count(*) FILTER (length = 0) AS cold_customers,
           count(*) FILTER (length = 1000) AS full_customers, median(length) AS median_length,
           sum(clicks)::BIGINT AS click_entries, sum(carts)::BIGINT AS cart_entries,
           sum(bought)::BIGINT AS order_entries, avg(idle_days) AS mean_idle_days
    FROM measured GROUP BY dt"""


def history_length_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lookback windows and sequence lengths by retained actions and padding overhead."""
    return histories.length_tradeoff(
        read_impressions(spark, data_dir), read_actions(spark, data_dir)
    )


HISTORY_LENGTH_TRADEOFF_SQL = f"""
    WITH {COMMON_CTES},
    choices AS (
        SELECT lookback_days, unnest([50, 200, 1000, 2000]) AS max_actions
        FROM (SELECT unnest([30, 90, 365]) AS lookback_days)),
    counted AS (
        SELECT lookback_days, count(action_time) AS n
        FROM (SELECT *, unnest([30, 90, 365]) AS lookback_days FROM customer_days) d
        LEFT JOIN actions a
          ON a.customer_id = d.customer_id AND action_time >= day - lookback_days AND action_time < day
        GROUP BY lookback_days, d.customer_id, day)
    SELECT lookback_days, max_actions, count(*) FILTER (n = 0) AS cold_days,
           count(*) FILTER (n > max_actions) AS truncated_days,
           coalesce(sum(least(n, max_actions)) FILTER (n IS NOT NULL), 0)::BIGINT AS kept_actions,
           sum(greatest(n - max_actions, 0))::BIGINT AS lost_actions,
           sum(greatest(max_actions - n, 0))::BIGINT AS padding_slots
    FROM choices LEFT JOIN counted USING (lookback_days) GROUP BY ALL"""


def history_storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sequence entries required by dense, sparse and delta storage per impression day."""
    return histories.storage_footprint(
        read_impressions(spark, data_dir), read_actions(spark, data_dir)
    )


HISTORY_STORAGE_FOOTPRINT_SQL = f"""
    WITH {COMMON_CTES}, deltas AS {entries_sql("previous_day IS NULL OR action_time >= previous_day")}
    SELECT dt, (SELECT 1000 * count(*) FROM shown WHERE dt = d.dt) AS dense_entries,
           (SELECT count(*) FROM entries WHERE dt = d.dt) AS sparse_entries,
           (SELECT count(*) FROM deltas WHERE dt = d.dt) AS delta_entries
    FROM (SELECT DISTINCT dt FROM customer_days) d"""


def single_cutoff_leak_audit(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Measure the temporal and label leakage caused by a single cutoff, per impression day."""
    return histories.leak_audit(
        read_impressions(spark, data_dir), read_actions(spark, data_dir), cutoff
    )


SINGLE_CUTOFF_LEAK_AUDIT_SQL = f"""
    WITH {COMMON_CTES},
    leaks AS (
        SELECT * FROM (SELECT DISTINCT dt, day, customer_id FROM shown) JOIN cutoff_entries USING (customer_id)
        WHERE action_time >= day),
    revealed AS (
        SELECT dt FROM shown SEMI JOIN (SELECT * FROM leaks WHERE action_type = 3) USING (dt, customer_id, item_id)
        WHERE is_order)
    SELECT dt, count(DISTINCT customer_id) AS customers,
           (SELECT count(DISTINCT customer_id) FROM leaks WHERE dt = s.dt) AS leaking_customers,
           (SELECT count(*) FROM leaks WHERE dt = s.dt) AS leaked_actions,
           count(*) FILTER (is_order) AS ordered_items,
           (SELECT count(*) FROM revealed WHERE dt = s.dt) AS revealed_labels
    FROM shown s GROUP BY dt"""


def label_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the purchase labels of shown items with the order log for each day."""
    return labels.reconcile_with_orders(
        read_impressions(spark, data_dir), read_table(spark, data_dir, "order_log")
    )


LABEL_ORDER_RECONCILIATION_SQL = f"""
    WITH {IMPRESSION_CTES},
    checked AS (
        SELECT dt, is_order IS TRUE AS labelled, EXISTS (
            SELECT 1 FROM order_log o WHERE o.customer_id = s.customer_id AND o.config_id = s.item_id
                                        AND o.occurred_at >= s.day AND o.occurred_at < s.day + 2) AS bought
        FROM shown s)
    SELECT dt, count(*) FILTER (labelled AND bought) AS confirmed,
           count(*) FILTER (labelled AND NOT bought) AS label_only,
           count(*) FILTER (NOT labelled AND bought) AS order_only,
           count(*) FILTER (NOT labelled AND NOT bought) AS neither
    FROM checked GROUP BY dt"""


def order_rate_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order rate for each carousel position."""
    return labels.rate_by_position(read_impressions(spark, data_dir))


ORDER_RATE_BY_POSITION_SQL = f"""
    WITH {IMPRESSION_CTES}
    SELECT list_position, count(*) AS shown, count(*) FILTER (is_order) AS ordered,
           count(DISTINCT customer_id) AS customers, avg((is_order IS TRUE)::INT) AS order_rate
    FROM shown GROUP BY list_position"""


def order_rate_by_prior_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order rate of shown items by the type and recency of the customer's latest action on the item."""
    return labels.rate_by_prior_action(
        read_impressions(spark, data_dir), read_actions(spark, data_dir)
    )


_LOCATED_TERM = """
    located AS (
        SELECT * FROM shown LEFT JOIN (
            SELECT dt, customer_id, item_id, min(place) AS first_place, arg_min(action_type, place) AS first_type
            FROM entries GROUP BY ALL) USING (dt, customer_id, item_id))"""

ORDER_RATE_BY_PRIOR_ACTION_SQL = f"""
    WITH {COMMON_CTES}, {_LOCATED_TERM}
    SELECT coalesce(first_type, 0) AS prior_type,
           CASE WHEN first_place IS NULL THEN 0 WHEN first_place <= 10 THEN 10 WHEN first_place <= 100 THEN 100
                ELSE 1000 END AS depth,
           count(*) AS shown, count(*) FILTER (is_order) AS ordered, avg((is_order IS TRUE)::INT) AS order_rate
    FROM located GROUP BY ALL"""


def ranking_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily MRR and NDCG for the logged carousel order and for a reranking by history recency."""
    return labels.ranking_baselines(
        read_impressions(spark, data_dir), read_actions(spark, data_dir)
    )


RANKING_QUALITY_BY_DAY_SQL = f"""
    WITH {COMMON_CTES}, {_LOCATED_TERM},
    ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY carousel, ranker
            ORDER BY if(ranker = 'recency', first_place, 0) NULLS LAST, list_position) AS rank
        FROM (SELECT *, unnest(['logged', 'recency']) AS ranker FROM located)),
    hits AS (
        SELECT *, row_number() OVER (PARTITION BY carousel, ranker ORDER BY rank) AS ideal FROM ranked WHERE is_order),
    scored AS (
        SELECT dt, ranker, 1 / min(rank) AS reciprocal, sum(1 / log2(rank + 1)) / sum(1 / log2(ideal + 1)) AS gain
        FROM hits GROUP BY dt, ranker, carousel)
    SELECT dt, ranker, count(*) AS lists, avg(reciprocal) AS mrr, avg(gain) AS ndcg FROM scored GROUP BY ALL"""
