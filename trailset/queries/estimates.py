"""Approximate queries that trade a bounded error for speed. The SQL here computes the exact reference values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailset.operators.audiences import similar_audiences
from trailset.queries.common import (
    ACTION_CTES,
    DAY_AFTER_PERIOD,
    COMMON_CTES,
    read_actions,
    read_histories,
)
from trailset.reports import estimates
from trailset.settings import Day
from trailset.sources.logs import read_impressions
from trailset.sources.parquet import write_table
from trailset.sources.scratch import scratch_folder


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct customer and product counts for each action log."""
    return estimates.daily_reach(read_actions(spark, data_dir))


EXACT_DAILY_REACH_SQL = f"""
    WITH {ACTION_CTES}
    SELECT action_time::DATE::VARCHAR AS action_day, action_type, count(*) AS actions,
           count(DISTINCT customer_id) AS customers, count(DISTINCT item_id) AS products
    FROM actions GROUP BY ALL"""


def approx_lookback_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compact daily summaries and use them to estimate reach over each impression day's lookback window."""
    summaries_df = estimates.daily_summaries(read_actions(spark, data_dir))
    stored_summaries_df = write_table(
        summaries_df, scratch_folder(spark, "daily-summaries")
    )
    return estimates.lookback_reach(
        read_impressions(spark, data_dir), stored_summaries_df
    )


EXACT_LOOKBACK_REACH_SQL = f"""
    WITH {COMMON_CTES}
    SELECT dt, count(action_time) AS actions,
           count(DISTINCT customer_id) AS customers, count(DISTINCT item_id) AS products
    FROM (SELECT DISTINCT dt, day FROM carousels WHERE day IS NOT NULL)
    LEFT JOIN actions ON action_time >= day - 365 AND action_time < day GROUP BY dt"""


def approx_history_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of action age in training histories, to assess whether a one-year lookback is needed."""
    return estimates.history_age_quantiles(
        read_impressions(spark, data_dir), read_actions(spark, data_dir)
    )


ENTRY_AGES_SQL = f"""
    WITH {COMMON_CTES}
    SELECT action_type, (epoch_us(day::TIMESTAMP) - epoch_us(action_time)) // 1000000 AS age_seconds FROM entries"""


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers and products that account for at least 0.5% of all actions."""
    return estimates.heavy_hitters(read_actions(spark, data_dir))


EXACT_KEY_COUNTS_SQL = f"""
    WITH {ACTION_CTES}
    SELECT 'customer' AS key_kind, customer_id AS key_id, count(*) AS actions FROM actions GROUP BY customer_id
    UNION ALL SELECT 'item', item_id, count(*) FROM actions GROUP BY item_id"""


def approx_similar_items(
    spark: SparkSession, data_dir: str, day: Day = DAY_AFTER_PERIOD
) -> DataFrame:
    """Find product pairs with similar audiences without an all-pairs comparison."""
    return similar_audiences(read_histories(spark, data_dir, day))
