"""Queries for the training set variants and their intermediate stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailset.operators.histories import ranked_entries
from trailset.plans import history_store, single_cutoff, training_set
from trailset.queries.common import (
    ACTION_CTES,
    HISTORY_ARRAYS_SQL,
    CUTOFF,
    DAY_AFTER_PERIOD,
    IMPRESSION_CTES,
    COMMON_CTES,
    day_sql,
    entries_sql,
    padded_sql,
    read_histories,
    training_rows_sql,
)
from trailset.reports.quality import validate_training_set
from trailset.settings import Day
from trailset.sources.logs import read_action_logs, read_impressions, read_logs
from trailset.sources.parquet import read_with_file_schema
from trailset.sources.scratch import scratch_folder


def training_set_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one training row per shown item, with the customer's latest 1000 actions before the impression day."""
    output_path = scratch_folder(spark, "training-set")
    return training_set.build_training_set(
        *read_logs(spark, data_dir), output_path
    ).rows


TRAINING_SET_POINT_IN_TIME_SQL = f"WITH {COMMON_CTES} {training_rows_sql()}"


def training_set_daily_run(
    spark: SparkSession, data_dir: str, day: Day = CUTOFF
) -> DataFrame:
    """Write one day's training rows from the partitions that had arrived before that day."""
    return training_set.run_day(
        *read_logs(spark, data_dir), scratch_folder(spark, "daily-run"), day
    ).rows


TRAINING_SET_DAILY_RUN_SQL = f"""
    WITH {COMMON_CTES},
    arrived AS (
        SELECT dt, customer_id, {HISTORY_ARRAYS_SQL}
        FROM {entries_sql(f"d.dt = '{CUTOFF}' AND arrival_day BETWEEN d.day - 365 AND d.day - 1")} GROUP BY ALL)
    {training_rows_sql(histories="arrived")} WHERE dt = '{CUTOFF}'"""


def training_set_backfill_resume(
    spark: SparkSession, data_dir: str, stop_after: Day = CUTOFF
) -> DataFrame:
    """Backfill up to ``stop_after``, resume over the full date range, and summarise the output by day."""
    inputs = read_logs(spark, data_dir)
    output_path = scratch_folder(spark, "backfill")
    training_set.backfill(*inputs, output_path, last_day=stop_after)
    training_set.backfill(*inputs, output_path)
    return training_set.daily_summary(
        training_set.read_training_set(spark, output_path)
    )


TRAINING_SET_BACKFILL_RESUME_SQL = f"""
    SELECT dt, count(*) AS training_rows, sum(is_order)::BIGINT AS ordered_rows,
           count(DISTINCT customer_id) AS customers,
           sum(len(list_filter(action_types, lambda code: code = 1)))::BIGINT AS click_slots,
           sum(len(list_filter(action_types, lambda code: code = 2)))::BIGINT AS cart_slots,
           sum(len(list_filter(action_types, lambda code: code = 3)))::BIGINT AS order_slots
    FROM ({TRAINING_SET_POINT_IN_TIME_SQL}) GROUP BY dt"""


def training_set_from_sparse_store(
    spark: SparkSession, data_dir: str, length: int = 50
) -> DataFrame:
    """Store histories and shown items separately, then read them as training rows with sequences of ``length``."""
    store_path = scratch_folder(spark, "sparse-set")
    impressions = read_impressions(spark, data_dir)
    logs = read_action_logs(spark, data_dir)
    history_store.write_sparse_training_set(impressions, logs, store_path)
    return history_store.read_dense_training_set(spark, store_path, length)


TRAINING_SET_FROM_SPARSE_STORE_SQL = (
    f"WITH {COMMON_CTES} {training_rows_sql(length=50)}"
)


def training_set_single_cutoff(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Build one unvalidated row per impression array element, reusing one history per customer across all days."""
    return single_cutoff.run_single_cutoff(*read_logs(spark, data_dir), cutoff).rows


TRAINING_SET_SINGLE_CUTOFF_SQL = f"""
    WITH {COMMON_CTES}
    SELECT dt, customer_id, ranking_id, item_id AS impression_item, is_order,
           CASE WHEN h.action_items IS NOT NULL THEN {padded_sql("h.action_items")} END AS action_items,
           CASE WHEN h.action_types IS NOT NULL THEN {padded_sql("h.action_types")} END AS action_types
    FROM elements LEFT JOIN (SELECT customer_id, {HISTORY_ARRAYS_SQL} FROM cutoff_entries GROUP BY ALL) h USING (customer_id)"""


def training_set_validation(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF
) -> DataFrame:
    """Write the single-cutoff training set and count the output rows that fail each data quality check."""
    output_path = scratch_folder(spark, "single-cutoff-set")
    single_cutoff.run_single_cutoff(
        *read_logs(spark, data_dir), cutoff, output=output_path
    )
    return validate_training_set(read_with_file_schema(spark, output_path))


TRAINING_SET_VALIDATION_SQL = f"""
    SELECT check_name, rows_checked, rows_failed FROM (
        UNPIVOT (
            SELECT count(*) AS rows_checked,
                   count(*) FILTER ({day_sql("dt")} IS NULL) AS bad_dt,
                   count(*) FILTER (customer_id IS NULL) AS null_customer,
                   count(*) FILTER (impression_item IS NULL) AS null_item,
                   count(*) FILTER (is_order IS NULL) AS null_label,
                   count(*) FILTER (action_items IS NULL OR action_types IS NULL) AS null_arrays,
                   count(*) FILTER (len(action_items) <> 1000 OR len(action_types) <> 1000) AS wrong_length,
                   count(*) FILTER (regexp_matches(array_to_string(action_types, ''), '0[^0]')) AS padding_gap,
                   count(*) FILTER (len(list_filter(list_zip(action_items, action_types),
                                    lambda slot: slot[1] = 0 AND slot[2] <> 0)) > 0) AS item_like_padding
            FROM ({TRAINING_SET_SINGLE_CUTOFF_SQL}))
        ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME check_name VALUE rows_failed)"""


def unify_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union clicks, add-to-carts and orders into one typed table, dropping rows with a null customer or item ID."""
    return single_cutoff.unify_actions(
        *read_action_logs(spark, data_dir).by_name().values()
    )


UNIFY_ACTIONS_SQL = f"""
    WITH {ACTION_CTES}
    SELECT customer_id, item_id, action_time AS "timestamp",
           if(action_type = 3, ({day_sql("raw_dt[:10]")})::VARCHAR, raw_dt) AS dt, action_type
    FROM log_rows WHERE customer_id IS NOT NULL AND item_id IS NOT NULL"""


def recent_actions_single_cutoff(
    spark: SparkSession, data_dir: str, cutoff: Day = CUTOFF, max_actions: int = 1000
) -> DataFrame:
    """Return each customer's latest actions since the cutoff's lookback start, as an array of (item, type) structs."""
    return single_cutoff.recent_actions(
        unify_actions(spark, data_dir), cutoff, max_actions
    )


RECENT_ACTIONS_SINGLE_CUTOFF_SQL = f"""
    WITH {ACTION_CTES}
    SELECT customer_id, list(struct_pack(item_id, action_type) ORDER BY place) AS recent_actions
    FROM cutoff_entries GROUP BY customer_id"""


def explode_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each carousel's impression array into one row per element, without validation."""
    return single_cutoff.explode_impressions(read_impressions(spark, data_dir))


EXPLODE_IMPRESSIONS_SQL = f"""
    WITH {IMPRESSION_CTES} SELECT dt, ranking_id, customer_id, item_id, is_order FROM elements"""


def ranked_actions_skew_safe(
    spark: SparkSession, data_dir: str, day: Day = DAY_AFTER_PERIOD
) -> DataFrame:
    """Rank each customer's latest 1000 actions in the year before ``day``, handling skew from very active customers."""
    return ranked_entries(read_histories(spark, data_dir, day))


RANKED_ACTIONS_SKEW_SAFE_SQL = f"""
    WITH {ACTION_CTES}
    SELECT customer_id, place::INT AS action_rank, item_id, action_type, action_time FROM final_entries"""
