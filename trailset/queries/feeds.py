"""Queries that parse and ingest the raw text feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailset.operators.feeds import parse_action_feed, parse_impression_feed
from trailset.plans.action_store import ActionStore
from trailset.plans.feed_refresh import refresh_training_set
from trailset.plans.impression_store import ImpressionStore
from trailset.plans.text_feeds import build_training_set_from_feeds, write_feed_tables
from trailset.plans.training_set import build_training_set
from trailset.queries.common import (
    ACTION_CTES,
    HISTORY_ARRAYS_SQL,
    day_sql,
    entries_sql,
    read_actions,
    training_rows_sql,
)
from trailset.sources.logs import read_feeds, read_impressions, read_logs, read_table
from trailset.sources.scratch import scratch_folder


def _id_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *-?[0-9]+ *') THEN try_cast(trim({text}, ' ') AS BIGINT) END"


ACTION_LINE_TERMS = rf"""
    typed_action_lines AS (
        SELECT line_id, received_at,
               CASE WHEN regexp_full_match(log_name, '[ a-zA-Z]*')
                    THEN list_position(['click', 'cart', 'order'], lower(trim(log_name, ' '))) END AS action_type,
               {_id_sql("customer_id")} AS customer_id, {_id_sql("item_id")} AS item_id,
               CASE WHEN {day_sql("trim(occurred_at, ' ')[:10]")} IS NOT NULL AND regexp_full_match(
                        trim(occurred_at, ' ')[11:], '[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')
                    THEN try_cast(trim(occurred_at, ' ') AS TIMESTAMP) END AS action_time
        FROM action_feed),
    action_lines AS (
        SELECT *, CASE WHEN action_type IS NULL THEN 'bad_log' WHEN customer_id IS NULL THEN 'bad_customer'
                       WHEN item_id IS NULL THEN 'bad_item' WHEN action_time IS NULL THEN 'bad_time'
                  END AS reject_reason
        FROM typed_action_lines)"""

IMPRESSION_LINE_TERMS = f"""
    json_lines AS (
        SELECT * REPLACE ({_id_sql("customer_id")} AS customer_id),
               CASE WHEN json_type(try_cast(impressions AS JSON)) = 'ARRAY'
                    THEN json_extract(try_cast(impressions AS JSON), '$[*]') END AS objects
        FROM impression_feed),
    impression_lines AS (
        SELECT line_id, received_at, dt, ranking_id, customer_id,
               list_transform(objects, lambda o: struct_pack(item_id := try_cast(o->>'item_id' AS BIGINT),
                                                             is_order := (o->>'is_order') = 'true')) AS impressions,
               CASE WHEN {day_sql("dt")} IS NULL THEN 'bad_dt' WHEN customer_id IS NULL THEN 'bad_customer'
                    WHEN objects IS NULL OR len(objects) > len(list_filter(objects, lambda o:
                        json_type(o, '$.item_id') IN ('BIGINT', 'UBIGINT')
                        AND try_cast(o->>'item_id' AS BIGINT) IS NOT NULL
                        AND coalesce(json_type(o, '$.is_order'), 'NULL') IN ('BOOLEAN', 'NULL'))) THEN 'bad_list'
               END AS reject_reason
        FROM json_lines),
    last_versions AS (
        SELECT * FROM impression_lines WHERE reject_reason IS NULL
        QUALIFY ranking_id IS NULL
             OR row_number() OVER (PARTITION BY ranking_id ORDER BY received_at DESC, line_id DESC) = 1)"""


def action_feed_enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the action feed schema, write valid and quarantine tables, and return all lines with their status."""
    parsed_df = parse_action_feed(read_table(spark, data_dir, "action_feed"))
    lines_df = write_feed_tables(
        parsed_df, scratch_folder(spark, "action-feed")
    ).all_lines()
    return lines_df.select(
        "line_id",
        "action_type",
        "customer_id",
        "item_id",
        "action_time",
        "reject_reason",
    )


ACTION_FEED_ENFORCE_SCHEMA_SQL = (
    f"WITH {ACTION_LINE_TERMS} SELECT * EXCLUDE (received_at) FROM action_lines"
)


def impression_feed_enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the impression feed schema, including its JSON arrays, and return all lines with their status."""
    parsed_df = parse_impression_feed(read_table(spark, data_dir, "impression_feed"))
    lines_df = write_feed_tables(
        parsed_df, scratch_folder(spark, "impression-feed")
    ).all_lines()
    return lines_df.select(
        "line_id", "dt", "ranking_id", "customer_id", "impressions", "reject_reason"
    )


IMPRESSION_FEED_ENFORCE_SCHEMA_SQL = f"""
    WITH {IMPRESSION_LINE_TERMS}
    SELECT line_id, CASE WHEN reject_reason IS NULL THEN dt END AS dt, ranking_id,
           CASE WHEN reject_reason IS NULL THEN customer_id END AS customer_id,
           CASE WHEN reject_reason IS NULL THEN impressions END AS impressions, reject_reason
    FROM impression_lines"""


def training_set_from_text_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write training rows using only the two text feeds, quarantining malformed lines."""
    return build_training_set_from_feeds(
        *read_feeds(spark, data_dir), scratch_folder(spark, "feed-training-set")
    ).rows


TRAINING_SET_FROM_TEXT_FEEDS_SQL = f"""
    WITH {ACTION_LINE_TERMS}, {IMPRESSION_LINE_TERMS},
    actions AS (SELECT * FROM action_lines WHERE reject_reason IS NULL),
    shown AS (SELECT dt, ranking_id, customer_id, unnest(impressions, recursive := true) FROM last_versions),
    customer_days AS (SELECT DISTINCT customer_id, dt, try_cast(dt AS DATE) AS day FROM shown),
    histories AS (SELECT dt, customer_id, {HISTORY_ARRAYS_SQL} FROM {entries_sql()} GROUP BY ALL)
    {training_rows_sql()}"""


def action_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the action logs into a store, merge in new actions from the feed, and return all stored actions."""
    scratch_dir = scratch_folder(spark, "action-merge")
    store = ActionStore(spark, f"{scratch_dir}/actions")
    store.append(read_actions(spark, data_dir), load="logs")
    store.merge_feed(
        read_table(spark, data_dir, "action_feed"), f"{scratch_dir}/quarantine"
    )
    return store.actions()


ACTION_STORE_MERGE_SQL = f"""
    WITH {ACTION_CTES}, {ACTION_LINE_TERMS},
    stored AS (SELECT customer_id, item_id, action_time, action_type FROM actions),
    delivered AS (SELECT customer_id, item_id, action_time, action_type FROM action_lines WHERE reject_reason IS NULL)
    SELECT *, 'log' AS origin FROM stored
    UNION ALL SELECT *, 'feed' FROM (SELECT * FROM delivered EXCEPT SELECT * FROM stored)"""


def ranking_label_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the impression log, upsert the feed's latest version of each ranking, and return the full table."""
    scratch_dir = scratch_folder(spark, "ranking-upsert")
    store = ImpressionStore(spark, f"{scratch_dir}/impressions")
    store.start(read_impressions(spark, data_dir))
    store.upsert_feed(
        read_table(spark, data_dir, "impression_feed"), f"{scratch_dir}/quarantine"
    )
    return store.carousels()


RANKING_LABEL_UPSERT_SQL = f"""
    WITH {IMPRESSION_LINE_TERMS},
    updates AS (
        SELECT dt, ranking_id, customer_id, impressions, line_id FROM last_versions WHERE ranking_id IS NOT NULL)
    SELECT * FROM updates
    UNION ALL
    SELECT dt, ranking_id, customer_id, impressions, NULL FROM impression_log ANTI JOIN updates USING (ranking_id)"""


def training_set_feed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set from the logs, overwrite date partitions affected by the feeds, and return all rows."""
    logs = read_logs(spark, data_dir)
    output_dir = scratch_folder(spark, "refreshed-set")
    build_training_set(*logs, output_dir)
    return refresh_training_set(*logs, *read_feeds(spark, data_dir), output_dir).rows


TRAINING_SET_FEED_REFRESH_SQL = f"""
    WITH merged AS ({ACTION_STORE_MERGE_SQL}),
    upserted AS (SELECT *, {day_sql("dt")} AS day FROM ({RANKING_LABEL_UPSERT_SQL})),
    listed AS (SELECT dt, day, ranking_id, customer_id, unnest(impressions, recursive := true) FROM upserted),
    shown AS (FROM listed WHERE item_id IS NOT NULL AND customer_id IS NOT NULL AND day IS NOT NULL),
    customer_days AS (SELECT DISTINCT customer_id, dt, day FROM shown),
    histories AS (SELECT dt, customer_id, {HISTORY_ARRAYS_SQL} FROM {entries_sql(source="merged")} GROUP BY ALL)
    {training_rows_sql()}"""
