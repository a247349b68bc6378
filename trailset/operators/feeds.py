"""Strict parsing of the text feeds. Each input line yields one row, with a ``reject_reason`` if it is invalid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, isnull, row_number, struct, when

from trailset.functions.parsing import (
    parse_action_type,
    parse_day,
    parse_id,
    parse_item_list,
    parse_time,
)
from trailset.sources.schemas import conform_to_schema

DELIVERY_COLUMNS = ("line_id", "received_at")


def first_failure_reason(**failure_conditions: Column) -> Column:
    """Return the name of the first failure condition that is true, or null if none is."""
    return coalesce(
        *[when(condition, reason) for reason, condition in failure_conditions.items()]
    )


def _original_text(feed: DataFrame) -> Column:
    return struct(
        *[name for name in feed.columns if name not in DELIVERY_COLUMNS]
    ).alias("original")


def parse_action_feed(feed: DataFrame) -> DataFrame:
    """Parse each field independently, preserving the raw text in the ``original`` struct."""
    feed = conform_to_schema(feed, "action_feed")
    parsed = feed.select(
        *DELIVERY_COLUMNS,
        _original_text(feed),
        parse_action_type(col("log_name")).alias("action_type"),
        parse_id(col("customer_id")).alias("customer_id"),
        parse_id(col("item_id")).alias("item_id"),
        parse_time(col("occurred_at")).alias("action_time"),
    )
    reason = first_failure_reason(
        bad_log=isnull("action_type"),
        bad_customer=isnull("customer_id"),
        bad_item=isnull("item_id"),
        bad_time=isnull("action_time"),
    )
    return parsed.withColumn("reject_reason", reason)


def parse_impression_feed(feed: DataFrame) -> DataFrame:
    """Parse each carousel. Rejected lines keep their ranking id and ``original`` text; parsed fields are nulled."""
    feed = conform_to_schema(feed, "impression_feed")
    parsed = feed.select(
        *DELIVERY_COLUMNS,
        _original_text(feed),
        "dt",
        "ranking_id",
        parse_id(col("customer_id")).alias("customer_id"),
        parse_item_list(col("impressions")).alias("impressions"),
    )
    reason = first_failure_reason(
        bad_dt=parse_day(col("dt")).isNull(),
        bad_customer=isnull("customer_id"),
        bad_list=isnull("impressions"),
    )
    is_valid = isnull("reject_reason")
    return parsed.withColumn("reject_reason", reason).withColumns(
        {
            name: when(is_valid, col(name))
            for name in ("dt", "customer_id", "impressions")
        }
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reject_reason IS NULL").drop("original", "reject_reason")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reject_reason IS NOT NULL")


def deduplicate_rankings(carousels: DataFrame) -> DataFrame:
    """Keep the most recently received version of each ranking. Lines with a null ranking id are all kept."""
    fallback_key = when(isnull("ranking_id"), col("line_id"))
    latest_first = Window.partitionBy("ranking_id", fallback_key).orderBy(
        desc("received_at"), desc("line_id")
    )
    return (
        carousels.withColumn("age", row_number().over(latest_first))
        .filter("age = 1")
        .drop("age")
    )
