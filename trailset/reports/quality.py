"""Data-quality reports for the input logs and the generated training set."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    struct,
)

from trailset.functions.clock import format_day
from trailset.functions.parsing import parse_day
from trailset.operators.actions import ACTION_COLUMNS, union_action_logs
from trailset.operators.feeds import first_failure_reason
from trailset.operators.impressions import list_elements, valid_carousels
from trailset.operators.skew import salted_lookup_join
from trailset.settings import DEFAULT_SPEC
from trailset.sources.logs import ActionLogs
from trailset.sources.schemas import SINGLE_CUTOFF_SET, TRAINING_SET, require_schema


def invalid_records(impressions: DataFrame, logs: ActionLogs) -> DataFrame:
    """Return the rows and list elements that are invalid for training, each with its first failure reason."""
    is_null_customer = isnull("customer_id")
    action_reason = first_failure_reason(
        null_customer=is_null_customer,
        null_item=isnull("item_id"),
        null_time=isnull("action_time"),
    )
    actions = union_action_logs(logs).select(
        "source_table",
        action_reason.alias("reason"),
        "dt",
        "customer_id",
        "item_id",
        "action_time",
    )

    carousel_cols = [
        lit("impression_log").alias("source_table"),
        "dt",
        "customer_id",
        "ranking_id",
    ]
    carousel_reason = first_failure_reason(
        bad_dt=parse_day(col("dt")).isNull(),
        null_customer=is_null_customer,
        empty_list=coalesce(array_size("impressions"), lit(0)) == 0,
    )
    carousels = impressions.select(*carousel_cols, carousel_reason.alias("reason"))
    null_items = (
        valid_carousels(impressions)
        .select("*", posexplode("impressions.item_id").alias("place", "item_id"))
        .filter("item_id IS NULL")
        .select(
            *carousel_cols,
            lit("null_item").alias("reason"),
            (col("place") + 1).alias("list_position"),
        )
    )
    records = actions.unionByName(carousels, allowMissingColumns=True).unionByName(
        null_items, allowMissingColumns=True
    )
    return records.filter("reason IS NOT NULL")


def validate_training_set(
    df: DataFrame, sequence_length: int = DEFAULT_SPEC.max_actions
) -> DataFrame:
    """Validate a training set in a single pass and return ``(check_name, rows_checked, rows_failed)``.

    Accepts either training set schema. A schema mismatch raises ``SchemaError`` before any row is read.
    """
    has_boolean_label = dict(df.dtypes).get("is_order") == "boolean"
    require_schema(
        df, SINGLE_CUTOFF_SET if has_boolean_label else TRAINING_SET, "training set"
    )
    # Array searches are much cheaper than a per-element lambda, which is only needed for rows with a padding gap.
    with_padding_stats = df.selectExpr(
        "*",
        "array_position(action_types, 0) AS first_padding",
        "array_position(action_items, 0L) AS first_zero_item",
        "array_size(array_remove(action_types, 0)) AS filled",
    )
    has_padding_gap = "first_padding BETWEEN 1 AND filled"
    has_zero_id = "array_contains(zip_with(action_items, action_types, (item, type) -> item = 0 AND type != 0), true)"
    failure_conditions = {
        "bad_dt": parse_day(col("dt")).isNull(),
        "null_customer": isnull("customer_id"),
        "null_item": isnull("impression_item"),
        "null_label": isnull("is_order"),
        "null_arrays": isnull("action_items") | isnull("action_types"),
        "wrong_length": (array_size("action_items") != sequence_length)
        | (array_size("action_types") != sequence_length),
        "padding_gap": expr(has_padding_gap),
        "item_like_padding": expr(
            f"if({has_padding_gap}, {has_zero_id}, first_zero_item BETWEEN 1 AND filled)"
        ),
    }
    totals = with_padding_stats.agg(
        count("*").alias("rows_checked"),
        *[count_if(failed).alias(name) for name, failed in failure_conditions.items()],
    )
    checks = totals.unpivot(
        "rows_checked", list(failure_conditions), "check_name", "rows_failed"
    )
    return checks.select("check_name", "rows_checked", "rows_failed")


def int32_overflow_ids(impressions: DataFrame, logs: ActionLogs) -> DataFrame:
    """Return customer and item IDs that overflow int32, with their wrapped values and collision counts."""
    all_ids = (
        union_action_logs(logs)
        .selectExpr(
            "stack(2, 'customer', customer_id, 'item', item_id) AS (id_kind, full_id)"
        )
        .union(impressions.selectExpr("'customer'", "customer_id"))
        .union(list_elements(impressions).selectExpr("'item'", "item_id"))
    )
    low_bits = shiftright(shiftleft("full_id", 32), 32).cast("int")
    ids = (
        all_ids.filter("full_id IS NOT NULL")
        .distinct()
        .withColumn("narrowed_id", low_bits)
    )
    collisions = ids.groupBy("id_kind", "narrowed_id").agg(
        (count("*") - 1).alias("clashing_ids")
    )
    overflow_ids = salted_lookup_join(
        ids.filter("full_id != narrowed_id"), collisions, ["id_kind", "narrowed_id"]
    )
    return overflow_ids.select("id_kind", "full_id", "narrowed_id", "clashing_ids")


def duplicate_ranking_ids(impressions: DataFrame) -> DataFrame:
    """Return duplicated ranking IDs; ``conflicting`` is true when their rows are not exact duplicates."""
    fields = {
        "customer_values": "customer_id",
        "dt_values": "dt",
        "list_values": "impressions",
    }
    # Wrap each column in a struct so that null counts as a distinct value.
    distinct_counts = [
        count_distinct(struct(column)).alias(name) for name, column in fields.items()
    ]
    return (
        impressions.filter("ranking_id IS NOT NULL")
        .groupBy("ranking_id")
        .agg(count("*").alias("row_count"), *distinct_counts)
        .filter("row_count > 1")
        .withColumn("conflicting", greatest(*fields) > 1)
    )


def item_coverage(impressions: DataFrame, logs: ActionLogs) -> DataFrame:
    """Count products and their occurrences, grouped by the exact combination of logs they appear in."""
    flags = {
        f"in_{log}s": f"{log}_log" for log in ("impression", "click", "cart", "order")
    }
    impression_items = list_elements(impressions).selectExpr(
        "item_id", "'impression_log'"
    )
    products = (
        union_action_logs(logs)
        .select("item_id", "source_table")
        .union(impression_items)
        .filter("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(
            count("*").alias("mentions"),
            *[
                bool_or(col("source_table") == table).alias(flag)
                for flag, table in flags.items()
            ],
        )
    )
    return products.groupBy(*flags).agg(
        count("*").alias("products"), F.sum("mentions").alias("occurrences")
    )


def duplicate_actions(actions: DataFrame) -> DataFrame:
    """Count, per action day, the duplicates that take up history slots and the timestamps that need tie-breaking."""
    timestamp_counts = (
        actions.groupBy(*ACTION_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy("customer_id", "action_time")
        .agg(
            F.sum("copies").alias("actions"),
            F.max("copies").alias("copies"),
            count("*").alias("different"),
        )
    )
    return timestamp_counts.groupBy(format_day("action_time").alias("action_day")).agg(
        F.sum("actions").alias("actions"),
        F.sum(col("actions") - col("different")).alias("surplus"),
        F.max("copies").alias("most_copies"),
        count_if(col("different") > 1).alias("tied_moments"),
    )


def column_profile(impressions: DataFrame, logs: ActionLogs) -> DataFrame:
    """Return total, null and exact distinct counts for each input column and nested impression field."""
    nested_fields = {f"impressions.{field}": field for field in ("item_id", "is_order")}
    tables = {**logs.by_name(), "impression_log": impressions.drop("impressions")}
    profiles = [
        _profile_columns(df, table, {name: name for name in df.columns})
        for table, df in tables.items()
    ]
    return reduce(
        DataFrame.union,
        [
            *profiles,
            _profile_columns(
                list_elements(impressions), "impression_log", nested_fields
            ),
        ],
    )


def _profile_columns(
    df: DataFrame, table: str, columns: Mapping[str, str]
) -> DataFrame:
    stats_sql = ", ".join(
        f"struct('{label}' AS column_name, count(*) AS value_count, count(*) - count({column}) AS null_count, "
        f"count(DISTINCT {column}) AS distinct_count)"
        for label, column in columns.items()
    )
    return df.selectExpr(f"array({stats_sql}) AS profile").selectExpr(
        f"'{table}' AS source_table", "inline(profile)"
    )
