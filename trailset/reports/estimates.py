"""Approximate aggregations using mergeable sketches. Each needs one scan and shuffles only fixed-size summaries."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_sub,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    spark_partition_id,
    to_date,
)

from trailset.functions.clock import format_day, start_of_day
from trailset.functions.parsing import parse_day
from trailset.operators.histories import point_in_time_histories
from trailset.operators.impressions import customer_days
from trailset.settings import DEFAULT_SPEC, HistorySpec

# HyperLogLog with 2^14 registers: at most 16 KB, and a standard error of 0.8%.
HLL_BITS = 14
# KLL sketches of this size estimate quantiles with a rank error of about 0.2%.
KLL_SIZE = 2000
# Pre-aggregate global sketches into this many groups, so no single task merges a sketch from every input split.
MERGE_GROUPS = 256


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)


def _reach_sketches() -> list[Column]:
    return [
        count("*").alias("actions"),
        hll_sketch_agg("customer_id", HLL_BITS).alias("customers"),
        hll_sketch_agg("item_id", HLL_BITS).alias("products"),
    ]


def daily_reach(actions: DataFrame) -> DataFrame:
    """Return exact action counts and approximate distinct customer and product counts per action day and type."""
    sketches = actions.groupBy(
        to_date("action_time").alias("action_day"), "action_type"
    ).agg(*_reach_sketches())
    estimates = {name: hll_sketch_estimate(name) for name in ("customers", "products")}
    return sketches.withColumns({"action_day": format_day("action_day"), **estimates})


def daily_summaries(actions: DataFrame) -> DataFrame:
    """Build one bounded-size sketch row per ``action_day``, to be stored and passed to ``lookback_reach``."""
    return actions.groupBy(to_date("action_time").alias("action_day")).agg(
        *_reach_sketches()
    )


def lookback_reach(
    impressions: DataFrame,
    summaries: DataFrame,
    lookback_days: int = DEFAULT_SPEC.lookback_days,
) -> DataFrame:
    """Count actions and estimate distinct customers and products in each impression day's lookback window."""
    days = (
        impressions.select("dt")
        .distinct()
        .withColumn("day", parse_day(col("dt")))
        .filter("day IS NOT NULL")
    )
    day_offsets = days.withColumn("back", explode(sequence(lit(1), lit(lookback_days))))
    return (
        day_offsets.withColumn("action_day", date_sub("day", "back"))
        .join(summaries, "action_day", "left")
        .groupBy("dt")
        .agg(
            F.sum("actions").alias("actions"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("customers", "products")
            ],
        )
        .fillna(0)
    )


def history_age_quantiles(
    impressions: DataFrame,
    actions: DataFrame,
    spec: HistorySpec = DEFAULT_SPEC,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of history entry age, in seconds, per action type."""
    histories = point_in_time_histories(actions, customer_days(impressions), spec)
    age = (start_of_day(col("day")) - col("action_time")).cast("bigint")
    ranks = lit([percentile / 100 for percentile in percentiles])
    quantiles = kll_sketch_get_quantile_bigint(
        kll_merge_agg_bigint("sketch", KLL_SIZE), ranks
    )
    summary = (
        _with_merge_group(histories)
        .selectExpr(
            "merge_group",
            "day",
            "posexplode(action_times) AS (place, action_time)",
            "action_types",
        )
        .groupBy("merge_group", expr("action_types[place] AS action_type"))
        .agg(
            count("*").alias("entries"),
            kll_sketch_agg_bigint(age, KLL_SIZE).alias("sketch"),
        )
        .groupBy("action_type")
        .agg(F.sum("entries").alias("entries"), quantiles.alias("age_seconds"))
        .withColumn("pct", lit(list(percentiles)))
    )
    return summary.select(
        "action_type", "entries", inline(arrays_zip("pct", "age_seconds"))
    ).select("action_type", "pct", "entries", "age_seconds")


def heavy_hitters(actions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all customers and items with at least ``min_share`` of all actions, and none below half that share.

    The sketches are sized to keep the count error below a tenth of that share.
    """
    top_k = ceil(2 / min_share)
    max_tracked = ceil(40 / min_share)
    key_cols = {"customer": "customer_id", "item": "item_id"}
    partial_sketches = (
        _with_merge_group(actions)
        .groupBy("merge_group")
        .agg(
            count("*").alias("actions"),
            *[
                expr(f"approx_top_k_accumulate({column}, {max_tracked})").alias(kind)
                for kind, column in key_cols.items()
            ],
        )
    )
    # Group by a constant so that empty input, which has no sketches to combine, produces no rows.
    merged_sketches = partial_sketches.groupBy(lit("all")).agg(
        F.sum("actions").alias("total_actions"),
        *[
            expr(f"approx_top_k_combine({kind}, {max_tracked})").alias(kind)
            for kind in key_cols
        ],
    )
    stack_args = ", ".join(
        f"'{kind}', approx_top_k_estimate({kind}, {top_k})" for kind in key_cols
    )
    return (
        merged_sketches.selectExpr(
            "total_actions", f"stack({len(key_cols)}, {stack_args}) AS (key_kind, top)"
        )
        .selectExpr(
            "key_kind", "inline(top) AS (key_id, estimated_actions)", "total_actions"
        )
        .filter(col("estimated_actions") >= 0.75 * min_share * col("total_actions"))
    )
