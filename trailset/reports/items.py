"""Product-level reports and features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    desc,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    log2,
    to_date,
    trunc,
    when,
)

from trailset.functions.clock import day_literal, format_day
from trailset.operators.actions import counts_by_type
from trailset.operators.graphs import connected_components, page_rank
from trailset.operators.histories import day_range, filter_to_lookback
from trailset.operators.impressions import shown_items, valid_carousels
from trailset.operators.ranking import top_per_group
from trailset.operators.skew import salted_lookup_join
from trailset.operators.timelines import CUSTOMER_ITEM_KEY, transition_counts
from trailset.settings import ACTION_TYPES, CART, CLICK, DEFAULT_SPEC, ORDER
from trailset.sources.pruning import bloom_filter_by_keys
from trailset.sources.scratch import stage


def _time_if(action_type: int) -> Column:
    return when(col("action_type") == action_type, col("action_time"))


def funnel(impressions: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute each item's conversion funnel: impressions, and customers who clicked, then carted, then ordered."""
    journeys = actions.groupBy(*CUSTOMER_ITEM_KEY).agg(
        F.min(_time_if(CLICK)).alias("first_click"),
        F.max(_time_if(CART)).alias("last_cart"),
        F.max(_time_if(ORDER)).alias("last_order"),
    )
    # A customer completed the funnel if any add-to-cart falls between the first click and the last order.
    carts = actions.filter(col("action_type") == CART).select(
        *CUSTOMER_ITEM_KEY, "action_time"
    )
    candidates = journeys.filter(
        "last_cart >= first_click AND last_order >= first_click"
    )
    conversions = salted_lookup_join(carts, candidates, CUSTOMER_ITEM_KEY).filter(
        "action_time BETWEEN first_click AND last_order"
    )
    step_flags = (
        journeys.selectExpr(
            "item_id",
            "first_click IS NOT NULL AS clicked",
            "last_cart >= first_click AS then_carted",
            "last_order IS NOT NULL AS buyers",
        )
        .unionByName(
            conversions.select(*CUSTOMER_ITEM_KEY)
            .distinct()
            .selectExpr("item_id", "true AS then_ordered"),
            allowMissingColumns=True,
        )
        .unionByName(
            shown_items(impressions).selectExpr("item_id", "true AS shown"),
            allowMissingColumns=True,
        )
    )
    step_cols = ("shown", "clicked", "then_carted", "then_ordered", "buyers")
    return step_flags.groupBy("item_id").agg(
        *[count_if(name).alias(name) for name in step_cols]
    )


def activity_before_shown(
    impressions: DataFrame,
    actions: DataFrame,
    lookback_days: int = DEFAULT_SPEC.lookback_days,
) -> DataFrame:
    """Aggregate all customers' actions on each shown item over the lookback window before each impression day.

    Uses a running sum of deltas to avoid duplicating actions per impression day. Each day's counts are added the
    next day and subtracted ``lookback_days`` later, and totals are returned for the days the item was shown. To keep
    distinct customer counts additive, a visit stops contributing to them when that customer's next one is added.
    """
    count_cols = [f"{name}_count" for name in ACTION_TYPES]
    first_day, last_day = day_range(valid_carousels(impressions))
    visits = (
        filter_to_lookback(actions, (first_day, last_day), lookback_days)
        .groupBy(
            *CUSTOMER_ITEM_KEY, date_add(to_date("action_time"), 1).alias("enters")
        )
        .agg(*counts_by_type("count"), F.max("action_time").alias("time"))
        .withColumn("leaves", date_add("enters", lookback_days))
        .withColumn(
            "superseded",
            least(
                "leaves",
                lead("enters").over(
                    Window.partitionBy(*CUSTOMER_ITEM_KEY).orderBy("enters")
                ),
            ),
        )
    )

    def build_delta_sql(day_col: str, count_sign: int, customer_delta: int) -> str:
        signed_counts = ", ".join(
            f"{count_sign} * {name} AS {name}" for name in count_cols
        )
        return (
            f"struct({day_col} AS day, {signed_counts}, {customer_delta} AS customers)"
        )

    deltas_sql = ", ".join(
        [
            build_delta_sql("enters", 1, 1),
            build_delta_sql("superseded", 0, -1),
            build_delta_sql("leaves", -1, 0),
        ]
    )
    deltas = visits.selectExpr("item_id", "time", f"inline(array({deltas_sql}))")
    impression_days = shown_items(impressions).selectExpr(
        "item_id", "day", "true AS shown"
    )
    metric_cols = [*count_cols, "customers"]
    sum_exprs = [F.sum(name).alias(name) for name in metric_cols]
    daily_deltas = (
        deltas.unionByName(impression_days, allowMissingColumns=True)
        .filter(col("day") <= day_literal(last_day))
        # No totals are needed before the first impression day, so collapse all earlier deltas into that day.
        .groupBy("item_id", greatest("day", day_literal(first_day)).alias("day"))
        .agg(*sum_exprs, F.max("time").alias("time"), F.max("shown").alias("shown"))
    )
    running_window = Window.partitionBy("item_id").orderBy("day")
    running_totals = {
        name: coalesce(F.sum(name).over(running_window), lit(0)) for name in metric_cols
    }
    last_action_time = when(col("customers") > 0, col("time")).alias("last_action_time")
    return (
        daily_deltas.withColumns(
            {**running_totals, "time": F.max("time").over(running_window)}
        )
        .filter("shown")
        .select(
            format_day("day").alias("dt"), "item_id", *metric_cols, last_action_time
        )
    )


def abandoned_carts(
    impressions: DataFrame,
    carts: DataFrame,
    orders: DataFrame,
    lookback_days: int = DEFAULT_SPEC.lookback_days,
) -> DataFrame:
    """Return the items carted but not ordered before each customer-day, and whether they were shown that day.

    Builds the date intervals during which each customer-item pair had an open cart, then matches them against the
    customer's distinct impression days, which are bounded at one per calendar day.
    """
    key_exprs = ["customer_id", "config_id AS item_id"]
    events = carts.selectExpr(
        *key_exprs, "occurred_at AS action_time", f"{CART} AS action_type"
    ).union(orders.selectExpr(*key_exprs, "occurred_at", f"{ORDER}"))
    carousels = valid_carousels(impressions)
    events = bloom_filter_by_keys(
        filter_to_lookback(events, day_range(carousels), lookback_days), carousels
    )
    customer_item_window = Window.partitionBy(*CUSTOMER_ITEM_KEY).orderBy("opened")
    # A day's last event determines the cart state until the next day with events for that customer and item.
    open_intervals = (
        events.dropna()
        .groupBy(*CUSTOMER_ITEM_KEY, to_date("action_time").alias("opened"))
        .agg(
            F.max(_time_if(CART)).alias("last_cart_time"),
            F.max(_time_if(ORDER)).alias("last_order"),
        )
        .withColumn(
            "until",
            least(
                lead("opened").over(customer_item_window),
                date_add("opened", lookback_days),
            ),
        )
        .filter("last_order IS NULL OR last_cart_time > last_order")
        .drop("last_order")
    )
    impression_days = carousels.groupBy("customer_id").agg(
        collect_set("day").alias("days")
    )
    open_carts = salted_lookup_join(
        stage(open_intervals, "open-stretches"), impression_days, ["customer_id"]
    ).selectExpr(
        *CUSTOMER_ITEM_KEY,
        "last_cart_time",
        "explode(filter(days, day -> day > opened AND day <= until)) AS day",
    )
    shown_flags = (
        shown_items(impressions)
        .select(*CUSTOMER_ITEM_KEY, "day")
        .distinct()
        .withColumn("shown", lit(True))
    )
    return open_carts.join(shown_flags, [*CUSTOMER_ITEM_KEY, "day"], "left").select(
        format_day("day").alias("dt"),
        *CUSTOMER_ITEM_KEY,
        "last_cart_time",
        isnotnull("shown").alias("was_shown"),
    )


def weekly_drift(actions: DataFrame) -> DataFrame:
    """Compute the week-over-week Jensen-Shannon divergence, in bits, of the product distribution per action type."""
    week_keys = ["action_type", "week"]
    weekly_counts = actions.groupBy(
        "action_type", trunc(to_date("action_time"), "week").alias("week"), "item_id"
    ).count()
    # Items with the same current and previous counts contribute equally, so each week reduces to a small histogram.
    histogram = (
        weekly_counts.selectExpr(
            "action_type",
            "item_id",
            "stack(2, week, count, 0L, date_add(week, 7), 0L, count) AS (week, now, before)",
        )
        .groupBy(*week_keys, "item_id")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .groupBy(*week_keys, "now", "before")
        .agg(count("*").alias("items"))
    )
    totals = histogram.groupBy(*week_keys).agg(
        expr("sum(now * items) AS actions"), expr("sum(before * items) AS earlier")
    )
    p = col("now") / col("actions")
    q = col("before") / col("earlier")
    js_term = (
        sum(
            when(prob > 0, prob * log2(2 * prob / (p + q))).otherwise(0.0)
            for prob in (p, q)
        )
        / 2
    )
    return (
        histogram.join(totals.filter("actions > 0 AND earlier > 0"), week_keys)
        .groupBy("action_type", format_day("week").alias("week_start"), "actions")
        .agg(
            expr("sum(if(before = 0, items, 0)) AS entering_items"),
            # Clamp to [0, 1] to guard against floating-point rounding error.
            least(greatest(F.sum(js_term * col("items")), lit(0.0)), lit(1.0)).alias(
                "divergence"
            ),
        )
    )


def top_transitions(actions: DataFrame, k: int = 10) -> DataFrame:
    """Return each item's ``k`` most frequent next items, with their share of its outgoing transitions."""
    counts = stage(transition_counts(actions), "transitions")
    totals = counts.groupBy("item_id").agg(F.sum("transitions").alias("outgoing"))
    top_k = top_per_group(
        counts, ["item_id"], [desc("transitions"), "next_item"], k, "next_rank"
    )
    return top_k.join(totals, "item_id").selectExpr(
        "item_id",
        "next_rank",
        "next_item",
        "transitions",
        "transitions / outgoing AS share",
    )


def transition_rank(
    actions: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the item transition graph to score the items customers tend to navigate to."""
    edges = stage(
        transition_counts(actions).toDF("source", "target", "weight"), "transitions"
    )
    scores = page_rank(actions.selectExpr("item_id AS node"), edges, steps, damping)
    incoming_weights = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("incoming")
    )
    return scores.join(incoming_weights, "node", "left").selectExpr(
        "node AS item_id", "score", "coalesce(incoming, 0) AS transitions_in"
    )


def identity_groups(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Group the IDs of each relisted product using connected components over shared variants."""
    columns = ["config_id", "simple_id"]
    listings = stage(
        carts.select(columns)
        .union(orders.select(columns))
        .filter("config_id > 0")
        .distinct(),
        "listings",
    )
    variants = listings.filter("simple_id IS NOT NULL")
    # Linking each product to its variant's minimum product ID yields the same components as linking all pairs.
    min_product_ids = variants.groupBy("simple_id").agg(F.min("config_id").alias("b"))
    edges = salted_lookup_join(variants, min_product_ids, ["simple_id"]).selectExpr(
        "config_id AS a", "b"
    )
    members = stage(
        connected_components(edges).withColumnRenamed("node", "config_id"), "components"
    )
    component_stats = members.groupBy("component").agg(
        F.min("config_id").alias("smallest"), count("*").alias("size")
    )
    return (
        listings.select("config_id")
        .distinct()
        .join(
            salted_lookup_join(members, component_stats, ["component"]),
            "config_id",
            "left",
        )
        .selectExpr(
            "config_id",
            "coalesce(smallest, config_id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )
