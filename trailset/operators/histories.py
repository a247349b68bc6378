"""Action histories: each customer's latest actions, as of a single day or of every impression day.

Both kinds use a two-stage aggregation. A customer's actions are split into groups, and each group is aggregated
into a *block* of its latest ``max_actions``. Histories are then built from the customer's few blocks. The result is
exact, because the top k of a union are among the top k of its parts, and no task ever receives all rows of a very
active customer.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    desc,
    greatest,
    inline_outer,
    least,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    to_date,
    when,
)

from trailset.functions.clock import day_literal, start_of_day
from trailset.functions.sequences import (
    ENTRIES_TYPE,
    ENTRY_FIELDS,
    unzip_entries,
    merge_latest_entries,
)
from trailset.operators.actions import filter_by_time_range
from trailset.operators.ranking import top_per_group
from trailset.settings import DEFAULT_SPEC, Day, HistorySpec, as_date
from trailset.sources.pruning import bloom_filter_by_keys

# Number of salt buckets per customer before the final merge.
SALTS = 32

HISTORY_ARRAYS = ("action_items", "action_types", "action_times")

DayRange = tuple[Day, Day]


def build_history_blocks(
    actions: DataFrame, keys: Sequence[str], max_actions: int
) -> DataFrame:
    """Return one row ``(*keys, entries)`` per key with its latest ``max_actions`` entries, unsorted."""
    newest_first = [desc(field) for field in ENTRY_FIELDS]
    latest_actions = top_per_group(
        actions.select(*keys, *ENTRY_FIELDS), keys, newest_first, max_actions, "place"
    )
    return latest_actions.groupBy(*keys).agg(
        collect_list(struct(*ENTRY_FIELDS)).alias("entries")
    )


def build_salted_blocks(
    actions: DataFrame, keys: Sequence[str], max_actions: int
) -> DataFrame:
    """Return up to ``SALTS`` blocks ``(*keys, entries)`` per key that together contain its latest ``max_actions``.

    The salt is derived from the partition ID rather than the row content. This splits even duplicate rows, and each
    task still shuffles at most ``max_actions`` rows per key. The merged history does not depend on the salting.
    """
    salted = actions.withColumn("salt", spark_partition_id() % SALTS)
    return build_history_blocks(salted, [*keys, "salt"], max_actions).drop("salt")


def collect_latest_actions(actions: DataFrame, max_actions: int) -> DataFrame:
    """Return ``(customer_id, entries)`` with the latest ``max_actions`` of each customer who has actions."""
    return (
        build_salted_blocks(actions, ["customer_id"], max_actions)
        .groupBy("customer_id")
        .agg(merge_latest_entries(max_actions))
    )


def histories_as_of(
    actions: DataFrame, day: Day, spec: HistorySpec = DEFAULT_SPEC
) -> DataFrame:
    """Return ``(customer_id, entries)`` for every non-empty history as of the start of ``day``."""
    return collect_latest_actions(
        filter_by_time_range(actions, spec.window_start(day), day), spec.max_actions
    )


def histories_since_cutoff(
    actions: DataFrame, cutoff: Day, spec: HistorySpec = DEFAULT_SPEC
) -> DataFrame:
    """Like ``histories_as_of`` but with no upper bound: actions after the cutoff are included."""
    return collect_latest_actions(
        filter_by_time_range(actions, spec.window_start(cutoff)), spec.max_actions
    )


def ranked_entries(histories: DataFrame) -> DataFrame:
    """Explode histories to one row per entry, with ``action_rank`` 1 for the customer's latest action."""
    return histories.select(
        "customer_id", posexplode("entries").alias("place", "entry")
    ).selectExpr(
        "customer_id",
        "place + 1 AS action_rank",
        "entry.item_id",
        "entry.action_type",
        "entry.action_time",
    )


def lookback_spans(
    customer_days: DataFrame, spec: HistorySpec = DEFAULT_SPEC
) -> DataFrame:
    """Convert distinct ``(customer_id, day)`` rows to *spans*, each covering the lookback window ``[since, day)``."""
    return customer_days.withColumn("since", date_sub("day", spec.lookback_days))


def point_in_time_histories(
    actions: DataFrame,
    customer_days: DataFrame,
    spec: HistorySpec = DEFAULT_SPEC,
    date_range: DayRange | None = None,
) -> DataFrame:
    """Add to each distinct ``(customer_id, day)`` its action history before the start of that day, newest first.

    The history is returned as the aligned arrays ``action_items``, ``action_types`` and ``action_times``, which are
    empty if there is none. ``date_range`` is the min and max ``day``; if omitted, a small Spark job computes it.
    """
    date_range = date_range or day_range(customer_days)
    if as_date(date_range[0]) == as_date(date_range[1]):
        relevant_actions = bloom_filter_by_keys(
            filter_to_lookback(actions, date_range, spec.lookback_days), customer_days
        )
        latest_actions = collect_latest_actions(
            relevant_actions, spec.max_actions
        ).withColumnRenamed("entries", "found")
        joined = customer_days.join(latest_actions, "customer_id", "left")
        joined = joined.withColumn(
            "found", coalesce("found", array().cast(ENTRIES_TYPE))
        )
        return joined.select(
            *customer_days.columns, *unzip_entries(*HISTORY_ARRAYS, entries="found")
        )
    blocks = build_period_blocks(actions, customer_days, spec, date_range)
    return slice_histories(
        blocks, lookback_spans(customer_days, spec), spec.max_actions
    ).drop("since")


def day_range(df: DataFrame) -> DayRange:
    """Return the min and max ``day`` of ``df``, or an arbitrary range if it is empty."""
    first, last = df.agg(F.min("day"), F.max("day")).first()
    return first or date.min, last or date.min


def filter_to_lookback(
    actions: DataFrame, date_range: DayRange, lookback_days: int
) -> DataFrame:
    """Keep the actions within the lookback window of any day in ``date_range``."""
    first, last = map(day_literal, date_range)
    action_time = col("action_time")
    return actions.filter(
        (action_time >= start_of_day(date_sub(first, lookback_days)))
        & (action_time < start_of_day(last))
    )


def build_period_blocks(
    actions: DataFrame,
    customer_days: DataFrame,
    spec: HistorySpec = DEFAULT_SPEC,
    date_range: DayRange | None = None,
) -> DataFrame:
    """Build blocks of aligned arrays for the histories of ``customer_days``, which must lie within ``date_range``.

    A history must end on a block boundary, so each customer gets one block per day in the range and one for the
    entire lookback before it. Actions outside these histories are filtered out at the scan. Salted partial blocks
    are merged after the shuffle by customer, which slicing the histories requires anyway.
    """
    date_range = date_range or day_range(customer_days)
    relevant_actions = bloom_filter_by_keys(
        filter_to_lookback(actions, date_range, spec.lookback_days), customer_days
    )
    day_offset = datediff(to_date("action_time"), day_literal(date_range[0]))
    with_period = relevant_actions.withColumn("period", greatest(day_offset, lit(-1)))
    partial_blocks = build_salted_blocks(
        with_period, ["customer_id", "period"], spec.max_actions
    ).repartition("customer_id")
    blocks = partial_blocks.groupBy("customer_id", "period").agg(
        merge_latest_entries(spec.max_actions)
    )
    return blocks.select("customer_id", *unzip_entries(*HISTORY_ARRAYS))


def slice_histories(blocks: DataFrame, spans: DataFrame, max_actions: int) -> DataFrame:
    """Add to each span the latest ``max_actions`` entries within it, using the array column names of ``blocks``.

    ``blocks`` has ``customer_id`` and non-empty aligned arrays, including ``action_times``, sorted newest first. A
    customer's blocks must not overlap in time. They are concatenated into one timeline whose size is bounded by the
    date range, however active the customer is. Each history is a slice of it, which avoids joining actions to spans.
    """
    array_columns = [name for name in blocks.columns if name != "customer_id"]
    span_columns = [name for name in spans.columns if name != "customer_id"]
    block = struct(col("action_times")[0].alias("newest"), *array_columns)
    customer_spans = spans.groupBy("customer_id").agg(
        collect_list(struct(*span_columns)).alias("spans")
    )
    customer_blocks = blocks.groupBy("customer_id").agg(
        sort_array(collect_list(block), asc=False).alias("blocks")
    )
    customers = customer_spans.hint("shuffle_hash").join(
        customer_blocks, "customer_id", "left"
    )
    customers = customers.withColumn("blocks", coalesce("blocks", array()))
    slice_bounds_sql = f"struct(span, {_count_entries_since_sql('span.day')} AS too_new, {_count_entries_since_sql('span.since')} AS in_reach)"
    timelines = customers.selectExpr(
        "customer_id",
        f"transform(spans, span -> {slice_bounds_sql}) AS cuts",
        *[f"flatten(blocks.{name}) AS {name}" for name in array_columns],
    )
    # A plain inline would add an empty-array filter, which would evaluate the slice bounds twice.
    return timelines.select(
        "customer_id", inline_outer("cuts"), *array_columns
    ).selectExpr(
        "customer_id",
        "span.*",
        *[
            f"slice({name}, too_new + 1, least(in_reach - too_new, {max_actions})) AS {name}"
            for name in array_columns
        ],
    )


def _count_entries_since_sql(day: str) -> str:
    """Return SQL that counts the entries of ``blocks`` on or after ``day``, scanning at most one block."""
    start = f"CAST({day} AS timestamp_ntz)"
    return f"""aggregate(blocks, 0, (entries, block) -> entries + CASE
        WHEN block.newest < {start} THEN 0
        WHEN element_at(block.action_times, -1) >= {start} THEN size(block.action_times)
        ELSE size(filter(block.action_times, moment -> moment >= {start})) END)"""


def count_actions_in_spans(
    actions: DataFrame,
    customer_days: DataFrame,
    start_columns: dict[str, str],
    lookback_days: int,
) -> DataFrame:
    """Count each customer-day's actions before ``day``, without building histories.

    ``start_columns`` maps each output column to the column of ``customer_days`` holding its start date, at most
    ``lookback_days`` earlier. Other times and customers are filtered out at the scan. Actions are pre-aggregated by
    day, so each customer contributes at most one row per calendar day to the join.
    """
    relevant_actions = bloom_filter_by_keys(
        filter_to_lookback(actions, day_range(customer_days), lookback_days),
        customer_days,
    )
    daily_groups = relevant_actions.groupBy(
        col("customer_id").alias("actor"), to_date("action_time").alias("action_day")
    )
    action_day = col("action_day")
    join_condition = (
        (col("customer_id") == col("actor"))
        & (action_day < col("day"))
        & (action_day >= least("day", *start_columns.values()))
    )
    counts = [
        F.sum(when(action_day >= col(start), col("count")).otherwise(0)).alias(name)
        for name, start in start_columns.items()
    ]
    return (
        customer_days.join(daily_groups.count(), join_condition, "left")
        .groupBy(*customer_days.columns)
        .agg(*counts)
    )
