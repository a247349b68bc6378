"""Simplified job that uses a single cutoff date and one history per customer for all impression days.

It is cheaper than the point-in-time job and does not validate impressions. Its histories have no upper time
bound, so they can leak the purchase a row is labelled with; ``reports.histories.leak_audit`` measures how
often this label leakage occurs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip

from trailset.functions.sequences import SEQUENCE_COLUMNS, unzip_entries
from trailset.operators.actions import build_unified_actions
from trailset.operators.histories import histories_since_cutoff
from trailset.operators.impressions import list_elements
from trailset.operators.training_rows import single_history_rows
from trailset.plans.training_set import JobResult, report_job_result, timed
from trailset.settings import DEFAULT_SPEC, Day, HistorySpec
from trailset.sources.logs import ActionLogs
from trailset.sources.parquet import PADDED_ROWS, write_table
from trailset.sources.pruning import bloom_filter_by_keys
from trailset.sources.schemas import conform_to_schema
from trailset.sources.scratch import stage


def unify_actions(clicks: DataFrame, carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Stage 1: cast the three logs to their schemas and union the rows that have both a customer and an item ID."""
    return build_unified_actions(ActionLogs(clicks, carts, orders, coerce=True))


def recent_actions(
    actions: DataFrame,
    cutoff: Day | None = None,
    max_actions: int = DEFAULT_SPEC.max_actions,
    lookback_days: int = DEFAULT_SPEC.lookback_days,
) -> DataFrame:
    """Stage 2: collect each customer's recent ``(item_id, action_type)`` pairs, newest first.

    ``actions`` is the result of ``unify_actions``. The window starts ``lookback_days`` before ``cutoff``, which
    defaults to today.
    """
    renamed_actions = actions.withColumnRenamed("timestamp", "action_time")
    histories = histories_since_cutoff(
        renamed_actions, cutoff or date.today(), HistorySpec(lookback_days, max_actions)
    )
    action_pairs = arrays_zip("entries.item_id", "entries.action_type")
    return histories.select("customer_id", action_pairs.alias("recent_actions"))


def explode_impressions(impressions: DataFrame) -> DataFrame:
    """Stage 3: cast the impression log to its schema and explode it to one row per array element."""
    return list_elements(conform_to_schema(impressions, "impression_log", coerce=True))


def attach_recent_actions(
    impressions: DataFrame, histories: DataFrame, length: int = DEFAULT_SPEC.max_actions
) -> DataFrame:
    """Stage 4: join the exploded rows of stage 3, or whole carousels, with the stage 2 histories as padded arrays."""
    sequences = histories.select(
        "customer_id", *unzip_entries(*SEQUENCE_COLUMNS, entries="recent_actions")
    )
    return single_history_rows(impressions, sequences, length)


def run_single_cutoff(
    impressions: DataFrame,
    clicks: DataFrame,
    carts: DataFrame,
    orders: DataFrame,
    cutoff: Day | None = None,
    spec: HistorySpec = DEFAULT_SPEC,
    output: str | None = None,
) -> JobResult:
    """Run the four stages and report ``total_records`` and each stage's duration in seconds.

    The first two stages check and count their inputs. Histories are materialized once in scratch space, so the result
    is cheap to read repeatedly. The last stage measures the histories' size for the join. The join and padding run
    immediately if an ``output`` folder is given; otherwise they are evaluated lazily when the rows are read.
    """
    durations: dict[str, float] = {}
    with timed(durations, "action_processing_sec"):
        actions = unify_actions(clicks, carts, orders)
        counts = {"total_actions": actions.count()}
    with timed(durations, "impression_processing_sec"):
        carousels = conform_to_schema(impressions, "impression_log", coerce=True)
        counts["total_records"] = list_elements(carousels).count()
    with timed(durations, "recent_actions_sec"):
        pruned_actions = bloom_filter_by_keys(actions, carousels)
        histories = stage(
            recent_actions(
                pruned_actions, cutoff, spec.max_actions, spec.lookback_days
            ),
            "recent-actions",
        )
    with timed(durations, "training_data_creation_sec"):
        rows = attach_recent_actions(carousels, histories, spec.max_actions)
        if output is not None:
            rows = write_table(rows, output, **PADDED_ROWS)
    return report_job_result("single-cutoff run", rows, counts | durations, **durations)
