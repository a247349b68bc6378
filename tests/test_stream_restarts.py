"""Tests that streams produce the same final table after incremental input, restarts and a replayed micro-batch."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.shops import parse_datetime, make_edge_case_shop, write_shop_part
from trailset.queries import streams
from trailset.sources.logs import read_action_logs
from trailset.sources.parquet import read_or_empty
from trailset.sources.schemas import TRAINING_SET
from trailset.streaming import ingest, live_tables, purchases
from trailset.streaming.runtime import StreamRunConfig, stream_action_logs, stream_table


def unified(spark, arriving, at_rest, output, run):
    ingest.start_unified_actions(
        stream_action_logs(spark, arriving), output, run
    ).awaitTermination()
    return read_or_empty(spark, output, ingest.UNIFIED_SCHEMA)


def training_rows(spark, arriving, at_rest, output, run):
    impressions = stream_table(spark, arriving, "impression_log")
    ingest.start_training_rows(
        impressions, read_action_logs(spark, at_rest), output, run
    ).awaitTermination()
    return read_or_empty(spark, output, TRAINING_SET)


def sorted_lines(spark, arriving, at_rest, output, run):
    ingest.start_feed_routing(
        stream_table(spark, arriving, "action_feed"), output, run
    ).awaitTermination()
    return ingest.line_outcomes(ingest.read_feed_tables(spark, output))


def matches(spark, arriving, at_rest, output, run):
    input_streams = [
        stream_table(spark, arriving, table)
        for table in ("impression_log", "order_log")
    ]
    purchases.start_order_matching(*input_streams, output, run).awaitTermination()
    return purchases.read_matches(spark, output)


def recent_actions(spark, arriving, at_rest, output, run):
    live_tables.start_recent_actions(
        stream_action_logs(spark, arriving), "2024-03-15", output, run
    ).awaitTermination()
    return live_tables.read_recent_actions(spark, output)


def hourly_volumes(spark, arriving, at_rest, output, run):
    live_tables.start_hourly_volumes(
        stream_action_logs(spark, arriving), output, run
    ).awaitTermination()
    return live_tables.hourly_volumes_table(spark, output).read()


def bursts(spark, arriving, at_rest, output, run):
    live_tables.start_bursts(
        stream_table(spark, arriving, "click_log"), output, run
    ).awaitTermination()
    return live_tables.bursts_table(spark, output).read()


EXPECTED = {
    unified: streams.STREAM_UNIFY_ACTIONS_SQL,
    training_rows: streams.STREAM_TRAINING_ROWS_SQL,
    sorted_lines: streams.STREAM_FEED_QUARANTINE_SQL,
    matches: streams.STREAM_SHOWN_ORDER_MATCH_SQL,
    recent_actions: streams.STREAM_RECENT_ACTIONS_SQL,
    hourly_volumes: streams.STREAM_HOURLY_VOLUMES_SQL,
    bursts: streams.STREAM_CUSTOMER_BURSTS_SQL,
}


def delete_checkpoint_commit(checkpoint_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit files to simulate a crash just after its output was written."""
    for filename in (str(batch_id), f".{batch_id}.crc"):
        (checkpoint_dir / "commits" / filename).unlink()


@pytest.fixture(scope="module")
def interrupted(spark, shops, tmp_path_factory):
    """Yield a future for each stream's final table, running the streams concurrently in separate Spark sessions."""

    def run_with_restarts(run_stream, base_dir):
        session = spark.newSession()
        shop = make_edge_case_shop()
        checkpoint_dir = base_dir / "checkpoint"
        for part_index in range(3):
            write_shop_part(base_dir / "logs", shop, part_index, files=3)
            result_df = run_stream(
                session,
                f"{base_dir}/logs",
                shops["awkward"],
                f"{base_dir}/out",
                StreamRunConfig(str(checkpoint_dir)),
            )
            if part_index == 1:
                delete_checkpoint_commit(checkpoint_dir, batch_id=1)
        return result_df.toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(purchases, "COMPACT_EVERY", 2)
        yield {
            run_stream: pool.submit(
                run_with_restarts, run_stream, tmp_path_factory.mktemp("stream")
            )
            for run_stream in EXPECTED
        }


@pytest.mark.parametrize("catch_up", EXPECTED)
def test_restarts_and_replays_do_not_drop_or_duplicate_rows(
    interrupted, shops, catch_up
):
    assert_matches_sql(
        interrupted[catch_up].result(), EXPECTED[catch_up], shops["awkward"]
    )


def test_single_customer_batch_reads_one_action_bucket(spark, shops):
    actions = ingest.ActionsByCustomer(
        read_action_logs(spark, shops["awkward"]), buckets=8
    )
    assert len(actions.near(spark.range(7, 8).toDF("customer_id")).inputFiles()) == 1


def test_late_click_reads_one_week_of_window_counts(spark, shops, tmp_path):
    bursts(
        spark,
        shops["awkward"],
        None,
        f"{tmp_path}/out",
        StreamRunConfig(f"{tmp_path}/checkpoint"),
    )
    late_keys_df = spark.sql(
        "SELECT 7L AS customer_id, TIMESTAMP_NTZ'2025-02-14 00:00' AS window_start"
    )
    matched_df = live_tables.window_counts_table(
        spark, f"{tmp_path}/out"
    ).read_matching(late_keys_df, late_keys_df.columns)
    assert (
        collect_sorted_rows(matched_df.select(late_keys_df.columns))
        == [(7, parse_datetime("2025-02-14"))]
        and len(matched_df.inputFiles()) == 1
    )
    assert not (tmp_path / "checkpoint" / "state").exists()
