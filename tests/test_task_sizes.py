"""Tests that jobs bound the number of actions sorted per task, so that larger logs do not spill to disk."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.shops import write_shop
from trailset import session
from trailset.plans import monitored_run, training_set
from trailset.queries import streams, training_sets
from trailset.sources import versioned
from trailset.sources.logs import (
    LOG_TABLES,
    read_action_logs,
    read_impressions,
    table_path,
)
from trailset.streaming.ingest import ActionsByCustomer

CUSTOMERS = 400
DAYS = ("2025-02-27", "2025-03-01")


@pytest.fixture
def busy_shop(tmp_path, monkeypatch):
    """Write logs with twenty times as many actions as ``ROWS_PER_TASK``."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 200)
    monkeypatch.setitem(
        session.NARROW_TASKS, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"
    )
    monkeypatch.setitem(
        session.NARROW_TASKS,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        "1b",
    )
    clicks = [
        ("2025-01-01", n % CUSTOMERS, n, datetime(2025, 1, 1) + timedelta(seconds=n))
        for n in range(4000)
    ]
    impressions = [
        (day, str(customer), customer, [(1, False)])
        for day in DAYS
        for customer in range(CUSTOMERS)
    ]
    return write_shop(tmp_path, {"click_log": clicks, "impression_log": impressions})


def count_nonempty_partitions(df):
    return df.select(spark_partition_id()).distinct().count()


@pytest.fixture
def history_tasks(monkeypatch):
    """Record how many tasks build the histories for each training set write."""
    task_counts = []
    write_joined = training_set.write_joined

    def spy_write_joined(impressions, histories, *args):
        task_counts.append(
            count_nonempty_partitions(histories.filter("size(action_items) = 10"))
        )
        write_joined(impressions, histories, *args)

    monkeypatch.setattr(training_set, "write_joined", spy_write_joined)
    return task_counts


def test_build_scales_history_tasks_with_action_count(spark, busy_shop, history_tasks):
    original_conf = spark.conf.getAll
    assert (
        training_sets.training_set_point_in_time(spark, busy_shop).count()
        == len(DAYS) * CUSTOMERS
    )
    assert history_tasks == [20] and spark.conf.getAll == original_conf


def test_stream_scales_sort_tasks_with_action_count(
    spark, busy_shop, history_tasks, monkeypatch
):
    def spy_write_parquet(df, *args, **kwargs):
        copy_task_counts.append(count_nonempty_partitions(df))
        write_parquet(df, *args, **kwargs)

    copy_task_counts = []
    write_parquet = versioned.write_parquet
    monkeypatch.setattr(versioned, "write_parquet", spy_write_parquet)
    assert (
        streams.stream_training_rows(spark, busy_shop).count() == len(DAYS) * CUSTOMERS
    )
    assert copy_task_counts[0] > 8 and history_tasks == [20]


def test_micro_batch_scans_actions_with_its_own_session_conf(spark, busy_shop):
    actions = ActionsByCustomer(read_action_logs(spark, busy_shop))
    batch_session = spark.newSession()
    batch_session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    assert (
        count_nonempty_partitions(
            actions.near(read_impressions(batch_session, busy_shop))
        )
        == 16
    )


def test_monitored_run_scales_staging_tasks_with_history_size(
    spark, busy_shop, monkeypatch, tmp_path
):
    def spy_stage(df, label):
        return staged.setdefault(label, stage(df, label))

    staged, stage = {}, monitored_run.stage
    monkeypatch.setattr(monitored_run, "stage", spy_stage)
    input_paths = [table_path(busy_shop, table) for table in LOG_TABLES]
    reports = monitored_run.run_in_stages(spark, *input_paths, f"{tmp_path}/set")
    assert [report.records_out for report in reports] == [4000, 800, 8000, 800]
    assert len(staged["histories"].inputFiles()) == 20


def test_each_backfill_step_scales_history_tasks_with_action_count(
    spark, busy_shop, history_tasks
):
    summary = training_sets.training_set_backfill_resume(spark, busy_shop)
    assert sorted((row.dt, row.click_slots) for row in summary.collect()) == [
        (day, 4000) for day in DAYS
    ]
    assert history_tasks == [20, 20]
