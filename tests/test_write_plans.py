"""Tests that no job sorts padded rows before writing them, since each row takes 12 KB."""

import uuid

import pytest

from trailset.plans import training_set
from trailset.plans.monitored_run import run_in_stages
from trailset.queries import feeds, streams, training_sets
from trailset.sources.logs import LOG_TABLES, table_path
from trailset.sources.parquet import write_parquet


@pytest.fixture
def sorted_writes(monkeypatch):
    """Record, for each training set write, whether the physical plan has a sort between the explode and the write."""
    sort_flags = []

    def spy_write_parquet(df, path, partition_by, *args, **kwargs):
        spark = df.sparkSession
        table = f"rows_{uuid.uuid4().hex}"
        schema_ddl = df.schema.toNullable().toDDL()
        spark.sql(
            f"CREATE TABLE {table} ({schema_ddl}) USING parquet PARTITIONED BY ({', '.join(partition_by)})"
        )
        df.createTempView(f"new_{table}")
        (plan,) = spark.sql(
            f"EXPLAIN INSERT INTO {table} BY NAME SELECT * FROM new_{table}"
        ).first()
        sort_flags.append("Sort [" in plan[: plan.index("Generate inline")])
        write_parquet(df, path, partition_by, *args, **kwargs)

    monkeypatch.setattr(training_set, "write_parquet", spy_write_parquet)
    return sort_flags


def test_refresh_does_not_sort_padded_rows(spark, shops, sorted_writes):
    feeds.training_set_feed_refresh(spark, shops["awkward"])
    assert sorted_writes == [False, False]


def test_build_does_not_sort_padded_rows_and_restores_session_conf(
    spark, shops, sorted_writes
):
    original_conf = spark.conf.getAll
    training_sets.training_set_point_in_time(spark, shops["awkward"])
    assert sorted_writes == [False] and spark.conf.getAll == original_conf


def test_stream_does_not_sort_padded_rows(spark, shops, sorted_writes):
    streams.stream_training_rows(spark, shops["awkward"])
    assert sorted_writes == [False]


def test_monitored_run_does_not_sort_padded_rows(spark, shops, sorted_writes, tmp_path):
    run_in_stages(
        spark,
        *[table_path(shops["awkward"], table) for table in LOG_TABLES],
        f"{tmp_path}/set",
    )
    assert sorted_writes == [False]


def test_resumed_backfill_does_not_sort_padded_rows(spark, shops, sorted_writes):
    training_sets.training_set_backfill_resume(spark, shops["awkward"])
    assert sorted_writes == [False, False]
