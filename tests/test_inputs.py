"""Test that date-partitioned and unpartitioned logs give the same results, and that streams validate file schemas."""

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql
from tests.shops import (
    make_arrow_table,
    make_edge_case_shop,
    make_click,
    write_partitioned_shop,
    write_shop,
)
from trailset import SchemaError
from trailset.queries.catalogue import all_queries, get_reference_sql
from trailset.sources.logs import LOG_TABLES
from trailset.streaming.runtime import stream_table

INPUT_QUERY_NAMES = [
    "training_set_point_in_time",
    "training_set_daily_run",
    "explode_impressions",
    "unify_actions",
    "invalid_record_quarantine",
    "stream_unify_actions",
]
DAYS = ("2025-02-14", "2025-02-15", "2025-02-16", "2025-02-27", "2025-02-28")


def make_dirty_partition_logs():
    """Return a few days of edge-case logs, plus rows whose malformed dates are portable as directory names."""

    def is_selected_date(dt):
        return (
            dt is None
            or dt.startswith(DAYS)
            or dt in ("unknown", "2025-02-30", "2025-2-20", " 2025-02-20")
        )

    return {
        table: [row for row in make_edge_case_shop()[table] if is_selected_date(row[0])]
        for table in LOG_TABLES
    }


def make_timestamp_partition_logs():
    """Return logs with valid dates plus one timestamp, which would make Spark infer a timestamp partition column."""
    clean_logs = {
        table: [row for row in make_edge_case_shop()[table] if row[0] in DAYS]
        for table in LOG_TABLES
    }
    return {
        table: [*rows, ("2025-02-26 10:00:00", *rows[0][1:])]
        for table, rows in clean_logs.items()
    }


LOGS = {"dirty": make_dirty_partition_logs(), "timed": make_timestamp_partition_logs()}


@pytest.fixture(scope="module")
def shops(tmp_path_factory):
    return {
        name: write_partitioned_shop(tmp_path_factory.mktemp(name), logs)
        for name, logs in LOGS.items()
    }


@pytest.mark.parametrize("query", INPUT_QUERY_NAMES)
@pytest.mark.parametrize("shop", LOGS)
def test_partitioned_logs_match_unpartitioned_results(result_of, tmp_path, shop, query):
    assert len(result_of(query, shop)) > 0
    assert_matches_sql(
        result_of(query, shop),
        get_reference_sql(all_queries()[query]),
        write_shop(tmp_path, LOGS[shop]),
    )


def test_stream_rejects_files_with_missing_column(spark, tmp_path):
    clicks = make_arrow_table(
        "click_log", [make_click(1, 5, "2025-03-01 10:00")]
    ).rename_columns({"item_id": "product"})
    pq.write_table(clicks, tmp_path / "click_log.parquet")
    with pytest.raises(SchemaError, match="click_log.item_id is missing"):
        stream_table(spark, str(tmp_path), "click_log")


def test_stream_accepts_empty_source_directory(spark, tmp_path):
    (tmp_path / "click_log.parquet").mkdir()
    assert stream_table(spark, str(tmp_path), "click_log").isStreaming
