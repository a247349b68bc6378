"""End-to-end CLI tests covering argument parsing, output directories and exit codes."""

import json

import pytest

from tests.shops import parse_datetime, make_click, write_shop
from trailset.cli import main


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    shop = {
        "click_log": [make_click(1, 0, "2025-03-01 10:00")],
        "impression_log": [
            ("2025-03-02", "a", 1, [(5, True), (6, False)]),
            ("2025-03-03", "b", 2, [(5, False)]),
        ],
        "impression_feed": [
            (1, parse_datetime("2025-03-04"), "2025-03-04", "c", "1", '[{"item_id":5}]')
        ],
    }
    return write_shop(tmp_path_factory.mktemp("logs"), shop)


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        return main(command.split(), spark), json.loads(capsys.readouterr().out)

    return run_command


@pytest.mark.parametrize(
    ("job", "metric", "value"),
    [
        ("daily --day 2025-03-02", "training_rows", 2),
        ("backfill --first-day 2025-03-03", "days_built", ["2025-03-03"]),
        ("single-cutoff --cutoff 2025-03-02", "total_records", 3),
        ("from-feeds", "impression_feed_accepted", 1),
        ("query ranked_actions_skew_safe", "rows", 1),
        ("query ranked_actions_skew_safe --set day=2025-03-01", "rows", 0),
    ],
)
def test_jobs_report_metrics(run, data, tmp_path, job, metric, value):
    exit_code, report = run(f"{job} --data {data} --output {tmp_path}/out")
    assert (exit_code, report[metric]) == (0, value)


def test_validation_sets_exit_code(run, data, tmp_path):
    run(f"build --data {data} --output {tmp_path}/set --max-actions 3")
    exit_code, report = run(f"validate {tmp_path}/set --max-actions 3")
    assert (exit_code, report["rows_checked"], report["item_like_padding"]) == (1, 3, 2)
    assert (
        run(f"validate {tmp_path}/set --max-actions 3 --allow item_like_padding")[0]
        == 0
    )


def test_monitored_build_can_be_refreshed(run, data, tmp_path):
    _, report = run(f"monitored-build --data {data} --output {tmp_path}/set --coerce")
    assert [stage["records_out"] for stage in report["stages"]] == [1, 3, 1, 3]
    _, report = run(f"refresh --data {data} --output {tmp_path}/set")
    assert (report["days_rewritten"], report["training_rows"]) == (1, 4)


def test_schema_mismatch_prints_error_and_exits_with_code_one(spark, data, capsys):
    assert main(["validate", f"{data}/click_log.parquet"], spark) == 1
    assert "training set has the columns" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command",
    [
        "build --data d --output o --max-actions 0",
        "daily --data d --output o --day soon",
        "query item_funnel --data d --set k=1",
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(command):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 2


def test_list_command_shows_queries_with_settings(capsys):
    assert main(["list"]) == 0
    assert "training_set_from_sparse_store [length=50]" in capsys.readouterr().out
