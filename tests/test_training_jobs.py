"""Tests for the training set jobs on hand-written logs: window boundaries, ties, reruns and interruptions."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, expr

from tests.comparison import collect_sorted_rows
from tests.shops import parse_datetime, make_click, make_input_dfs
from trailset import (
    HistorySpec,
    SchemaError,
    VolumeError,
    backfill,
    build_training_set,
    read_training_set,
    run_day,
    run_single_cutoff,
)
from trailset.operators.training_rows import MAX_FILES_PER_DAY, plan_files
from trailset.plans import training_set
from trailset.reports.quality import validate_training_set
from trailset.sources.folders import Folder
from trailset.sources.parquet import read_with_file_schema
from trailset.sources.schemas import TRAINING_SET

FOUR_ACTION_SPEC = HistorySpec(max_actions=4)
DAYS = ["2025-03-01", "2025-03-02", "2025-03-03"]


def make_impression(day, customer_id, *item_ids):
    return (day, "r", customer_id, [(item_id, False) for item_id in item_ids])


def collect_sequences(df):
    return collect_sorted_rows(df.select("dt", "action_items"))


def make_three_day_inputs(spark):
    clicks = [make_click(1, 10 + i, f"{day} 12:00") for i, day in enumerate(DAYS)]
    return make_input_dfs(
        spark,
        click_log=clicks,
        impression_log=[make_impression(day, 1, 5) for day in DAYS],
    )


EXPECTED_DAILY_SEQUENCES = list(
    zip(DAYS, [[0, 0, 0, 0], [10, 0, 0, 0], [11, 10, 0, 0]])
)


def test_window_boundaries_ties_and_padding(spark, tmp_path):
    noon = parse_datetime("2025-02-01 12:00")
    inputs = make_input_dfs(
        spark,
        impression_log=[
            ("2025-03-01", "a", 1, [(5, True), None, (None, True), (2**40, None)]),
            make_impression("2025-03-01", 2, 5),
            make_impression("2025-03-01", 3, 5),
            make_impression("2025-02-30", 1, 5),
        ],
        click_log=[
            make_click(1, 1, "2024-02-29 23:59:59.999999"),
            make_click(1, 2, "2024-03-01 00:00"),
            make_click(1, 0, "2025-02-28 23:59:59.999999"),
            make_click(1, 4, "2025-03-01 00:00"),
            *[make_click(2, item_id, "2025-02-01 12:00") for item_id in (8, 9, 9)],
        ],
        cart_log=[(None, 2, 7, None, noon)],
        order_log=[("late", 2, 6, 1, noon)],
    )
    result = build_training_set(*inputs, f"{tmp_path}/set", FOUR_ACTION_SPEC)
    assert collect_sorted_rows(result.rows) == [
        ("2025-03-01", 1, "a", 2**40, 0, [0, 2, 0, 0], [1, 1, 0, 0]),
        ("2025-03-01", 1, "a", 5, 1, [0, 2, 0, 0], [1, 1, 0, 0]),
        ("2025-03-01", 2, "r", 5, 0, [6, 7, 9, 9], [3, 2, 1, 1]),
        ("2025-03-01", 3, "r", 5, 0, [0, 0, 0, 0], [0, 0, 0, 0]),
    ]
    assert result.metrics == {
        "impression_log": 4,
        "click_log": 7,
        "cart_log": 1,
        "order_log": 1,
        "training_rows": 4,
    }
    assert [6, 7, 9, 9] in pq.read_table(tmp_path / "set")["action_items"].to_pylist()


def test_build_fails_if_output_path_exists(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        build_training_set(*make_three_day_inputs(spark), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


@pytest.mark.parametrize(
    ("table", "column", "value", "message"),
    [
        (1, "click_time", None, "click_log.click_time is missing"),
        (0, "dt", "to_timestamp(dt)", "impression_log.dt is timestamp"),
        (1, "click_time", "string(click_time)", "click_log.click_time is string"),
        (2, "config_id", "1.5D", "cart_log.config_id is double"),
        (
            0,
            "impressions",
            "array(struct(1L AS item_id))",
            "impression_log.impressions.is_order is missing",
        ),
    ],
)
def test_invalid_input_schema_fails_before_writing(
    spark, tmp_path, table, column, value, message
):
    inputs = make_three_day_inputs(spark)
    inputs[table] = (
        inputs[table].withColumn(column, expr(value))
        if value
        else inputs[table].drop(column)
    )
    with pytest.raises(SchemaError, match=message):
        build_training_set(*inputs, f"{tmp_path}/set")
    assert not list(tmp_path.iterdir())


def test_daily_run_overwrites_only_target_partition(spark, tmp_path):
    output, (impressions, clicks, *other_logs) = (
        f"{tmp_path}/set",
        make_three_day_inputs(spark),
    )
    build_training_set(impressions, clicks, *other_logs, output, FOUR_ACTION_SPEC)
    other_partition_files = set(tmp_path.glob(f"set/dt={DAYS[2]}/*"))
    new_clicks = [
        make_click(1, 20, "2025-03-01 13:00"),
        make_click(1, 21, "2025-03-01 14:00", arrived=DAYS[1]),
    ]
    clicks = clicks.union(make_input_dfs(spark, click_log=new_clicks)[1])
    for _ in range(2):
        result = run_day(
            impressions, clicks, *other_logs, output, DAYS[1], FOUR_ACTION_SPEC
        )
    assert collect_sequences(read_training_set(spark, output)) == [
        EXPECTED_DAILY_SEQUENCES[0],
        (DAYS[1], [20, 10, 0, 0]),
        EXPECTED_DAILY_SEQUENCES[2],
    ]
    assert set(tmp_path.glob(f"set/dt={DAYS[2]}/*")) == other_partition_files
    assert (result.metrics["click_log"], result.metrics["training_rows"]) == (2, 1)

    assert (
        run_day(
            impressions.limit(0), clicks, *other_logs, output, DAYS[1], FOUR_ACTION_SPEC
        ).metrics["training_rows"]
        == 0
    )
    assert collect_sequences(read_with_file_schema(spark, output)) == [
        EXPECTED_DAILY_SEQUENCES[0],
        EXPECTED_DAILY_SEQUENCES[2],
    ]
    assert set(tmp_path.glob(f"set/dt={DAYS[2]}/*")) == other_partition_files
    assert list(tmp_path.glob(f"set/_replaced/{DAYS[1]}-*/*.parquet"))


def test_coerce_casts_string_timestamps(spark, tmp_path):
    impressions, clicks, *other_logs = make_three_day_inputs(spark)
    inputs = (
        impressions,
        clicks.withColumn("click_time", col("click_time").cast("string")),
        *other_logs,
    )
    result = build_training_set(
        *inputs, f"{tmp_path}/built", FOUR_ACTION_SPEC, coerce=True
    )
    assert collect_sequences(result.rows) == EXPECTED_DAILY_SEQUENCES
    assert max(result.seconds, key=result.seconds.get) == "training_data_creation_sec"
    assert (
        collect_sequences(
            run_day(
                *inputs, f"{tmp_path}/day", DAYS[2], FOUR_ACTION_SPEC, coerce=True
            ).rows
        )
        == EXPECTED_DAILY_SEQUENCES[2:]
    )
    assert (
        backfill(*inputs, f"{tmp_path}/filled", spec=FOUR_ACTION_SPEC, coerce=True)
        == DAYS
    )


def test_backfill_marks_no_day_complete_when_rows_are_missing(
    spark, tmp_path, monkeypatch
):
    write = training_set.write_parquet
    monkeypatch.setattr(
        training_set,
        "write_parquet",
        lambda df, *args, **kwargs: write(df.limit(2), *args, **kwargs),
    )
    with pytest.raises(VolumeError, match="holds 0 rows for 1 shown items"):
        backfill(
            *make_three_day_inputs(spark), f"{tmp_path}/set", spec=FOUR_ACTION_SPEC
        )
    assert not list(tmp_path.glob("set/_complete/*"))


def test_backfill_resumes_from_first_incomplete_day(spark, tmp_path, monkeypatch):
    output = f"{tmp_path}/set"
    inputs = make_three_day_inputs(spark)
    publish = Folder.publish_text

    def fail_on_second_day(folder, name, text):
        if name == DAYS[1]:
            raise InterruptedError
        publish(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", fail_on_second_day)
        backfill(*inputs, output, spec=FOUR_ACTION_SPEC, days_per_step=1)
    assert backfill(*inputs, output, spec=FOUR_ACTION_SPEC) == DAYS[1:]
    assert backfill(*inputs, output, spec=FOUR_ACTION_SPEC) == []
    assert (
        collect_sequences(read_training_set(spark, output)) == EXPECTED_DAILY_SEQUENCES
    )


def test_file_count_scales_with_partition_size():
    file_counts = plan_files(
        {"2025-03-01": 1, "2025-03-02": 5_000_000, "2025-03-03": 10**10}, cores=8000
    )
    assert list(file_counts.values()) == [1, 5, MAX_FILES_PER_DAY]


def test_single_cutoff_casts_inputs_and_defaults_to_today(spark):
    days = [
        (date.today() + timedelta(days=offset)).isoformat() for offset in (-400, -3, 5)
    ]
    clicks = spark.createDataFrame(
        [(day, "1", item_id, f"{day} 08:00:00") for item_id, day in enumerate(days, 1)]
        + [(days[1], "x", 9, days[1])],
        "dt string, customer_id string, item_id int, click_time string",
    )
    impressions = spark.createDataFrame(
        [("soon", "r", 1, [(True, 5)]), (None, None, 2, [None])],
        "dt string, ranking_id string, customer_id int, impressions array<struct<is_order:boolean,item_id:int>>",
    )
    result = run_single_cutoff(
        impressions, clicks, *make_input_dfs(spark)[2:], spec=FOUR_ACTION_SPEC
    )
    assert collect_sorted_rows(result.rows) == [
        ("soon", 1, "r", 5, True, [3, 2, 0, 0], [1, 1, 0, 0]),
        (None, 2, None, None, None, None, None),
    ]
    assert result.metrics == {"total_actions": 3, "total_records": 2, **result.seconds}
    assert len(result.seconds) == 4 and min(result.seconds.values()) > 0


def test_validation_detects_each_kind_of_malformed_sequence(spark):
    invalid = [
        ([1, 2], [1, 1]),
        ([1, 0, 2], [1, 0, 1]),
        ([0, 0, 0], [0, 0, 3]),
        ([0, 0, 0], [2, 0, 0]),
        (None, None),
    ]
    df = spark.createDataFrame(
        [(DAYS[0], 1, "r", 5, 0, *arrays) for arrays in invalid], TRAINING_SET
    )
    failures = {
        row.check_name: row.rows_failed
        for row in validate_training_set(df, 3).collect()
        if row.rows_failed
    }
    assert failures == {
        "wrong_length": 1,
        "padding_gap": 2,
        "item_like_padding": 2,
        "null_arrays": 1,
    }
    with pytest.raises(SchemaError):
        validate_training_set(df.drop("ranking_id"))


def test_validation_detects_type_mismatch_in_file_schema(spark, tmp_path):
    df = spark.createDataFrame([(DAYS[0], 1, "r", 5, 0, [1], [1])], TRAINING_SET)
    df.withColumn("customer_id", col("customer_id").cast("int")).write.parquet(
        f"{tmp_path}/set", partitionBy="dt"
    )
    with pytest.raises(SchemaError, match="'customer_id': 'int'"):
        validate_training_set(read_with_file_schema(spark, f"{tmp_path}/set"))
