"""Tests that each strict parser accepts exactly one format. All malformed input is synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.shops import BAD_DAYS, BAD_IDS, BAD_LISTS, BAD_TIMES, parse_datetime
from trailset.functions.parsing import (
    parse_action_type,
    parse_day,
    parse_id,
    parse_item_list,
    parse_time,
)

NOT_STANDARD_JSON = [
    "[{'item_id':1}]",
    "[{item_id:1}]",
    '[{"item_id":01}]',
    '[{"item_id":1e2}]',
    '[{"item_id":1},]',
    '[{"item_id":1,"price":NaN}]',
    '[{"item_id":1,"is_order":""}]',
    '[{"item_id":1}] // note',
    "[],[]",
    '[]],"other":[[]',
]

CASES = {
    parse_day: (
        {
            "0001-01-01": date.min,
            "2024-02-29": date(2024, 2, 29),
            "9999-12-31": date.max,
        },
        BAD_DAYS,
    ),
    parse_id: (
        {
            " 007 ": 7,
            "-0": 0,
            "0" * 40 + "1": 1,
            str(-(2**63)): -(2**63),
            str(2**63 - 1): 2**63 - 1,
        },
        BAD_IDS,
    ),
    parse_time: (
        {
            " 2025-03-09T02:30:00 ": parse_datetime("2025-03-09 02:30"),
            "0001-01-01 23:59:59.5": parse_datetime("0001-01-01 23:59:59.5"),
        },
        BAD_TIMES,
    ),
    parse_action_type: (
        {" Click ": 1, "CART": 2, "order": 3},
        [None, "", "clicK", "cart\t", "orders"],
    ),
    parse_item_list: (
        {
            " [ ]\n": [],
            '[{"is_order":true,"item_id":-3,"malformed":"x"},{"item_id":0}]': [
                {"item_id": -3, "is_order": True},
                {"item_id": 0, "is_order": None},
            ],
        },
        BAD_LISTS + NOT_STANDARD_JSON,
    ),
}


@pytest.mark.parametrize("parse", CASES)
def test_parses_valid_input_and_returns_null_for_malformed_input(spark, parse):
    valid_cases, invalid_inputs = CASES[parse]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    parsed = input_df.withColumn("value", parse(col("text"))).toArrow().to_pydict()
    assert dict(zip(parsed["text"], parsed["value"])) == expected
