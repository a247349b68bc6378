"""Tests each report on a small dataset against hand-computed rows rather than reference SQL."""

from math import log2

import pytest

from tests.shops import parse_datetime, make_click, write_shop

LARGE_ID = 2**32 + 10
MONDAY, TUESDAY = "2025-03-03", "2025-03-04"
FIRST, SECOND, CARTED, LATE = (
    parse_datetime(f"2025-03-01 {time}")
    for time in ("10:00", "10:30", "11:01", "23:00")
)
ORDERED = parse_datetime("2025-03-03 12:00")
AGAIN = parse_datetime("2025-03-03 09:00")

# Customer 1 clicks item 10 twice and item 20 once, adds item 10 to the cart and orders it on Monday.
# Customer 2 clicks item 20 in both weeks.
SHOP = {
    "click_log": [
        *[make_click(1, 10, str(FIRST))] * 2,
        make_click(1, 20, str(SECOND)),
        make_click(2, 20, str(LATE), arrived=MONDAY),
        make_click(2, 20, str(AGAIN)),
        (MONDAY, None, LARGE_ID, AGAIN),
    ],
    "cart_log": [("2025-03-01", 1, 10, 7, CARTED), ("2025-03-01", 1, 30, 7, None)],
    "order_log": [(f"{MONDAY} 12:00:00", 1, 10, 7, ORDERED)],
    "impression_log": [
        (MONDAY, "a", 1, [(20, False), None, (10, True)]),
        (MONDAY, "a", 3, [(40, True)]),
        (TUESDAY, "b", 1, [(10, None)]),
        (TUESDAY, "c", 2, []),
    ],
}

# Clicks are split evenly between items 10 and 20 in the first week, and are all on item 20 in the second.
EXPECTED_DRIFT = (0.5 * log2(0.5 / 0.25) + 0.5 * log2(0.5 / 0.75) + log2(1 / 0.75)) / 2

EXPECTED = {
    "run_volume_report": [
        *zip(
            ("click_rows", "cart_rows", "order_rows", "impression_rows"), (6, 2, 1, 4)
        ),
        *zip(("click_actions", "cart_actions", "order_actions"), (5, 1, 1)),
        *zip(
            ("empty_lists", "list_elements", "training_rows", "rows_without_history"),
            (1, 5, 4, 1),
        ),
    ],
    "daily_volume_check": [
        ("click_log", "2025-03-01", 3, None, "no_baseline"),
        ("click_log", "2025-03-02", 0, None, "missing"),
        ("click_log", MONDAY, 3, None, "no_baseline"),
        ("cart_log", "2025-03-01", 2, None, "no_baseline"),
        ("order_log", MONDAY, 1, None, "no_baseline"),
        *[("impression_log", day, 2, None, "no_baseline") for day in (MONDAY, TUESDAY)],
    ],
    "late_arrival_profile": [
        (1, 0, 4, 0.8),
        (1, 2, 1, 1.0),
        (2, 0, 1, 1.0),
        (3, 0, 1, 1.0),
    ],
    "hot_customer_report": [(1, 5, 5 / 7, 2, FIRST), (2, 2, 2 / 7, 2, LATE)],
    "invalid_record_quarantine": [
        ("click_log", "null_customer", MONDAY, None, LARGE_ID, AGAIN, None, None),
        ("cart_log", "null_time", "2025-03-01", 1, 30, None, None, None),
        ("impression_log", "null_item", MONDAY, 1, None, None, "a", 2),
        ("impression_log", "empty_list", TUESDAY, 2, None, None, "c", None),
    ],
    "id_narrowing_audit": [("item", LARGE_ID, 10, 1)],
    "ranking_id_conflicts": [("a", 2, 2, 1, 2, True)],
    "item_id_coverage": [
        (True, True, True, True, 1, 6),
        (True, True, False, False, 1, 4),
        (False, False, True, False, 1, 1),
        (True, False, False, False, 1, 1),
        (False, True, False, False, 1, 1),
    ],
    "repeated_action_report": [("2025-03-01", 5, 1, 2, 0), (MONDAY, 2, 0, 1, 0)],
    "input_column_profile": [
        *zip(
            ["click_log"] * 4,
            ["dt", "customer_id", "item_id", "click_time"],
            [6] * 4,
            [0, 1, 0, 0],
            [2, 2, 3, 4],
        ),
        *[("cart_log", name, 2, 0, 1) for name in ("dt", "customer_id", "simple_id")],
        ("cart_log", "config_id", 2, 0, 2),
        ("cart_log", "occurred_at", 2, 1, 1),
        *[
            ("order_log", name, 1, 0, 1)
            for name in "order_date customer_id config_id simple_id occurred_at".split()
        ],
        *zip(
            ["impression_log"] * 3,
            ["dt", "ranking_id", "customer_id"],
            [4] * 3,
            [0] * 3,
            [2, 3, 3],
        ),
        ("impression_log", "impressions.item_id", 5, 1, 3),
        ("impression_log", "impressions.is_order", 5, 2, 2),
    ],
    "history_coverage_by_day": [
        (MONDAY, 2, 1, 0, 2.0, 3, 1, 0, 2.0),
        (TUESDAY, 2, 0, 0, 3.5, 5, 1, 1, 1.0),
    ],
    "history_length_tradeoff": [
        (days, length, 1, 0, 11, 0, 4 * length - 11)
        for days in (30, 90, 365)
        for length in (50, 200, 1000, 2000)
    ],
    "history_storage_footprint": [(MONDAY, 3000, 4, 4), (TUESDAY, 1000, 7, 3)],
    "single_cutoff_leak_audit": [(MONDAY, 2, 1, 1, 2, 1), (TUESDAY, 1, 0, 0, 0, 0)],
    "label_order_reconciliation": [(MONDAY, 1, 1, 0, 1), (TUESDAY, 0, 0, 0, 1)],
    "order_rate_by_position": [(1, 3, 1, 2, 1 / 3), (3, 1, 1, 1, 1.0)],
    "order_rate_by_prior_action": [
        (0, 0, 1, 1, 1.0),
        (1, 10, 1, 0, 0.0),
        (2, 10, 1, 1, 1.0),
        (3, 10, 1, 0, 0.0),
    ],
    "ranking_quality_by_day": [
        (MONDAY, "logged", 2, 0.75, (1 / log2(3) + 1) / 2),
        (MONDAY, "recency", 2, 1.0, 1.0),
    ],
    "action_sessions": [
        (1, 1, FIRST, SECOND, 3, 0, 0, 2),
        (1, 2, CARTED, CARTED, 0, 1, 0, 1),
        (1, 3, ORDERED, ORDERED, 0, 0, 1, 1),
        (2, 1, LATE, LATE, 1, 0, 0, 1),
        (2, 2, AGAIN, AGAIN, 1, 0, 0, 1),
    ],
    "order_last_click_attribution": [(1, 10, ORDERED, FIRST, CARTED, 2)],
    "open_carts_point_in_time": [(MONDAY, 1, 10, CARTED, True)],
    "item_funnel": [(10, 2, 1, 1, 1, 1), (20, 1, 2, 0, 0, 0), (40, 1, 0, 0, 0, 0)],
    "item_activity_point_in_time": [
        (MONDAY, 10, 2, 1, 0, 1, CARTED),
        (MONDAY, 20, 2, 0, 0, 2, LATE),
        (MONDAY, 40, 0, 0, 0, 0, None),
        (TUESDAY, 10, 2, 1, 1, 1, ORDERED),
    ],
    "item_mix_drift": [(1, MONDAY, 1, 0, EXPECTED_DRIFT)],
    "item_transitions": [(10, 1, 20, 1, 1.0), (20, 1, 10, 1, 1.0)],
    "item_transition_rank": [(10, 0.5, 1), (20, 0.5, 1)],
    "items_sharing_histories": [(10, 1, 20, 1, 0.5), (20, 1, 10, 1, 0.5)],
    "product_identity_groups": [(10, 10, 2), (30, 10, 2)],
}


@pytest.fixture(scope="module")
def shops(tmp_path_factory):
    return {"tiny": write_shop(tmp_path_factory.mktemp("tiny"), SHOP)}


def round_and_sort_rows(rows):
    return sorted(
        (
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        ),
        key=repr,
    )


@pytest.mark.parametrize("query", EXPECTED)
@pytest.mark.parametrize("shop", ["tiny"])
def test_report_matches_expected_rows(result_of, shop, query):
    assert round_and_sort_rows(
        row.values() for row in result_of(query, shop).to_pylist()
    ) == round_and_sort_rows(EXPECTED[query])
