"""Hand-made series: which bars fire under each factor and gap policy."""

import pytest

from crossline.operators.crosses import detect_crosses
from crossline.operators.indicators import moving_averages

from .series import aligned_frame, bar_numbers

UP = [100] * 21 + [121]
DOWN = [100] * 21 + [79]

CASES = {
    # name: (closes, golden bridge, golden strict, drop strict, drop bridge)
    "up from a tie": (UP, [22], [22], [], []),
    "down from a tie": (DOWN, [], [], [22], [22]),
    "too short": ([100] * 20 + [121], [], [], [], []),
    "flat": ([100.1] * 40, [], [], [], []),
    "whipsaw": ([100] * 21 + [121, 58, 163], [22, 24], [22, 24], [23], [23]),
    "touch and leave": ([100] * 21 + [121, 79, 121], [22, 24], [22, 24], [], []),
    "gap then up": ([100] * 21 + [None] + list(range(101, 122)), [43], [], [], []),
    "gap then down": ([100] * 21 + [None] + list(range(99, 78, -1)), [], [], [], [43]),
}


@pytest.mark.parametrize("name", list(CASES))
def test_hand_made_series(spark, name):
    closes, golden_bridge, golden_strict, drop_strict, drop_bridge = CASES[name]
    averages = moving_averages(aligned_frame(spark, closes), 7, 21)
    assert bar_numbers(detect_crosses(averages, "golden", "bridge").collect()) == golden_bridge
    assert bar_numbers(detect_crosses(averages, "golden", "strict").collect()) == golden_strict
    assert bar_numbers(detect_crosses(averages, "drop", "strict").collect()) == drop_strict
    assert bar_numbers(detect_crosses(averages, "drop", "bridge").collect()) == drop_bridge


def test_means_need_complete_frames(spark):
    rows = moving_averages(aligned_frame(spark, [1, 2, None, 4, 5, 6, 7, 8, 9, 10]), 2, 3).orderBy(
        "trade_date").collect()
    fast = [r["ma_fast"] for r in rows]
    slow = [r["ma_slow"] for r in rows]
    assert fast == [None, 1.5, None, None, 4.5, 5.5, 6.5, 7.5, 8.5, 9.5]
    assert slow == [None, None, None, None, None, 5.0, 6.0, 7.0, 8.0, 9.0]


def test_flat_series_has_exact_zero_spread(spark):
    rows = moving_averages(aligned_frame(spark, [100.1] * 30), 7, 21).collect()
    assert {r["spread_sign"] for r in rows if r["spread_sign"] is not None} == {0}
