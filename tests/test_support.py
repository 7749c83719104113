"""Test that ``assert_same_rows``, which other tests rely on, detects mismatches."""

import pytest

from tests.support import assert_same_rows

ROWS = [{"key": 1, "value": 0.5}, {"key": 2, "value": None}]


def test_ignores_row_order_and_rounding_error():
    assert_same_rows([ROWS[1], {"key": 1, "value": 0.5 + 1e-12}], ROWS)


@pytest.mark.parametrize(
    "other",
    [
        ROWS[:1],
        [*ROWS, ROWS[1]],
        [{"key": 1, "value": 0.500001}, ROWS[1]],
        [ROWS[0], {"key": 2, "value": 0.0}],
        [ROWS[0], {"key": 2, "amount": None}],
    ],
)
def test_detects_mismatched_rows(other):
    with pytest.raises(AssertionError):
        assert_same_rows(other, ROWS)
