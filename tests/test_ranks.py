"""Exact order statistics and account grades, worked out by hand or by sorting."""

import datetime as dt
import random

import pytest

from turnstile.operators.ranks import smallest_at
from turnstile.plans.customers import customer_value_scores


@pytest.mark.parametrize("spread", [0, 3, 5_000, 1 << 40])
def test_order_statistics_equal_a_sort(spark, spread):
    rng = random.Random(spread)
    numbers = [rng.randint(-spread, spread) for _ in range(500)] + [7] * 100
    ranks = [1, 120, 121, 400, 600]
    found = smallest_at(spark.createDataFrame([(n,) for n in numbers], "n bigint"), "n", ranks)
    assert found == [sorted(numbers)[r - 1] for r in ranks]


def test_equal_accounts_get_equal_grades(spark):
    # Made-up lines: account a has two games and most spend; b to e are equal but for e's refund.
    day = dt.date(2025, 3, 1)
    lines = [("a", day, 90.0), ("a", day + dt.timedelta(1), 9.0)] + [(x, day, 10.0) for x in "bcde"] + [("e", day, -25.0)]
    found = customer_value_scores(spark.createDataFrame(lines, "acct_id string, event_date date, total_spend double"))
    assert {r.acct_id: tuple(r)[2:] for r in found.collect()} == {
        "a": (2, 99.0, 5, 5, 5),
        "b": (1, 10.0, 1, 1, 2),
        "c": (1, 10.0, 1, 1, 2),
        "d": (1, 10.0, 1, 1, 2),
        "e": (1, -15.0, 1, 1, 1),
    }
