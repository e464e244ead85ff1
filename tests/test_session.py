"""Jobs that run side by side."""

import threading

import pytest

from turfstat.session import concurrently


def test_items_run_side_by_side_and_keep_their_order(spark):
    both = threading.Barrier(2, timeout=30)

    def count(n: int) -> int:
        both.wait()  # breaks unless the other item is running too
        return spark.range(n).count()

    assert concurrently(spark, count, [3, 5]) == [3, 5]


def test_a_failed_item_fails_the_call(spark):
    with pytest.raises(ZeroDivisionError):
        concurrently(spark, lambda n: 1 // n, [1, 0])
