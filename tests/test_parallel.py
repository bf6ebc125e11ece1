from threading import Barrier

import pytest

from formbook.parallel import parallel_imap, run_concurrently


def test_jobs_run_concurrently_and_return_results_in_order(spark):
    start_barrier = Barrier(2, timeout=30)

    def wait_and_return(value):
        start_barrier.wait()
        return value

    assert run_concurrently(
        spark, lambda: wait_and_return("a"), lambda: wait_and_return("b")
    ) == ["a", "b"]


def test_parallel_imap_yields_earlier_results_before_raising(spark):
    results = parallel_imap(spark, lambda divisor: 6 // divisor, [3, 0, 2])
    assert next(results) == 2
    with pytest.raises(ZeroDivisionError):
        next(results)
