"""Run a module's parametrised test cases concurrently.

On small tables, query planning and short stages dominate Spark's runtime, so several queries can run at once.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

WORKERS = 5


def submit_cases(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[object, Future]]:
    """Submit ``run_case(case)`` for each selected test in the module that uses the requesting fixture.

    Each of these tests must be parametrised with ``case``. Yields the futures, keyed by case.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = [
        item.callspec.params["case"] for item in tests if item.module is request.module
    ]
    pool = ThreadPoolExecutor(WORKERS)
    yield {case: pool.submit(run_case, case) for case in cases}
    pool.shutdown(cancel_futures=True)
