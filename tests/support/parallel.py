"""Run parametrized test cases concurrently, since small Spark jobs mostly wait for the scheduler."""

from concurrent.futures import ThreadPoolExecutor


def run_cases_in_parallel(request, test_func, run_case):
    """Submit ``run_case`` for each selected case of ``test_func``.

    Intended for use in a fixture. Yields a function that waits for a given case and returns its result.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if getattr(item, "function", None) is test_func
    ]
    pool = ThreadPoolExecutor(4)
    futures = {frozenset(case.items()): pool.submit(run_case, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)
