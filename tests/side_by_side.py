"""Run the cases of a parametrized test concurrently.

On small datasets, Spark spends most of its time on single-threaded query planning.
"""

import inspect
import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def side_by_side(check: Callable[..., None]) -> Callable[..., None]:
    """Run all selected cases of a test in a thread pool when the first case is invoked.

    Each case still reports its own result. The test may only use fixtures shared by all its cases.
    """
    futures: dict[str, Future] = {}
    param_names = list(inspect.signature(check).parameters)

    def run_all_cases(request: pytest.FixtureRequest, shared_kwargs: dict) -> None:
        cases = [
            item for item in request.session.items if item.function is request.function
        ]
        with ThreadPoolExecutor(os.cpu_count()) as pool:
            for case in cases:
                futures[case.nodeid] = pool.submit(
                    check, **shared_kwargs | case.callspec.params
                )

    def test(request: pytest.FixtureRequest, **kwargs) -> None:
        if not futures:
            run_all_cases(request, kwargs)
        futures[request.node.nodeid].result()

    test.__signature__ = inspect.Signature(
        [
            inspect.Parameter(name, inspect.Parameter.KEYWORD_ONLY)
            for name in ("request", *param_names)
        ]
    )
    return test
