"""Run a module's test cases concurrently, because a single small Spark job leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_selected_cases(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit ``run_case`` for each selected case. Yield futures keyed by parameter values, in parameter name order."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = {
        tuple(params[name] for name in sorted(params)): params
        for params in selected_params
    }
    pool = ThreadPoolExecutor(6)
    yield {key: pool.submit(run_case, **params) for key, params in cases.items()}
    pool.shutdown(cancel_futures=True)
