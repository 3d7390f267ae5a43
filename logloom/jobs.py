"""Job discovery for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from logloom import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public ``(spark, data_dir, ...)`` functions in the plans and streaming packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return dict(sorted(jobs.items()))
