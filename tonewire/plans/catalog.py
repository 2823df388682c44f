"""Discovery of the jobs that run against a data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tonewire import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public ``(spark, data_dir)`` functions, keyed and sorted by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                func.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(func).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                jobs[name] = func
    return dict(sorted(jobs.items()))
