"""Job discovery by name for the CLI and tests."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from arpent import jobs

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module with the signature ``(SparkSession, str) -> DataFrame``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(function.__annotations__.values())
        == ["SparkSession", "str", "DataFrame"]
    }


def get_table_jobs() -> dict[str, Job]:
    """Return all jobs that run on the input table directory, keyed by name."""
    module_infos = pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    modules = (
        importlib.import_module(module_info.name) for module_info in module_infos
    )
    return {
        name: job for module in modules for name, job in discover_jobs(module).items()
    }
