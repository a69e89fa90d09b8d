"""Discovery of the jobs that run on a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "ingest",
    "plans",
    "quality",
    "reports",
    "duplicates",
    "history",
    "streaming",
    "learning",
    "prose",
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = (import_module(f"studbook.{package}.queries") for package in PACKAGES)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
