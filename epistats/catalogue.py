"""The ready-made queries by name. Each takes a session and a folder of inputs."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "jobs",
    "plans",
    "reports",
    "quality",
    "analytics",
    "geo",
    "models",
    "streaming",
)


def queries() -> dict[str, Query]:
    """Collect the public functions of each package's ``queries`` module."""
    modules = (import_module(f"epistats.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
