"""Query discovery: collect the public functions of each package's `queries` module by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("ingest", "vault", "audit", "marts", "learning", "streaming")


def all_queries() -> dict[str, Query]:
    modules = [import_module(f"strongroom.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
