"""Finding the queries by name. Each takes a session and a folder of tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("ingest", "plans", "streaming", "schedules", "reports", "quality", "models")


def get_package_queries(package: str) -> dict[str, Query]:
    """The public functions of a package's ``queries`` module."""
    module = import_module(f"epilake.{package}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """The queries of all packages."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }


def accepts_output_folder(name: str) -> bool:
    """Whether a query stores files, and so takes a folder to ``keep`` them in."""
    return "keep" in inspect.signature(get_all_queries()[name]).parameters
