"""The ready-made queries by name. Each takes a session and the folder of a data set."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "records",
    "linkage",
    "reports",
    "streaming",
    "learning",
)


def discover_queries(package: str) -> dict[str, Query]:
    """The public functions of a package's ``queries`` module that return a DataFrame."""
    module = import_module(f"linkflow.{package}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def accepts_store(query: Query) -> bool:
    """Whether the query takes a ``store`` folder in which to keep the tables that it writes."""
    return "store" in inspect.signature(query).parameters


def get_all_queries() -> dict[str, Query]:
    """The queries of all packages."""
    return {
        name: query
        for package in PACKAGES
        for name, query in discover_queries(package).items()
    }
