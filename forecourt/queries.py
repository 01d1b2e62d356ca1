"""Discover the built-in queries by name. Each takes a SparkSession and a Parquet data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "reports",
    "audits",
    "incremental",
    "matching",
    "streaming",
    "learning",
)


def discover_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a subpackage's `queries` module, in source order."""
    module = import_module(f"forecourt.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in queries of all subpackages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in discover_queries(package).items()
    }
