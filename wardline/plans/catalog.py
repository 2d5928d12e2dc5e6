"""Discover the predefined queries and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardline import plans

type Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's public ``(spark, data_dir)`` functions by name, excluding ``load_*`` functions."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith(("_", "load_"))
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
