"""Discovery of the predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterlake import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the functions in ``meterlake.queries`` with the signature ``(spark, sf_dir)``, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }
