"""Catalog of the predefined analyses."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagtide import plans

Analysis = Callable[[SparkSession, str], DataFrame]


def analyses() -> dict[str, Analysis]:
    """Return every public function defined in the `queries` modules, keyed by name."""
    registry: dict[str, Analysis] = {}
    for subpackage in (
        entry.name for entry in pkgutil.iter_modules(plans.__path__) if entry.ispkg
    ):
        module = importlib.import_module(f"{plans.__name__}.{subpackage}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                registry[name] = function
    return registry
