"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from thermoload import plans


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions defined in each subpackage's ``queries`` module."""
    subpackages = (
        module.name for module in pkgutil.iter_modules(plans.__path__) if module.ispkg
    )
    modules = (
        importlib.import_module(f"{plans.__name__}.{name}.queries")
        for name in subpackages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
