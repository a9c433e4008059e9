"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from baitwise import plans


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every topic package, keyed by name."""
    packages = (
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if module_info.ispkg
    )
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
