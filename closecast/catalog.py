"""Registry of built-in reports, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from closecast import models, plans


@cache
def reports() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions in ``plans`` and ``models`` taking ``(spark, data_dir, ...)``."""
    registry = {}
    for package in (plans, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if not name.startswith("_") and leading_params == ["spark", "data_dir"]:
                    registry[name] = function
    return dict(sorted(registry.items()))
