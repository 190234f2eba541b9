"""Discovery of the built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from shoptrail import plans


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return each ``queries`` module's public functions whose first parameters are ``spark, data_dir``, by name."""
    subpackages = [
        module.name for module in pkgutil.iter_modules(plans.__path__) if module.ispkg
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
