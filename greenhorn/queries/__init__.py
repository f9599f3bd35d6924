"""Query entry points. Each takes a SparkSession and the raw data directory, and returns a DataFrame.

Queries that write output take a ``store_dir``, which defaults to a session-scoped scratch directory.
Streaming and incremental jobs always run in the scratch directory, starting from empty state. To run them on
persistent storage, use :mod:`greenhorn.streaming` and :mod:`greenhorn.plans.upkeep`.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

from greenhorn.settings import Settings

# Defaults for an extract that runs through the end of 2010. Entry points also accept custom settings.
DEFAULTS = Settings(run_date=date(2011, 1, 1))


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if not info.ispkg
    ]
    return {
        name: function
        for module_name in module_names
        for name, function in inspect.getmembers(
            import_module(module_name), inspect.isfunction
        )
        if function.__module__ == module_name and not name.startswith("_")
    }
