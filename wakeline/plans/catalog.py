"""All ready-made queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from wakeline.plans import fleet, history, ingest, learning, live, places, tracks

# Called with a session and a folder of input tables. Any further parameter has a default.
Query = Callable[..., DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Every query."""
    return discover_queries(history, ingest, live, tracks, fleet, places, learning)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """The public functions that some query modules define."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
