"""Registry of all jobs, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from fxspark.jobs import (
    analytics,
    audits,
    currencies,
    dashboard,
    extracts,
    loads,
    models,
    publishing,
    replays,
    streams,
    treasury,
)

MODULES = (
    extracts,
    loads,
    publishing,
    replays,
    audits,
    dashboard,
    analytics,
    currencies,
    treasury,
    models,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name in module order."""
    return {
        name: function
        for module in MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
