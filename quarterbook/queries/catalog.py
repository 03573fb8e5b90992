"""Catalog of public query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quarterbook.queries import (
    analytics,
    audits,
    discovery,
    files,
    loading,
    models,
    quarterly,
    registry,
    serving,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        quarterly,
        discovery,
        files,
        loading,
        analytics,
        serving,
        registry,
        audits,
        streams,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
