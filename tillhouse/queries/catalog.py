"""Registry of the built-in queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.queries import (
    incidents,
    incremental,
    ingestion,
    learning,
    marts,
    monitoring,
    operations,
    profiling,
    quality,
    staging,
    streams,
)

_MODULES = (
    ingestion,
    staging,
    marts,
    incremental,
    operations,
    quality,
    monitoring,
    incidents,
    profiling,
    streams,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
