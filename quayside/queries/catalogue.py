"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quayside.queries import (
    analytics,
    files,
    imports,
    learning,
    lines,
    matching,
    orders,
    stored,
    streams,
)

QUERY_MODULES = (
    imports,
    files,
    lines,
    orders,
    stored,
    analytics,
    matching,
    streams,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in ``QUERY_MODULES`` whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
