"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from claimsieve.plans import (
    generating,
    investigating,
    learning,
    reporting,
    screening,
    upkeep,
    validation,
)

_MODULES = (
    screening,
    reporting,
    upkeep,
    validation,
    investigating,
    learning,
    generating,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by function name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
