"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from courtcast.plans import (
    betting,
    features,
    history,
    market,
    models,
    ratings,
    serving,
    streams,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in (
            history,
            features,
            ratings,
            market,
            models,
            betting,
            serving,
            streams,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
