"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from innledger.plans import (
    baseline,
    cleaning,
    kpis,
    loads,
    model_input,
    models,
    streams,
    updates,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by function name."""
    return {
        name: member
        for module in (
            loads,
            cleaning,
            kpis,
            updates,
            streams,
            model_input,
            baseline,
            models,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
