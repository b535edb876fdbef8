"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output use a new directory under ``spark.checkpoint.dir``. To write elsewhere, call the underlying
function directly. Each module has a companion ``<module>_sql`` with equivalent DuckDB queries, which the tests use
as a reference implementation.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    estimates,
    feed,
    history,
    indicators,
    live,
    loading,
    market,
    quality,
    research,
    stages,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all predefined jobs, keyed by name."""
    return {
        name: member
        for module in (
            feed,
            history,
            loading,
            quality,
            market,
            indicators,
            live,
            estimates,
            research,
            stages,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
