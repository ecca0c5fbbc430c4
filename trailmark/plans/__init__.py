"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan for a job runs that job end to end in the shared scratch directory and reads back its output.
Each module has a companion ``<module>_sql`` that defines the same results in DuckDB SQL for cross-checking.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trailmark.plans import dashboard, etl, experiments, fraud, players, streams, tiles

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (etl, fraud, tiles, experiments, dashboard, players, streams)


def get_all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
