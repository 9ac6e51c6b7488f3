"""Predefined queries over a folder of extracts.

Each query takes `(spark, sf_dir)` and returns a DataFrame. Queries that write use a scratch
environment under `spark.checkpoint.dir`, never the input folder. Each module has a companion
`<module>_sql` that defines the expected results in plain DuckDB SQL, as a cross-check that shares
no logic with the queries.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetwake.queries import (
    drills,
    geofences,
    layers,
    maintenance,
    monitors,
    quality,
    tracks,
    trucks,
)

QUERY_MODULES = (
    layers,
    maintenance,
    drills,
    monitors,
    quality,
    trucks,
    tracks,
    geofences,
)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "sf_dir"]
    }
