"""Fault injection at critical points in the write path, for testing stream recovery."""

import copy

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetwake.sources.environment import Environment
from fleetwake.sources.partitions import PartitionedTable
from fleetwake.sources.tables import Table


class PlannedCrash(Exception):
    """Raised to simulate a crash during a recovery test."""


class _CrashesAfterLoad(Table):
    def append_once(self, rows: DataFrame, load: str) -> int | None:
        super().append_once(rows, load)
        raise PlannedCrash


class _CrashesBeforeAppend(PartitionedTable):
    def append(self, rows: DataFrame) -> int:
        raise PlannedCrash


def inject_failure_after_bronze_write(env: Environment) -> Environment:
    """Return a copy of `env` that fails between the Bronze write and the checkpoint commit."""
    failing_env = copy.copy(env)
    failing_env.bronze = env.table(env.bronze.spec, _CrashesAfterLoad)
    return failing_env


def inject_failure_before_quarantine_write(env: Environment) -> Environment:
    """Return a copy of `env` that fails between the Silver and Quarantine writes."""
    failing_env = copy.copy(env)
    failing_env.quarantine = env.table(env.quarantine.spec, _CrashesBeforeAppend)
    return failing_env


def await_injected_failure(query: StreamingQuery) -> bool:
    """Wait for `query` to terminate and return whether it hit the injected failure."""
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        # Python exceptions propagate from the streaming thread only as text.
        if PlannedCrash.__name__ not in str(error):
            raise
        return True
    return False
