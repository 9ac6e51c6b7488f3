"""Deployment environments, each with its own root, landing zone, tables and stream checkpoints."""

import copy
import uuid
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import current_timestamp

from fleetwake import schemas
from fleetwake.session import configure
from fleetwake.sources.files import Location
from fleetwake.sources.partitions import PartitionedTable
from fleetwake.sources.tables import Table


class Environment:
    """The data and state of one deployment, such as dev or prod, stored under `root`.

    If `database` is set, the tables can be queried in SQL under that name, which must be unique to
    this environment. `clock` supplies the audit timestamps. The `listeners` are called with a
    `runner.BatchReport` after each micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        clock: Column | None = None,
    ):
        self.spark = configure(spark)
        self.root = Location.at(spark, root)
        self.database = database
        self.clock = current_timestamp() if clock is None else clock
        self.listeners: list[Callable] = []
        self.landing = self.root / "landing"
        self.progress = self.root / "progress"
        self.bronze = self.table(schemas.BRONZE)
        self.silver = self.table(schemas.SILVER)
        self.quarantine = self.table(schemas.QUARANTINE)
        self.trucks = self.table(schemas.TRUCKS)
        self.gold = self.table(schemas.GOLD)
        self.voided_loads = self.table(schemas.VOIDED_LOADS)
        self.overruled_pings = self.table(schemas.OVERRULED_PINGS)
        self.added_rules = self.table(schemas.ADDED_RULES)

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        clock: Column | None = None,
        with_database: bool = False,
    ) -> "Environment":
        """Create an empty environment in the shared directory, scoped to this application."""
        database = f"fleetwake_scratch_{uuid.uuid4().hex}" if with_database else None
        return cls(spark, str(Location.scratch(spark)), database, clock)

    @property
    def tables(self) -> list[Table]:
        return [self.bronze, self.silver, self.quarantine, self.trucks, self.gold]

    def table(
        self, spec: schemas.TableSpec, table_class: type[Table] | None = None
    ) -> Table:
        """Return a handle to this environment's table for `spec`, which need not exist yet."""
        table_class = table_class or (PartitionedTable if spec.partitioning else Table)
        return table_class(self.spark, self.root / "tables", spec, self.database)

    def progress_of(self, stream_name: str, source: Table | None = None) -> Location:
        """Return the checkpoint location for a stream.

        Replacing `source` rewrites all of its rows, so its readers start from a new checkpoint.
        """
        return self.progress / (
            f"{stream_name}-v{source.origin}" if source else stream_name
        )

    def without_progress(self) -> "Environment":
        """Return a copy that simulates checkpoint loss, with the same tables and landing zone."""
        env_copy = copy.copy(self)
        env_copy.progress = self.root / f"progress-{uuid.uuid4().hex}"
        return env_copy
