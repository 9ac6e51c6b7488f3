"""Table creation and migrations.

Each migration is idempotent: it inspects the table to determine what is left to do. All of them
run before every job, and an interrupted migration completes on the next run.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, get
from pyspark.sql.types import StructField

from fleetwake.functions.geo import in_main_yard
from fleetwake.schemas import BOOLEAN, DOUBLE
from fleetwake.sources.environment import Environment
from fleetwake.sources.landing import extract_rescued_number
from fleetwake.sources.tables import Table

IN_GEOFENCE_FIELD = StructField(
    "in_geofence",
    BOOLEAN,
    metadata={"comment": "Whether the position is in the main yard."},
)


def create_tables(env: Environment) -> None:
    """Create each of the five tables if it does not already exist."""
    for table in env.tables:
        table.create()


def partition_tables(env: Environment) -> None:
    """Rewrite Silver and Quarantine if an earlier release stored them without generations."""
    for table in (env.silver, env.quarantine):
        table.adopt_loose_files()


def backfill(table: Table, column: str, value: Column) -> None:
    """Fill nulls in `column` with `value`. The table is rewritten only if a row would change."""
    if not table.has_files():
        return
    df, is_null = table.read(), col(column).isNull()
    if not df.filter(is_null & value.isNotNull()).isEmpty():
        # Avoid `coalesce`, where Spark would re-evaluate every common subexpression of `value`.
        filled_value = get(array(column, value), is_null.cast("int"))
        table.restate(df.withColumn(column, filled_value))


def add_yard_flag(env: Environment) -> None:
    """Add the `in_geofence` column to Gold and backfill it for existing positions."""
    env.gold.add_column(IN_GEOFENCE_FIELD)
    backfill(env.gold, IN_GEOFENCE_FIELD.name, in_main_yard())


def promote_rescued_numeric_field(env: Environment, field_name: str) -> None:
    """Promote a new numeric field from the rescued data to its own Bronze column.

    The rescued data is unchanged, and future ingestion populates the column. Stop the streams
    first. The backfill rewrites Bronze; Silver and the monitors then resume where they left off.
    """
    env.bronze.add_column(StructField(field_name, DOUBLE))
    backfill(env.bronze, field_name, extract_rescued_number(field_name))


MIGRATIONS = (create_tables, partition_tables, add_yard_flag)


def migrate(env: Environment) -> Environment:
    """Apply all migrations to bring an environment's tables up to date from any state."""
    for migration in MIGRATIONS:
        migration(env)
    return env
