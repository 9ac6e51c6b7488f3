"""Readers for extracts: one Parquet file or directory per table, named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from fleetwake import schemas
from fleetwake.session import configure
from fleetwake.sources.streams import stream_parquet

EXTRACTS = {
    "landing_lines": schemas.LANDED_LINES,
    "bronze_pings": schemas.BRONZE,
    "ping_history": schemas.SILVER,
    "truck_details": schemas.TRUCKS,
    "truck_roster": schemas.ROSTER,
    "roster_updates": schemas.ROSTER_EDITS,
    "stored_positions": schemas.GOLD,
    "geofences": schemas.GEOFENCES,
}


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one extract with its declared schema."""
    reader = configure(spark).read.schema(EXTRACTS[name].schema)
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_extracts(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several extracts in the given order."""
    return [read_extract(spark, data_dir, name) for name in names]


def stream_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract in place as a stream, without copying it."""
    # File streams require a directory or glob. The braces form a glob that also matches one file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return stream_parquet(configure(spark), pattern, EXTRACTS[name].schema)
