"""Reader for truck rosters exported by the fleet office."""

from pyspark.sql import DataFrame, SparkSession

from fleetwake.schemas import ROSTER


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV (with header), JSON Lines or Parquet (default) roster with its declared schema.

    Malformed rows fail the read, because permissive parsing would null out a truck's details.
    """
    reader = spark.read.schema(ROSTER.schema).option("mode", "FAILFAST")
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False)
    if path.endswith(".json"):
        return reader.json(path)
    return reader.parquet(path)
