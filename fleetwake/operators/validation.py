"""Cast raw rows, validate them against ordered rules and conform them to a table schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, struct, when
from pyspark.sql.types import StructType

from fleetwake.functions.text import clean_id
from fleetwake.schemas import LINEAGE_FIELDS, RAW_PING_FIELDS


def ping_rejection_rules(ping: Column) -> dict[str, Column]:
    """Map each Quarantine reason to its failure condition on a typed ping, in evaluation order.

    Spark orders NaN above every number, so it counts as out of range.
    """
    return {
        "missing truck_id": ping["truck_id"].isNull(),
        "missing or invalid event_ts": ping["event_ts"].isNull(),
        "missing or invalid latitude": ping["latitude"].isNull(),
        "missing or invalid longitude": ping["longitude"].isNull(),
        "latitude out of range": F.abs(ping["latitude"]) > 90,
        "longitude out of range": F.abs(ping["longitude"]) > 180,
    }


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first failed rule, or null if all rules pass."""
    return coalesce(*(when(condition, reason) for reason, condition in rules.items()))


def validate_pings(
    raw_df: DataFrame, custom_rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add a typed `ping` struct and a `_reason` column, which is null for valid rows.

    Values that cannot be cast become null instead of failing the job. Raw columns are preserved.
    `custom_rules` are evaluated after the built-in rules.
    """
    typed_ping = struct(
        clean_id("truck_id").alias("truck_id"),
        col("latitude").try_cast("double").alias("latitude"),
        col("longitude").try_cast("double").alias("longitude"),
        col("event_ts").try_cast("timestamp").alias("event_ts"),
    )
    # Exploding a one-element array blocks predicate pushdown past the casts. A pushed-down
    # filter would parse every value again for each rule that references it.
    return raw_df.withColumn("ping", explode(array(typed_ping))).withColumn(
        "_reason",
        first_failed_rule(
            {**ping_rejection_rules(col("ping")), **(custom_rules or {})}
        ),
    )


def is_valid() -> Column:
    """Return a condition that is true for validated rows that passed every rule."""
    return col("_reason").isNull()


def valid_pings(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows with their typed values and lineage columns."""
    return validated_df.filter(is_valid()).select("ping.*", *LINEAGE_FIELDS)


def rejected_pings(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their raw values, rejection reason and lineage columns."""
    return validated_df.filter(~is_valid()).select(
        *RAW_PING_FIELDS, "_reason", *LINEAGE_FIELDS
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`, filling missing columns with null.

    Parquet does not enforce NOT NULL, so a null in a required column fails the job here.
    """
    existing_columns = set(df.columns)
    select_exprs = []
    for field in schema:
        expr = f"`{field.name}`" if field.name in existing_columns else "NULL"
        if not field.nullable:
            expr = f"coalesce({expr}, raise_error('Required column {field.name} is null.'))"
        select_exprs.append(
            f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    return df.selectExpr(*select_exprs)
