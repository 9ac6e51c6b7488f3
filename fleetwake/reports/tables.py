"""Data quality checks on stored tables: row counts, column profiles, keys and consistency."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fleetwake.functions.geo import in_main_yard
from fleetwake.operators.joins import union_by_name
from fleetwake.operators.merge import missing_from
from fleetwake.operators.validation import validate_pings, rejected_pings, valid_pings
from fleetwake.schemas import PING_KEY, REJECT_KEY
from fleetwake.sources.environment import Environment
from fleetwake.sources.rulings import added_rules, exclude_overruled, exclude_voided
from fleetwake.sources.tables import Table


def get_row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return row counts keyed by table name, computed in a single query."""
    counts_df = union_by_name(
        df.select(lit(name).alias("name"), count("*").alias("size"))
        for name, df in tables.items()
    )
    counts = dict(counts_df.collect())
    return {name: counts[name] for name in tables}


def get_layer_row_counts(env: Environment, *layers: str) -> dict[str, int]:
    """Return row counts for `layers` (default: `bronze`, `silver`, `quarantined` and `gold`).

    Counting opens every file in a table, so streams do not do it automatically.
    """
    tables = {
        "bronze": env.bronze,
        "silver": env.silver,
        "quarantined": env.quarantine,
        "gold": env.gold,
    }
    return get_row_counts({layer: tables[layer].read() for layer in layers or tables})


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `count`. The result is empty for a valid table."""
    return df.groupBy(*keys).count().filter(col("count") > 1)


def find_invariant_violations(env: Environment) -> dict[str, DataFrame]:
    """Return the keys that violate each pipeline invariant. A complete run should leave none."""
    validated = validate_pings(env.bronze.read(), added_rules(env))
    silver = env.silver.read()
    quarantine = env.quarantine.read()
    gold = env.gold.read()
    ping_keys = exclude_voided(env, valid_pings(validated)).select(*PING_KEY).distinct()
    reject_keys = rejected_pings(validated).select(*REJECT_KEY).distinct()
    missing_rejects = missing_from(quarantine, reject_keys, REJECT_KEY, null_safe=True)
    eligible_pings = exclude_overruled(env, silver)
    latest_per_truck = eligible_pings.groupBy("truck_id").agg(
        F.max("event_ts").alias("newest_ts")
    )
    stale_positions = gold.join(latest_per_truck, "truck_id").filter(
        col("event_ts") < col("newest_ts")
    )
    flag_mismatches = gold.filter(~col("in_geofence").eqNullSafe(in_main_yard()))
    return {
        "ping repeated in Silver": find_duplicate_keys(silver, PING_KEY),
        "ping missing from Silver": missing_from(silver, ping_keys, PING_KEY),
        "reject repeated in Quarantine": find_duplicate_keys(quarantine, REJECT_KEY),
        "reject missing from Quarantine": missing_rejects,
        "truck repeated in Gold": find_duplicate_keys(gold, ["truck_id"]),
        "truck missing from Gold": missing_from(gold, latest_per_truck, ["truck_id"]),
        "position behind Silver": stale_positions.select(
            "truck_id", "event_ts", "newest_ts"
        ),
        "wrong yard flag": flag_mismatches.select("truck_id", "in_geofence"),
    }


def describe_table(table: Table) -> DataFrame:
    """Profile a table in one scan: each column's ordinal, type, required flag and null count."""
    column_structs = ", ".join(f"""struct(
            '{table.spec.name}' AS table_name,
            '{field.name}' AS column_name,
            {ordinal} AS ordinal,
            '{field.dataType.simpleString()}' AS data_type,
            {not field.nullable} AS required,
            count(*) AS row_count,
            count(*) - count(`{field.name}`) AS null_count
        )""" for ordinal, field in enumerate(table.schema, 1))
    return table.read().selectExpr(f"inline(array({column_structs}))")
