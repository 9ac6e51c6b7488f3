"""Repair decisions, persisted in small control tables so all later runs and replays apply them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from fleetwake.schemas import ADDED_RULES, PING_KEY
from fleetwake.session import create_local_df, materialize
from fleetwake.sources.environment import Environment
from fleetwake.sources.tables import Table


def void_loads(env: Environment, loads_df: DataFrame) -> None:
    """Void each `_source_file` from its earliest `_ingested_at` onward, including re-ingestions."""
    _record(
        env.voided_loads, loads_df.groupBy("_source_file").agg(F.min("_ingested_at"))
    )


def flag_voided(env: Environment, df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column `flag_col` indicating whether each row comes from a voided load."""
    if not env.voided_loads.has_files():
        return df.withColumn(flag_col, lit(False))
    # Wrap the timestamp in a struct so that nulls sort first.
    voided_since = F.min(struct(col("voided_from").alias("_ingested_at"))).alias(
        "voided_since"
    )
    voided_df = env.voided_loads.read().groupBy("voided_file").agg(voided_since)
    return (
        df.join(voided_df, col("_source_file").eqNullSafe(col("voided_file")), "left")
        .withColumn(
            flag_col, (struct("_ingested_at") >= col("voided_since")).eqNullSafe(True)
        )
        .drop(*voided_df.columns)
    )


def exclude_voided(env: Environment, df: DataFrame) -> DataFrame:
    return flag_voided(env, df, "is_voided").filter("NOT is_voided").drop("is_voided")


def overrule_pings(env: Environment, pings_df: DataFrame) -> None:
    """Permanently exclude the given Silver pings from being used as a truck's position."""
    _record(env.overruled_pings, pings_df.select(*PING_KEY))


def exclude_overruled(env: Environment, pings_df: DataFrame) -> DataFrame:
    if not env.overruled_pings.has_files():
        return pings_df
    return pings_df.join(env.overruled_pings.read(), PING_KEY, "left_anti")


def register_rule(env: Environment, reason: str, fails_if: str) -> None:
    """Append a validation rule if it is new. Raise if `reason` has a different condition."""
    existing_rules = _read_rule_conditions(env)
    if reason not in existing_rules:
        rule_df = create_local_df(
            env.spark, [(len(existing_rules), reason, fails_if)], ADDED_RULES.schema
        )
        _record(env.added_rules, rule_df)
    elif existing_rules[reason] != fails_if:
        raise ValueError(
            f"{reason!r} is already the reason for: {existing_rules[reason]}"
        )


def added_rules(env: Environment) -> dict[str, Column]:
    """Return the environment's custom rules in registration order, as `validate_pings` expects."""
    return {
        reason: expr(fails_if)
        for reason, fails_if in _read_rule_conditions(env).items()
    }


def _read_rule_conditions(env: Environment) -> dict[str, str]:
    rules = env.added_rules.read().collect() if env.added_rules.has_files() else []
    return {reason: fails_if for _, reason, fails_if in sorted(rules)}


def _record(table: Table, df: DataFrame) -> None:
    new_df = materialize(df.toDF(*table.spec.columns).subtract(table.create().read()))
    if not new_df.isEmpty():
        table.append(new_df)
