"""Repairs for stored data.

Every repair is idempotent, even after a partial failure. It first records its decision (see
`sources.rulings`) so that no later run or replay reverts it. Only the affected days of Silver
are rewritten, and downstream streams resume where they left off.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    struct,
    timestamp_millis,
    timestamp_seconds,
    translate,
    when,
)

from fleetwake.functions.geo import in_main_yard
from fleetwake.functions.times import HOUR, add_seconds
from fleetwake.operators.dedupe import first_per_key
from fleetwake.operators.joins import union_by_name
from fleetwake.operators.tracks import (
    FIX_COLUMNS,
    current_positions,
    latest_ingest_time,
    get_latest_pings,
)
from fleetwake.operators.validation import (
    validate_pings,
    ping_rejection_rules,
    rejected_pings,
    valid_pings,
)
from fleetwake.schemas import LINEAGE_FIELDS, PING_FIELDS, PING_KEY
from fleetwake.session import cached, materialize
from fleetwake.sources import rulings
from fleetwake.sources.environment import Environment
from fleetwake.streaming.gold import run_gold, write_positions
from fleetwake.streaming.silver import ARRIVAL_ORDER, insert_rejects, get_new_pings


def roll_back_loads(env: Environment, is_bad_load: Column) -> None:
    """Roll back the matching file loads in Silver and Gold, and exclude them from future replays.

    `is_bad_load` is a condition on `_source_file` and `_ingested_at`. Bronze and Quarantine keep
    their rows. To reload a voided file, land it under a different name.
    """
    loads_df = union_by_name(
        table.read().select(*LINEAGE_FIELDS) for table in (env.bronze, env.silver)
    )
    rulings.void_loads(env, loads_df.filter(is_bad_load))
    _roll_back_flagged_pings(
        env, lambda pings_df: rulings.flag_voided(env, pings_df, "is_bad")
    )


def add_rule(env: Environment, reason: str, reject_condition: str) -> None:
    """Append a validation rule and apply it retroactively to Silver, Quarantine and Gold.

    `reject_condition` is a SQL predicate over `_source_file`, `_ingested_at` and the typed `ping`,
    such as `ping.latitude = 0`. Bronze is revalidated because a later duplicate of a rejected ping
    may pass.
    """

    def flag_bad_pings(pings_df: DataFrame) -> DataFrame:
        typed_df = pings_df.withColumn("ping", struct(*PING_FIELDS))
        return typed_df.withColumn(
            "is_bad", expr(reject_condition).eqNullSafe(True)
        ).drop("ping")

    if reason in ping_rejection_rules(col("ping")):
        raise ValueError(f"{reason!r} is the reason of a built-in rule.")
    # Analyzing this filter fails fast on an invalid predicate, which would break every later run.
    env.silver.read().select(
        struct(*PING_FIELDS).alias("ping"), *LINEAGE_FIELDS
    ).filter(reject_condition)
    rulings.register_rule(env, reason, reject_condition)
    _roll_back_flagged_pings(env, flag_bad_pings)
    with cached(
        rejected_pings(_read_validated_bronze(env)).filter(col("_reason") == reason)
    ) as rejected_df:
        insert_rejects(env, rejected_df)


def _read_validated_bronze(env: Environment) -> DataFrame:
    return validate_pings(env.bronze.read(), rulings.added_rules(env))


def _roll_back_flagged_pings(
    env: Environment, flag_bad_pings: Callable[[DataFrame], DataFrame]
) -> None:
    """Remove Silver rows flagged `is_bad`, replacing each with the next valid record for its key.

    A truck with a bad position falls back to its latest remaining ping, or is deleted from Gold if
    it has none. Gold is updated first, so that a retry can still find the bad rows in Silver.
    """
    silver_df = flag_bad_pings(env.silver.read_with_folders())
    bad_keys_df = materialize(silver_df.filter("is_bad").select(*PING_KEY, "folder"))
    if bad_keys_df.isEmpty():
        return
    candidates_df = rulings.exclude_voided(
        env, valid_pings(_read_validated_bronze(env))
    ).join(bad_keys_df, PING_KEY)
    replacements_df = first_per_key(candidates_df, PING_KEY, ARRIVAL_ORDER)
    replacements_df = materialize(
        replacements_df.withColumn("_processed_at", env.clock)
    )
    valid_df = union_by_name([silver_df.filter("NOT is_bad"), replacements_df])

    # Drain the Gold stream first, or it would later read bad pings from its unprocessed files.
    run_gold(env)
    gold_df = env.gold.read()
    affected_trucks_df = materialize(
        gold_df.join(bad_keys_df, PING_KEY, "left_semi").select("truck_id")
    )
    if not affected_trucks_df.isEmpty():
        restored_df = (
            current_positions(
                rulings.exclude_overruled(env, valid_df), env.trucks.read()
            )
            .join(affected_trucks_df, "truck_id", "left_semi")
            .withColumn("_updated_at", env.clock)
        )
        with cached(
            union_by_name(
                [gold_df.join(affected_trucks_df, "truck_id", "left_anti"), restored_df]
            )
        ) as positions_df:
            write_positions(env, positions_df, positions_df.count())
    env.silver.rewrite(
        valid_df,
        [folder for (folder,) in bad_keys_df.select("folder").distinct().collect()],
    )


def repair_frozen_positions(env: Environment, pings_df: DataFrame) -> DataFrame:
    """Repair Gold rows that normal pings can no longer update; return each truck's `action`.

    A row is frozen if its `event_ts` is null or over an hour after the latest ingest time. Its
    position is reset to the truck's latest ping timestamped at most an hour after ingestion; its
    attributes are unchanged. That truck's pings with later timestamps remain in Silver but are
    permanently excluded from Gold.
    """
    is_plausible = (col("event_ts") <= add_seconds("_ingested_at", HOUR)).eqNullSafe(
        True
    )
    latest_positions_df = get_latest_pings(pings_df.filter(is_plausible)).select(
        "truck_id", struct(*FIX_COLUMNS).alias("fix")
    )
    is_frozen = col("event_ts").isNull() | (
        col("event_ts") > add_seconds(latest_ingest_time(pings_df), HOUR)
    )
    repair_action = when(col("fix").isNull(), "unrepairable").otherwise("repaired")
    classified_df = materialize(
        env.gold.read()
        .join(latest_positions_df, "truck_id", "left")
        .withColumn("action", when(is_frozen, repair_action).otherwise("sound"))
    )

    def build_repair_exprs(**new_values: Column) -> dict[str, Column]:
        is_repaired = col("action") == "repaired"
        return {
            name: when(is_repaired, value).otherwise(col(name))
            for name, value in new_values.items()
        }

    repaired_df = classified_df.filter("action = 'repaired'").select("truck_id", "fix")
    implausible_df = pings_df.filter(~is_plausible).join(repaired_df, "truck_id")
    rulings.overrule_pings(
        env, implausible_df.filter(col("event_ts") > col("fix.event_ts"))
    )
    repositioned_df = classified_df.withColumns(
        build_repair_exprs(**{name: col("fix")[name] for name in FIX_COLUMNS})
    )
    updated_df = repositioned_df.withColumns(
        build_repair_exprs(in_geofence=in_main_yard(), _updated_at=env.clock)
    )
    if not repaired_df.isEmpty():
        write_positions(env, updated_df, classified_df.count())
    return classified_df.select("truck_id", "action")


def normalize_raw_formats(rejected_df: DataFrame) -> DataFrame:
    """Normalize known device-specific formats: decimal commas and Unix timestamps."""
    raw_ts = col("event_ts")
    parsed_ts = when(
        raw_ts.rlike(r"\A[0-9]{10}\z"), timestamp_seconds(raw_ts.try_cast("bigint"))
    )
    parsed_ts = parsed_ts.when(
        raw_ts.rlike(r"\A[0-9]{13}\z"), timestamp_millis(raw_ts.try_cast("bigint"))
    )
    return rejected_df.select(
        "truck_id",
        translate("latitude", ",", ".").alias("latitude"),
        translate("longitude", ",", ".").alias("longitude"),
        coalesce(parsed_ts.cast("string"), raw_ts).alias("event_ts"),
        *LINEAGE_FIELDS,
    )


def recover_rejects(env: Environment) -> DataFrame:
    """Insert quarantined pings that are valid once normalized into Silver; return the new rows.

    Quarantine keeps its rows as an audit trail of the raw input.
    """
    validated_df = validate_pings(
        normalize_raw_formats(env.quarantine.read()), rulings.added_rules(env)
    )
    valid_df = materialize(rulings.exclude_voided(env, valid_pings(validated_df)))
    recovered_df = materialize(
        get_new_pings(env.silver.read_matching(valid_df), valid_df)
    )
    env.silver.append(recovered_df.withColumn("_processed_at", env.clock))
    return recovered_df
