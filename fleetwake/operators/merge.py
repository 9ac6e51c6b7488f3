"""Idempotent merge and upsert operations, implemented as joins."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
UNLISTED = "unlisted"


def missing_from(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Return the source rows whose key is not in the target, for an insert-only merge to append."""
    if not null_safe:
        return source_df.join(target_df, list(keys), "left_anti").select(
            *source_df.columns
        )
    join_conditions = [expr(f"incoming.`{key}` <=> stored.`{key}`") for key in keys]
    return source_df.alias("incoming").join(
        target_df.alias("stored"), join_conditions, "left_anti"
    )


def any_differs(old: Column, new: Column, fields: Iterable[str]) -> Column:
    """Check whether two structs differ in any of `fields`, using null-safe equality."""
    differs = lit(False)
    for field in fields:
        differs |= ~old[field].eqNullSafe(new[field])
    return differs


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    should_update: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the target with new keys inserted and rows updated where `should_update(old, new)`.

    Updates overwrite the whole row, including with nulls, and no rows are deleted. The `action`
    column records the outcome for each row. Both sides must be unique on `key`.
    """
    row_struct = struct(*(name for name in target_df.columns if name != key))
    source_df = target_df.limit(0).unionByName(source_df, allowMissingColumns=True)
    action_sql = f"""
        CASE WHEN _old IS NULL THEN '{INSERTED}'
             WHEN _new IS NULL THEN '{UNLISTED}'
             WHEN _replaces THEN '{UPDATED}'
             ELSE '{UNCHANGED}' END"""
    return (
        target_df.select(key, row_struct.alias("_old"))
        .join(source_df.select(key, row_struct.alias("_new")), key, "full")
        .withColumn("_replaces", should_update(col("_old"), col("_new")))
        .withColumn("action", expr(action_sql))
        .withColumn(
            "_row", expr(f"if(action IN ('{INSERTED}', '{UPDATED}'), _new, _old)")
        )
        .select(key, "_row.*", "action")
    )


def upsert_newer(
    target_df: DataFrame, source_df: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Upsert, updating a row only if the source has a strictly greater `order_col`.

    A target row with a null `order_col` is never updated.
    """
    return upsert(
        target_df, source_df, key, lambda old, new: new[order_col] > old[order_col]
    )


def upsert_changed(
    target_df: DataFrame, source_df: DataFrame, key: str, tracked_cols: Iterable[str]
) -> DataFrame:
    """Upsert, updating a row only if any of `tracked_cols` has changed."""
    return upsert(
        target_df, source_df, key, lambda old, new: any_differs(old, new, tracked_cols)
    )


def require_unique_key(df: DataFrame, key: str) -> None:
    """Raise if `key` has null or duplicate values, which would make an upsert ambiguous."""
    violation = (
        df.groupBy(key).count().filter(col(key).isNull() | (col("count") > 1)).first()
    )
    if violation:
        raise ValueError(
            f"{key} must be filled and unique, but {violation[1]} rows have {violation[0]!r}."
        )
