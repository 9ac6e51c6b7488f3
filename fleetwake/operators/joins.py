"""Union helpers and lookup joins against tables of unknown size."""

from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType, StructType

from fleetwake.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# A value's fixed-width slot in a row plus worst-case padding.
BYTES_PER_VALUE = 16
# A hot key gets this many salt buckets for each task's worth of its rows.
SALT_BUCKETS_PER_TASK = 4


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame of numeric, string and struct columns.

    File sizes are not a reliable estimate because of compression.
    """
    fields = dict(_iter_nested_fields(df.schema))
    string_sizes = [
        f"zeroifnull(octet_length({name}))"
        for name in fields
        if fields[name] == StringType()
    ]
    row_bytes = " + ".join([f"{BYTES_PER_VALUE * len(fields)}L", *string_sizes])
    return df.selectExpr(f"zeroifnull(sum({row_bytes}))").first()[0]


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Measure `df` and add a broadcast hint if it fits and the session allows broadcast joins.

    Otherwise hint a sort-merge join, where adaptive query execution handles skew on the other side.
    """
    return df.hint("broadcast" if _can_broadcast(df, max_bytes) else "merge")


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_key: str | list[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join a large fact table to a dimension table; unmatched rows get nulls.

    A dimension that is too large to broadcast uses a salted sort-merge join. The fact rows of a hot
    key are spread across salt buckets, and its dimension row is replicated to each bucket.
    """
    keys = [join_key] if isinstance(join_key, str) else join_key
    if _can_broadcast(dim_df, max_bytes):
        return fact_df.join(dim_df.hint("broadcast"), keys, "left")
    num_buckets = _salt_buckets_per_key(fact_df, keys)
    # Salt by partition ID: unlike a random or sequential number, it is stable across task retries.
    salted_df = fact_df.withColumn("_part", spark_partition_id() % num_buckets)
    replicated_df = dim_df.withColumn(
        "_part", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_part"], "left").drop(
        "_part"
    )


def _can_broadcast(df: DataFrame, max_bytes: int) -> bool:
    broadcast_enabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return broadcast_enabled and estimate_size_bytes(df) <= max_bytes


def _salt_buckets_per_key(fact_df: DataFrame, keys: list[str]) -> Column:
    """Return each key's salt bucket count: 1 unless the key exceeds one task's share of rows.

    There are always fewer such hot keys than tasks, so they are safe to collect.
    """
    key_hash = xxhash64(
        *(col(key).try_cast(fact_df.schema[key].dataType) for key in keys)
    )
    key_counts = fact_df.groupBy(key_hash.alias("hash")).count()
    rows_per_task = key_counts.select(
        F.sum("count") / get_shuffle_partitions(fact_df.sparkSession)
    ).scalar()
    hot_keys = key_counts.select(
        "hash", (col("count") / rows_per_task).alias("n_tasks")
    ).filter("n_tasks > 1")
    bucket_counts = dict(
        hot_keys.select("hash", ceil(col("n_tasks") * SALT_BUCKETS_PER_TASK)).collect()
    )
    if not bucket_counts:
        return lit(1)
    bucket_map = map_from_arrays(
        lit([*bucket_counts]).cast("array<long>"), lit([*bucket_counts.values()])
    )
    return when(key_hash.isin(*bucket_counts), bucket_map[key_hash]).otherwise(1)


def _iter_nested_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    for field in schema:
        name = f"{prefix}`{field.name}`"
        yield name, field.dataType
        if isinstance(field.dataType, StructType):
            yield from _iter_nested_fields(field.dataType, f"{name}.")
