"""Tests for upserts, deduplication and dimension joins against plain Python reference results."""

from collections import Counter
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit, repeat, spark_partition_id, when

from fleetwake.operators.dedupe import first_per_key, latest_per_key
from fleetwake.operators.joins import join_dimension, estimate_size_bytes
from fleetwake.operators.merge import (
    missing_from,
    require_unique_key,
    upsert_changed,
    upsert_newer,
)
from fleetwake.session import create_local_df
from fleetwake.streaming.silver import get_new_pings
from tests.support import (
    assert_rows_equal,
    at,
    get_physical_plan,
    create_pings_df,
    setting,
    collect_sorted_rows,
)

COLUMNS = "key string, time int, value string"
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
values = st.tuples(st.none() | st.integers(0, 2), st.sampled_from([None, "", "x", "X"]))
tables = st.dictionaries(st.sampled_from("abcdefghAB"), values, min_size=4)
names = st.sampled_from("abA")
degrees = st.sampled_from([-1.0, 2.0, 10.0])
minutes = st.integers(0, 3).map(at)
reports = st.tuples(names, degrees, degrees, minutes, names, minutes)


def create_keyed_df(spark, rows_by_key: dict):
    return create_local_df(
        spark, [(key, *row) for key, row in rows_by_key.items()], COLUMNS
    )


def compute_expected_merge(target: dict, source: dict, should_update) -> list[tuple]:
    merged = {key: (*row, "unlisted") for key, row in target.items()}
    for key, row in source.items():
        if key not in target:
            merged[key] = (*row, "inserted")
        elif should_update(target[key], row):
            merged[key] = (*row, "updated")
        else:
            merged[key] = (*target[key], "unchanged")
    return [(key, *row) for key, row in merged.items()]


@few_examples
@given(tables, tables)
def test_upsert_newer_replaces_entire_row_only_if_strictly_newer(spark, target, source):
    def is_newer(old, new):
        return None not in (old[0], new[0]) and new[0] > old[0]

    result_df = upsert_newer(
        create_keyed_df(spark, target), create_keyed_df(spark, source), "key", "time"
    )
    assert_rows_equal(result_df, compute_expected_merge(target, source, is_newer))


@few_examples
@given(tables, tables)
def test_upsert_changed_updates_only_if_tracked_column_differs(spark, target, source):
    result_df = upsert_changed(
        create_keyed_df(spark, target), create_keyed_df(spark, source), "key", ["value"]
    )
    assert_rows_equal(
        result_df,
        compute_expected_merge(target, source, lambda old, new: old[1] != new[1]),
    )


@few_examples
@given(st.lists(reports, min_size=12), st.integers(1, 3))
def test_silver_keeps_first_ping_regardless_of_batch_boundaries(
    spark, pings, split_minute
):
    pings_df = create_pings_df(spark, *pings)
    in_first_batch = col("_ingested_at") < at(split_minute)
    silver_df = pings_df.limit(0)
    for batch_df in (
        pings_df.filter(in_first_batch),
        pings_df.filter(~in_first_batch),
        pings_df,
    ):
        silver_df = create_pings_df(
            spark,
            *collect_sorted_rows(silver_df.union(get_new_pings(silver_df, batch_df))),
        )

    pings_desc = sorted(pings, key=itemgetter(5, 4, 1, 2), reverse=True)
    assert_rows_equal(
        silver_df, {(row[0], row[3]): (*row, None) for row in pings_desc}.values()
    )


def test_null_safe_matching_is_opt_in_and_uses_equi_join(spark):
    target_df = create_local_df(spark, [("a", 1, "old"), ("a", None, "old")], COLUMNS)
    source_df = create_local_df(
        spark, [("a", 1, "new"), ("a", None, "new"), ("a", 0, "new")], COLUMNS
    )
    join_keys = ["key", "time"]
    assert_rows_equal(
        missing_from(target_df, source_df, join_keys),
        [("a", None, "new"), ("a", 0, "new")],
    )
    null_safe_df = missing_from(target_df, source_df, join_keys, null_safe=True)
    assert_rows_equal(null_safe_df, [("a", 0, "new")])
    assert "NestedLoop" not in get_physical_plan(null_safe_df)


@pytest.mark.parametrize("keys", [["a", "b", "a"], ["a", None]])
def test_duplicate_or_null_key_raises(spark, keys):
    with pytest.raises(ValueError, match="filled and unique"):
        require_unique_key(
            create_local_df(spark, [(key,) for key in keys], "key string"), "key"
        )


def test_deduplication_keeps_one_entire_row_per_key(spark):
    rows = [
        ("a", 2, None),
        ("a", 1, "z"),
        (None, 5, "y"),
        (None, 4, None),
        ("a", 1, "z"),
    ]
    df = create_local_df(spark, rows, COLUMNS)
    assert_rows_equal(
        first_per_key(df, ["key"], ["time"]), [("a", 1, "z"), (None, 4, None)]
    )
    assert_rows_equal(
        latest_per_key(df, ["key"], "time"), [("a", 2, None), (None, 5, "y")]
    )


def test_dimension_broadcast_depends_on_measured_size_not_file_size(spark, tmp_path):
    path = str(tmp_path / "dimension")
    spark.range(1000).withColumn("name", repeat(lit("x"), 1000)).write.parquet(path)
    fact_df = spark.range(998, 1002)
    dim_df = spark.read.parquet(path)
    assert estimate_size_bytes(dim_df) > 1_000_000

    broadcast_df, shuffled_df = (
        join_dimension(fact_df, dim_df, "id", max_bytes)
        for max_bytes in (2_000_000, 500_000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    for joined_df in (broadcast_df, shuffled_df):
        assert_rows_equal(
            joined_df.select(length("name")), [(1000,), (1000,), (None,), (None,)]
        )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "Broadcast" not in get_physical_plan(
            join_dimension(fact_df, dim_df, "id")
        )


@pytest.mark.parametrize("hot_key", [7, None])
def test_shuffle_join_distributes_hot_key_across_partitions(spark, hot_key):
    id_col = col("id")
    skewed_key = (
        when(id_col % 2 == 0, lit(hot_key)).otherwise(id_col % 1000).cast("int")
    )
    fact_df = spark.range(0, 32_000, numPartitions=32).withColumn("key", skewed_key)
    dim_df = spark.range(900).select(id_col.alias("key"), (-id_col).alias("value"))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        joined_df = join_dimension(fact_df, dim_df, "key", max_bytes=0)
        rows = collect_sorted_rows(
            joined_df.select("id", "key", "value", spark_partition_id())
        )

    expected = [
        (i, key, -key if key in range(900) else None) for i, key in fact_df.collect()
    ]
    assert sorted(row[:3] for row in rows) == expected
    assert max(Counter(row[3] for row in rows).values()) < len(rows) / 4
