"""Tests for Silver and Quarantine partitioning: pruning during merges and partition-level rewrites."""

from datetime import date

from pyspark.sql.functions import col, lit

from fleetwake import Environment
from fleetwake.plans.job import run_job
from fleetwake.plans.migrations import migrate
from fleetwake.schemas import BRONZE, QUARANTINE
from fleetwake.sources import partitions, tables
from fleetwake.streaming.runner import start_stream
from fleetwake.streaming.silver import clean_batch
from tests.support import (
    FORBIDDEN_PLAN_OPERATORS,
    at,
    get_scanned_files,
    write_landing_file,
    line,
    get_physical_plan,
    create_pings_df,
    setting,
    create_table_df,
    collect_sorted_rows,
)


def create_daily_pings_df(spark, truck: str, days):
    return create_pings_df(spark, *((truck, 0.0, 0.0, at(days=day)) for day in days))


def test_batch_spanning_thousands_of_days_scans_only_matching_partitions(spark, env):
    env.silver.append(create_daily_pings_df(spark, "A", [-1, 0, 1, 9998]))
    matched_df = env.silver.read_matching(
        create_daily_pings_df(spark, "B", range(0, 10_000, 2))
    )
    assert collect_sorted_rows(matched_df.select("event_ts")) == [
        (at(),),
        (at(days=9998),),
    ]
    assert len(matched_df.inputFiles()) == 2


def test_batch_reads_only_its_time_range_within_each_day(spark, env):
    env.silver.append(
        create_pings_df(spark, *(("A", 0.0, 0.0, at(hours=hour)) for hour in range(48)))
    )
    batch_df = create_pings_df(
        spark, *(("B", 0.0, 0.0, at(hours=hour)) for hour in (3, 5, 30))
    )
    expected = [(at(hours=hour),) for hour in (3, 4, 5, 30)]
    assert (
        collect_sorted_rows(env.silver.read_matching(batch_df).select("event_ts"))
        == expected
    )


def test_duplicates_are_detected_in_extreme_years(spark, env):
    years = ["-0044", "0001", "1500", "1883", "12345"]
    bronze_df = create_table_df(
        spark, BRONZE, *(("A", "1", "1", f"{year}-03-01", None, "f") for year in years)
    )
    assert [clean_batch(env, bronze_df)["inserted"] for _ in range(2)] == [5, 0]


def test_quarantine_lookup_scans_only_matching_buckets_including_null(spark, env):
    def create_rejects_df(*source_files):
        return create_table_df(
            spark, QUARANTINE, *((*[None] * 5, file) for file in source_files)
        )

    env.quarantine.append(create_rejects_df(None, *map(str, range(50))))
    matched_df = env.quarantine.read_matching(create_rejects_df("7", None))
    assert set(collect_sorted_rows(matched_df.select("_source_file"))) == {
        ("7",),
        (None,),
    }
    assert len(matched_df.inputFiles()) <= 2 < len(env.quarantine.read().inputFiles())


def test_batch_writes_prune_scans_and_avoid_forbidden_operators(
    spark, env, monkeypatch
):
    plans, original_write = {}, tables.write_parquet

    def capture_plan_and_write(df, path, *partition_by):
        plans[str(path).split("/tables/")[1].partition("/")[0]] = get_physical_plan(df)
        original_write(df, path, *partition_by)

    for module in (tables, partitions):
        monkeypatch.setattr(module, "write_parquet", capture_plan_and_write)
    write_landing_file(env, "1.json", line("A", 1), line(None, 1))
    run_job(env)
    with setting(spark, "spark.sql.maxMetadataStringLength", "999"):
        run_job(env.without_progress())

    assert len(plans) == 4
    assert [
        op for op in FORBIDDEN_PLAN_OPERATORS if op in "".join(plans.values())
    ] == []
    for table in (env.silver, env.quarantine):
        partitioning = table.spec.partitioning
        scan = plans[table.spec.name].rpartition("PartitionFilters: ")[2]
        partition_filters, _, pushed_filters = scan.partition("PushedFilters: ")
        assert partitioning.name in partition_filters
        assert f"LessThanOrEqual({partitioning.column}," in pushed_filters


def test_batch_without_new_rows_writes_no_files(env):
    for file_name in ("1.json", "2.json"):
        write_landing_file(env, file_name, line("A", 1))
        run_job(env)
        assert [
            len(table.read().inputFiles()) for table in (env.silver, env.quarantine)
        ] == [1, 0]


def test_day_filter_prunes_partitions_and_finds_rows_in_multi_day_files(spark, env):
    env.silver.append(create_daily_pings_df(spark, "Old", range(3)))
    env.silver.reorder(["truck_id"], 1, across_partitions=True)
    env.silver.append(create_daily_pings_df(spark, "New", range(3)))
    day_df = env.silver.read_by_partition().filter(col("day") == date(2025, 3, 4))
    expected = [("New", at(days=1)), ("Old", at(days=1))]
    assert collect_sorted_rows(day_df.select("truck_id", "event_ts")) == expected
    assert "PartitionFilters: []" not in get_physical_plan(day_df)


def test_rewrite_is_visible_to_sql_and_new_streams_but_not_existing_streams(spark):
    env = migrate(Environment.scratch(spark, with_database=True))

    def consume_stream(stream_name: str) -> list[str]:
        trucks = []
        checkpoint = env.progress_of(stream_name)

        def collect_batch(batch_df, _):
            trucks.extend(row.truck_id for row in batch_df.collect())

        start_stream(
            env.silver.stream(checkpoint), collect_batch, checkpoint
        ).awaitTermination()
        return sorted(trucks)

    env.silver.append(create_daily_pings_df(spark, "Old", range(3)))
    pre_rewrite_df = env.silver.read()
    old_files = get_scanned_files(env.silver.read())
    assert consume_stream("running") == ["Old"] * 3
    renamed_df = env.silver.read_with_folders().withColumn("truck_id", lit("Renamed"))
    env.silver.rewrite(
        renamed_df.filter("folder = '2025-03-03'"), ["2025-03-03", "2025-03-04"]
    )
    env.silver.append(create_daily_pings_df(spark, "Appended", [1]))

    expected = ["Appended", "Old", "Renamed"]
    for df in (env.silver.read(), spark.table(env.silver.sql_name)):
        assert sorted(row.truck_id for row in df.collect()) == expected
    assert (consume_stream("running"), consume_stream("new")) == (
        ["Appended"],
        expected,
    )
    assert get_scanned_files(pre_rewrite_df) == old_files
    assert [partition_dir.name[-5:] for partition_dir in env.silver.superseded()] == [
        "03-03",
        "03-04",
    ]


def test_unversioned_files_are_migrated(spark, env):
    create_daily_pings_df(spark, "A", [0]).write.parquet(
        str(env.silver.location / "day=2025-03-03")
    )
    for _ in range(2):
        migrate(env)
        assert (env.silver.version, env.silver.read().count()) == (1, 1)
