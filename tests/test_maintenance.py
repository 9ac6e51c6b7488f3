"""Tests for migrations, repairs and file layout. All pings, including malformed ones, are synthetic."""

from collections import Counter, defaultdict
from itertools import groupby
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from fleetwake.plans.job import run_job
from fleetwake.plans.layout import cluster_by_truck
from fleetwake.plans.migrations import add_yard_flag, promote_rescued_numeric_field
from fleetwake.plans.repairs import (
    add_rule,
    recover_rejects,
    repair_frozen_positions,
    roll_back_loads,
)
from fleetwake.queries.maintenance import clustered_silver_write, live_table_maintenance
from fleetwake.queries.maintenance_sql import PINGS_AFTER_CLUSTERING
from fleetwake.reports.tables import get_row_counts, find_invariant_violations
from fleetwake.schemas import GOLD, PING_KEY
from fleetwake.session import create_local_df
from fleetwake.sources.streams import BatchCap
from fleetwake.streaming.bronze import run_bronze
from fleetwake.streaming.faults import PlannedCrash
from fleetwake.streaming.feed_monitors import RejectRate
from fleetwake.streaming.gold import run_gold
from fleetwake.streaming.truck_monitors import YardEvents
from tests.support import (
    assert_matches_sql,
    at,
    snapshot_tables,
    get_scanned_files,
    write_landing_file,
    line,
    capture_batch_reports,
    create_pings_df,
    run_sql,
    create_table_df,
    collect_sorted_rows,
)


def assert_consistent_after_replay(env) -> None:
    """Assert that a rerun without checkpoints changes only Bronze and that all invariants hold."""
    before = snapshot_tables(env)[1:]
    run_job(env.without_progress())
    assert snapshot_tables(env)[1:] == before
    assert set(get_row_counts(find_invariant_violations(env)).values()) == {0}


def test_yard_flag_backfill_fills_only_nulls_and_is_idempotent(spark, env):
    schema = "truck_id string, latitude double, longitude double, in_geofence boolean"
    gold_rows = [
        ("Set", 41.85, -87.65, False),
        ("Null", 41.85, -87.65, None),
        ("Lost", *[None] * 3),
    ]
    env.gold.replace(create_local_df(spark, gold_rows, schema))
    for _ in range(2):
        add_yard_flag(env)
        flags = dict(env.gold.read().select("truck_id", "in_geofence").collect())
        assert (flags, env.gold.version) == (
            {"Set": False, "Null": True, "Lost": None},
            2,
        )


def test_promoted_field_is_backfilled_and_populated_on_ingest(env):
    write_landing_file(
        env, "1.json", line("A", 1, speed_kmh="50"), line("B", 1, speed_kmh="fast")
    )
    run_job(env)
    pre_migration_df = env.bronze.read()
    promote_rescued_numeric_field(env, "speed_kmh")
    write_landing_file(env, "2.json", line("C", 1, speed_kmh=70))
    run_job(env)
    promote_rescued_numeric_field(env, "speed_kmh")

    speeds = dict(env.bronze.read().select("truck_id", "speed_kmh").collect())
    assert speeds == {"A": 50.0, "B": None, "C": 70.0}
    assert (
        env.bronze.version,
        env.silver.read().count(),
        pre_migration_df.count(),
    ) == (1, 3, 2)


@pytest.mark.parametrize("cap", [None, BatchCap(max_files=1)])
def test_silver_reads_each_row_once_across_promotions(env, cap):
    def ingest(truck: str) -> None:
        write_landing_file(
            env, f"{truck}.json", line(truck, 1, speed=50, fuel=20, load=3)
        )
        run_bronze(env)

    reports = capture_batch_reports(env)
    ingest("A")
    promote_rescued_numeric_field(env, "speed")
    run_job(env, cap=cap)
    # Silver lags behind Bronze during both of the following promotions.
    for truck, field in (("B", "fuel"), ("C", "load")):
        ingest(truck)
        promote_rescued_numeric_field(env, field)
    ingest("D")
    run_job(env, cap=cap)

    assert (
        sum(report.counts["read"] for report in reports if report.stream == "silver")
        == 4
    )
    assert collect_sorted_rows(env.gold.read().select("truck_id")) == [
        ("A",),
        ("B",),
        ("C",),
        ("D",),
    ]
    assert (
        collect_sorted_rows(env.bronze.read().select("speed", "fuel", "load"))
        == [(50, 20, 3)] * 4
    )


def test_bronze_monitor_resumes_after_promotion(env):
    write_landing_file(env, "1.json", line("A", 1, speed=50), line(None, 1))
    run_bronze(env)
    RejectRate(env).start().awaitTermination()
    before = collect_sorted_rows(RejectRate(env).read())
    promote_rescued_numeric_field(env, "speed")
    RejectRate(env).start().awaitTermination()
    assert before and collect_sorted_rows(RejectRate(env).read()) == before


def test_rollback_recovers_from_partial_failure_and_is_idempotent(
    spark, env, monkeypatch
):
    loads = {
        "good": {"Restored": 1, "Kept": 2},
        "bad": {"Restored": 2, "Kept": 1, "Removed": 1},
    }
    rows = [
        (truck, 0, 0, at(minute), file)
        for file in loads
        for truck, minute in loads[file].items()
    ]
    env.silver.append(create_pings_df(spark, *rows, ("Unsourced", 0, 0, at(3))))
    run_gold(env)
    is_bad_load = col("_source_file") == "bad"

    def inject_failure(*_):
        raise PlannedCrash

    with monkeypatch.context() as patcher, pytest.raises(PlannedCrash):
        patcher.setattr(env.silver, "rewrite", inject_failure)
        roll_back_loads(env, is_bad_load)
    roll_back_loads(env, is_bad_load)
    expected = [("Kept", at(2)), ("Restored", at(1)), ("Unsourced", at(3))]
    for table in (env.silver, env.gold):
        assert (
            collect_sorted_rows(table.read().select("truck_id", "event_ts")) == expected
        )

    before = snapshot_tables(env)
    roll_back_loads(env, is_bad_load)
    run_gold(env)
    assert snapshot_tables(env) == before


def test_rollback_survives_replay_and_leaves_other_partitions_and_streams_unaffected(
    env,
):
    other_day_line = line("A", -5000)
    loads = {
        "good.json": [other_day_line, line("A", 1)],
        "bad.json": [line("A", 2, 1.0), line("A", 3), line("B", 5000)],
        "bad again.json": [line("A", 3)],
        "later.json": [line("A", 2, 2.0)],
    }
    for file_name, lines in loads.items():
        write_landing_file(env, file_name, *lines)
    run_job(env)
    YardEvents(env).start().awaitTermination()
    unaffected_files = get_scanned_files(
        env.silver.read().filter(col("event_ts") < at())
    )
    reports = capture_batch_reports(env)

    roll_back_loads(env, col("_source_file").rlike("/bad[^/]*$"))
    assert collect_sorted_rows(env.gold.read().select("latitude", "event_ts")) == [
        (2.0, at(2))
    ]
    assert env.silver.read().count() == 3 and unaffected_files < get_scanned_files(
        env.silver.read()
    )
    run_gold(env)
    YardEvents(env).start().awaitTermination()
    assert not any(any(report.counts.values()) for report in reports)
    assert_consistent_after_replay(env)


def test_rollback_excludes_pings_not_yet_processed_by_gold(spark, env):
    env.silver.append(create_pings_df(spark, ("A", 0, 0, at(1), "good")))
    run_gold(env)
    env.silver.append(create_pings_df(spark, ("A", 0, 0, at(2), "bad")))
    roll_back_loads(env, col("_source_file") == "bad")
    run_gold(env)
    assert collect_sorted_rows(env.gold.read().select("event_ts")) == [(at(1),)]


def test_frozen_position_repair_survives_replay(env):
    write_landing_file(env, "1.json", line("A", 1), line("A", 0, event_ts="2252-01-01"))
    run_job(env)
    repair_frozen_positions(env, env.silver.read())
    assert collect_sorted_rows(env.gold.read().select("event_ts")) == [(at(1),)]
    assert_consistent_after_replay(env)


def test_added_rule_applies_to_existing_and_new_pings(env):
    write_landing_file(
        env,
        "1.json",
        line("A", 1),
        line("A", 2, 0),
        line("B", 1, 0),
        line("C", 1, "0,0"),
    )
    run_job(env)
    with pytest.raises(AnalysisException):
        add_rule(env, "on the equator", "ping.lattitude = 0")
    for _ in range(2):
        add_rule(env, "on the equator", "ping.latitude = 0")
    write_landing_file(env, "2.json", line("A", 3, 0))
    run_job(env)
    assert recover_rejects(env).isEmpty()
    assert collect_sorted_rows(env.gold.read().select("truck_id", "event_ts")) == [
        ("A", at(1))
    ]
    assert env.quarantine.read().filter("_reason = 'on the equator'").count() == 3
    assert_consistent_after_replay(env)


def test_frozen_position_repair_preserves_details_and_timestamps_only_repaired_rows(
    spark, env
):
    event_times = {"Ahead": at(days=999), "Null": None, "Sound": at(1), "Unheard": None}
    gold_rows = [
        (truck, 1, 1, event_ts, *[None] * 5, "Ada", at())
        for truck, event_ts in event_times.items()
    ]
    env.gold.replace(create_table_df(spark, GOLD, *gold_rows))
    pings = [
        (truck, 41.85, -87.65, at(5), "", at(6)) for truck in ("Ahead", "Null", "Sound")
    ]
    repair_frozen_positions(
        env, create_pings_df(spark, *pings, ("Ahead", 1, 1, at(days=999), "", at()))
    )

    updated_df = env.gold.read().filter(col("_updated_at") != at())
    assert collect_sorted_rows(
        updated_df.select("truck_id", "event_ts", "driver", "in_geofence")
    ) == [
        ("Ahead", at(5), "Ada", True),
        ("Null", at(5), "Ada", True),
    ]
    assert env.gold.read().count() == 4


def test_recovered_pings_reach_gold_and_are_inserted_once(env):
    unix_time_line = line("A", 0, event_ts=str(int(at(9).timestamp())))
    write_landing_file(
        env,
        "1.json",
        line("A", 1),
        line("A", 1, "1,5"),
        line("A", 2, "91,5"),
        unix_time_line,
    )
    run_job(env)
    assert collect_sorted_rows(recover_rejects(env).select("event_ts")) == [(at(9),)]
    assert recover_rejects(env).isEmpty()
    run_gold(env)
    assert collect_sorted_rows(env.silver.read().select("latitude")) == [
        (41.85,),
        (41.85,),
    ]
    assert collect_sorted_rows(env.gold.read().select("event_ts")) == [(at(9),)]


def test_clustered_files_cover_disjoint_balanced_ranges(spark, data_dir):
    rows = collect_sorted_rows(clustered_silver_write(spark, data_dir))
    assert [row[:-1] for row in rows] == collect_sorted_rows(
        run_sql(data_dir, "FROM ping_history")
    )
    file_numbers = [row[-1] for row in rows]
    rows_per_file = Counter(file_numbers)
    assert file_numbers == sorted(file_numbers)
    assert (
        list(rows_per_file) == list(range(1, len(rows_per_file) + 1))
        and len(rows_per_file) >= 4
    )
    assert max(rows_per_file.values()) <= 2 * len(rows) / len(rows_per_file)


@pytest.mark.parametrize("across_days", [False, True])
def test_merges_after_clustering_keep_files_sorted(spark, env, across_days):
    trucks = [f"T{i * 7919 % 500}" for i in range(500)]
    write_landing_file(env, "1.json", *(line(truck, 1) for truck in trucks))
    run_job(env)
    before = snapshot_tables(env)
    cluster_by_truck(env, across_days, file_rows=50)
    assert snapshot_tables(env) == before

    write_landing_file(env, "2.json", line("T1", 1, latitude=1.0), line("T1", 2))
    run_job(env)
    assert (
        env.silver.read().count(),
        env.silver.read().filter("latitude = 1").count(),
    ) == (501, 0)
    for table, n_files in ((env.silver, 11), (env.gold, 8)):
        arrow_tables = (
            pq.read_table(path, partitioning=None)
            for path in get_scanned_files(table.read())
        )
        ids_per_file = [
            arrow_table["truck_id"].to_pylist() for arrow_table in arrow_tables
        ]
        assert len(ids_per_file) == n_files
        assert all(ids == sorted(ids) for ids in ids_per_file)
    assert sum(sorted(ids_per_file), []) == sorted(trucks)


def test_gold_reads_only_new_pings_after_clustering(spark, data_dir):
    def count_contiguous_files(files: list[str]) -> int:
        assert len(list(groupby(files))) == len(set(files))
        return len(set(files))

    result_df = live_table_maintenance(spark, data_dir)
    assert_matches_sql(
        result_df.drop("silver_file", "gold_file"), data_dir, PINGS_AFTER_CLUSTERING
    )
    rows = sorted(result_df.toArrow().to_pylist(), key=itemgetter(*PING_KEY))
    old_files_by_day = defaultdict(list)
    for row in (row for row in rows if not row["delivered"]):
        old_files_by_day[row["event_ts"].date()].append(row["silver_file"])
    gold_files = list({row["truck_id"]: row["gold_file"] for row in rows}.values())
    assert (
        max(map(count_contiguous_files, old_files_by_day.values())) > 1
        and count_contiguous_files(gold_files) > 1
    )
    assert gold_files == [row["gold_file"] for row in rows if row["gold_file"]]
