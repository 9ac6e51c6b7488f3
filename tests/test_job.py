"""End-to-end job tests (landing to Gold) with restarts, replays and failures. Pings are synthetic."""

import os
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from fleetwake import Environment
from fleetwake.plans.job import run_continuously, run_job
from fleetwake.plans.migrations import migrate
from fleetwake.plans.roster import create_live_view, merge_roster
from fleetwake.queries.drills import checkpoint_loss_replay
from fleetwake.reports.tables import (
    get_layer_row_counts,
    get_row_counts,
    find_invariant_violations,
)
from fleetwake.sources.streams import BatchCap
from fleetwake.streaming import faults
from fleetwake.streaming.bronze import run_bronze, start_bronze
from fleetwake.streaming.silver import run_silver, start_silver
from tests.support import (
    at,
    snapshot_tables,
    write_landing_file,
    line,
    capture_batch_reports,
    create_pings_df,
    create_roster_df,
    collect_sorted_rows,
)

INVALID_LINE = line("A", 3, latitude=None)


def positions(env, *columns: str) -> list[tuple]:
    return collect_sorted_rows(env.gold.read().select("truck_id", *columns))


def get_layer_counts(env) -> tuple[int, ...]:
    return tuple(get_layer_row_counts(env).values())


def test_first_run_populates_all_layers_and_rerun_is_idempotent(spark, tmp_path):
    env = Environment(spark, str(tmp_path / "a b"))
    roster_df = create_roster_df(spark, A="Ada", Quiet="Bo")
    write_landing_file(
        env,
        "1.json",
        line("A", 1),
        line("A", 1),
        line("A", 2, 42.5),
        INVALID_LINE,
        line("Stray", 1),
    )
    run_job(env, roster_df)
    assert get_layer_counts(env) == (5, 3, 1, 2)
    assert positions(env, "event_ts", "driver", "in_geofence") == [
        ("A", at(2), "Ada", False),
        ("Stray", at(1), None, True),
    ]
    before = snapshot_tables(env)
    run_job(Environment(spark, str(env.root)), roster_df)
    assert snapshot_tables(env) == before


def test_incremental_runs_keep_first_duplicate_and_latest_position(spark, env):
    write_landing_file(
        env, "1.json", line("A", 10), line("B", 10), INVALID_LINE, INVALID_LINE
    )
    run_job(env, create_roster_df(spark, A="Ada", B="Bo"))
    write_landing_file(
        env,
        "0.json",
        line(" A ", 10, 1.0),
        line("A", -99_999, 2.0),
        line("B", 11, 3.0),
        INVALID_LINE,
    )
    run_job(env, create_roster_df(spark, A="Cy", B=None))
    assert get_layer_counts(env) == (8, 4, 2, 2)
    assert positions(env, "latitude", "driver") == [
        ("A", 41.85, "Ada"),
        ("B", 3.0, None),
    ]


def test_checkpoint_loss_duplicates_only_bronze_rows(env, caplog):
    write_landing_file(env, "1.json", line("A", 1), INVALID_LINE, "not JSON")
    run_job(env)
    bronze_rows, *other_snapshots = snapshot_tables(env)
    assert "no progress record" not in caplog.text

    run_job(env.without_progress())
    assert "no progress record" in caplog.text
    assert env.bronze.read().count() == 2 * len(bronze_rows)
    assert snapshot_tables(env)[1:] == other_snapshots


def test_no_file_is_skipped_when_checkpoint_has_only_stream_id(env):
    write_landing_file(env, "1.json", line("A", 1))
    run_bronze(env)
    corrupted_env = env.without_progress()
    stream_id = (env.progress_of("bronze") / "metadata").read_text()
    (corrupted_env.progress_of("bronze") / "metadata").write_text(stream_id)
    write_landing_file(env, "2.json", line("B", 1))
    run_bronze(corrupted_env)
    assert set(collect_sorted_rows(env.bronze.read().select("truck_id"))) == {
        ("A",),
        ("B",),
    }


def test_crash_after_bronze_write_creates_no_duplicates(env):
    write_landing_file(env, "1.json", line("A", 1))
    assert faults.await_injected_failure(
        start_bronze(faults.inject_failure_after_bronze_write(env))
    )
    assert env.bronze.read().count() == 1
    write_landing_file(env, "2.json", line("B", 1))
    run_bronze(env)
    assert collect_sorted_rows(env.bronze.read().select("truck_id")) == [("A",), ("B",)]


def test_recovers_from_crash_between_silver_and_quarantine_writes(env):
    write_landing_file(env, "1.json", line("A", 1), INVALID_LINE)
    run_bronze(env)
    assert faults.await_injected_failure(
        start_silver(faults.inject_failure_before_quarantine_write(env))
    )
    assert get_layer_counts(env) == (2, 1, 0, 0)
    silver_rows = collect_sorted_rows(env.silver.read())
    run_silver(env)
    assert get_layer_counts(env) == (2, 1, 1, 0)
    assert collect_sorted_rows(env.silver.read()) == silver_rows


def test_retry_does_not_commit_orphan_files_from_killed_write(spark, env):
    staging_dir = env.silver.location / "generation=0/_temporary/0"
    committed_task_dir = staging_dir / "task_202503030000_0001_m_000000"
    create_pings_df(spark, ("A", 41.85, -87.65, at(1))).write.parquet(
        f"{committed_task_dir}/day=2025-03-03"
    )
    write_landing_file(env, "1.json", line("A", 1))
    run_job(env)
    assert get_layer_counts(env) == (1, 1, 0, 1)


def test_checkpoint_loss_replay_detects_non_idempotent_merge(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        "fleetwake.streaming.silver.missing_from",
        lambda _, new_df, *args, **kwargs: new_df,
    )
    rows = checkpoint_loss_replay(spark, awkward_dir).collect()
    assert all(
        2 * row.changed_rows == row.silver_rows + row.quarantine_rows > 0
        for row in rows
    )


def test_old_nested_and_special_character_files_are_ingested_once(env):
    write_landing_file(env, "new.json", line("A", 1))
    run_bronze(env)
    (env.landing / "gateway").make_folder()
    for truck_id, file_name in {
        "B": "old.json",
        "C": "copy[1].json",
        "D": "gateway/1.json",
    }.items():
        write_landing_file(env, file_name, line(truck_id, 1))
    os.utime(urlparse(str(env.landing / "old.json")).path, (1e9, 1e9))
    run_bronze(env)
    assert collect_sorted_rows(env.bronze.read().select("truck_id")) == [
        ("A",),
        ("B",),
        ("C",),
        ("D",),
    ]


def test_silver_processes_backlog_in_capped_batches_oldest_first(env):
    for file_name, latitude in {"b.json": 1.0, "a.json": 2.0}.items():
        write_landing_file(env, file_name, line("A", 1, latitude))
        run_bronze(env)
    reports = capture_batch_reports(env)
    run_silver(env, cap=BatchCap(max_files=1))
    assert [report.counts["inserted"] for report in reports] == [1, 0]
    assert collect_sorted_rows(env.silver.read().select("latitude")) == [(1.0,)]


def test_reports_every_batch_and_skips_gold_write_for_late_pings(env):
    reports = capture_batch_reports(env)
    write_landing_file(
        env,
        "1.json",
        line("A", 5),
        line("A", 5),
        line("B", 5),
        INVALID_LINE,
        INVALID_LINE,
    )
    run_job(env)
    assert {report.stream: report.counts for report in reports} == {
        "bronze": {"inserted": 5},
        "silver": {"read": 5, "rejected": 2, "inserted": 2, "quarantined": 1},
        "gold": {"inserted": 2, "updated": 0},
    }
    version = env.gold.version
    write_landing_file(env, "2.json", line("A", 1))
    run_job(env)
    assert (reports[-1].number, reports[-1].counts) == (
        1,
        {"inserted": 0, "updated": 0},
    )
    assert env.gold.version == version


def test_invalid_roster_blocks_gold_but_not_silver(spark, env):
    write_landing_file(env, "1.json", line("A", 1))
    with pytest.raises(ValueError, match="unique"):
        run_job(
            env, create_roster_df(spark, A="Ada").union(create_roster_df(spark, A="Bo"))
        )
    assert get_layer_counts(env) == (1, 1, 0, 0)
    assert env.trucks.read().isEmpty()


def test_failed_ingest_blocks_downstream_layers(spark, env):
    write_landing_file(env, "1.json", line("A", 1))
    with pytest.raises(StreamingQueryException):
        run_job(
            faults.inject_failure_after_bronze_write(env),
            create_roster_df(spark, A="Ada"),
        )
    assert get_layer_counts(env) == (1, 0, 0, 0)
    assert env.trucks.read().count() == 1


def test_continuous_run_drains_all_layers_on_exit(spark, env):
    with run_continuously(env, "200 milliseconds"):
        assert len(spark.streams.active) == 3
        write_landing_file(env, "1.json", line("A", 1), INVALID_LINE)
        merge_roster(env, create_roster_df(spark, A="Ada"))
        write_landing_file(env, "2.json", line("A", 2))
    assert spark.streams.active == []
    assert get_layer_counts(env) == (3, 2, 1, 1)
    assert positions(env, "event_ts", "driver") == [("A", at(2), "Ada")]


def test_roster_merge_timestamps_only_new_and_changed_rows(spark, env):
    merge_roster(
        env, create_roster_df(spark, Same="Ada", Cleared="Bo", Omitted="Cy", Blank=None)
    )
    before = set(collect_sorted_rows(env.trucks.read()))
    roster_df = create_roster_df(spark, Same="Ada", Cleared=None, Blank=None, New="Di")
    assert merge_roster(env, roster_df) == {"inserted": 1, "updated": 1}
    unchanged_by_truck = {
        row[0]: row in before for row in collect_sorted_rows(env.trucks.read())
    }
    assert unchanged_by_truck == {
        "Same": True,
        "Omitted": True,
        "Blank": True,
        "Cleared": False,
        "New": False,
    }

    version = env.trucks.version
    assert merge_roster(env, roster_df) == {"inserted": 0, "updated": 0}
    assert env.trucks.version == version


def test_live_view_shows_new_driver_before_gold_is_updated(spark):
    env = migrate(Environment.scratch(spark, with_database=True))
    view_name = create_live_view(env)
    write_landing_file(env, "1.json", line("A", 1))
    run_job(env, create_roster_df(spark, A="Ada"))
    assert collect_sorted_rows(spark.table(view_name).select("driver", "stale")) == [
        ("Ada", False)
    ]
    merge_roster(env, create_roster_df(spark, A="Bo"))
    assert collect_sorted_rows(spark.table(view_name).select("driver", "stale")) == [
        ("Bo", True)
    ]
    assert positions(env, "driver") == [("A", "Ada")]


def test_verification_detects_each_invariant_violation(spark, env):
    write_landing_file(env, "1.json", line("A", 1), line("B", 1), INVALID_LINE)
    run_job(env)
    assert set(get_row_counts(find_invariant_violations(env)).values()) == {0}

    env.silver.append(
        create_pings_df(
            spark, ("A", 0, 0, at(1)), ("B", 0, 0, at(2)), ("C", 0, 0, at())
        )
    )
    env.quarantine.append(env.quarantine.read())
    env.gold.append(env.gold.read().filter("truck_id = 'A'").drop("in_geofence"))
    write_landing_file(env, "2.json", line("D", 1), INVALID_LINE)
    run_bronze(env)
    assert set(get_row_counts(find_invariant_violations(env)).values()) == {1}
