"""Batch size limits in every layer, which must never change stored data. Pings are synthetic."""

import math
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from fleetwake.plans.job import run_continuously, run_job
from fleetwake.plans.migrations import promote_rescued_numeric_field
from fleetwake.queries.layers import capped_backlog_run, stream_progress_log
from fleetwake.queries.layers_sql import COUNTS_PER_INGEST_DAY, VALID_LANDED_LINES
from fleetwake.schemas import BRONZE
from fleetwake.sources.streams import BatchCap
from fleetwake.streaming.faults import PlannedCrash
from fleetwake.streaming.silver import run_silver
from tests.support import (
    assert_matches_sql,
    at,
    write_landing_file,
    line,
    capture_batch_reports,
    run_sql,
    create_table_df,
    collect_sorted_rows,
)


def store_conflicting_reports(spark, env) -> None:
    """Append three versions of one ping to Bronze, one per part file, with the one to keep last."""
    for latitude, source_file, ingested_at in (
        ("3", "a", at(2)),
        ("2", "b", at(1)),
        ("1", "a", at(1)),
    ):
        row = ("A", latitude, "0", str(at()), '{"speed":5}', source_file, ingested_at)
        env.bronze.append(create_table_df(spark, BRONZE, row))


@pytest.mark.parametrize("promoted", [False, True])
@pytest.mark.parametrize("cap", [BatchCap(max_files=1), BatchCap(max_bytes=1)])
def test_batch_cap_does_not_affect_deduplication(spark, env, cap, promoted):
    store_conflicting_reports(spark, env)
    if promoted:
        promote_rescued_numeric_field(env, "speed")
    reports = capture_batch_reports(env)
    run_job(env, cap=cap)
    assert [
        report.counts["read"] for report in reports if report.stream == "silver"
    ] == [1, 1, 1]
    for table in (env.silver, env.gold):
        assert collect_sorted_rows(table.read().select("latitude")) == [(1.0,)]


def test_restart_resumes_after_last_completed_step(spark, env):
    def crash_once(report):
        if len(reports) == 2:
            raise PlannedCrash

    store_conflicting_reports(spark, env)
    reports = capture_batch_reports(env)
    env.listeners.append(crash_once)
    with pytest.raises(StreamingQueryException):
        run_silver(env, cap=BatchCap(max_files=1))
    run_silver(env, cap=BatchCap(max_files=1))
    assert [report.step for report in reports] == [0, 1, 1, 2]


def test_continuous_run_respects_batch_cap(env):
    for truck_id in "AB":
        write_landing_file(env, f"{truck_id}.json", line(truck_id, 1))
    reports = capture_batch_reports(env)
    with run_continuously(env, "200 milliseconds", BatchCap(max_files=1)):
        pass
    assert [report.counts["inserted"] for report in reports] == [1] * 6


def test_each_layer_processes_at_most_a_quarter_of_backlog_per_batch(spark, data_dir):
    rows = capped_backlog_run(spark, data_dir).toArrow().to_pylist()
    n_files = len(run_sql(data_dir, "SELECT DISTINCT source_file FROM landing_lines"))
    for layer in ("bronze", "silver", "gold"):
        files_by_batch = defaultdict(set)
        for row in rows:
            files_by_batch[row[f"{layer}_batch"]].add(row["source_file"])
        assert None not in files_by_batch
        assert max(map(len, files_by_batch.values())) <= math.ceil(n_files / 4)

    batch_by_file = {row["source_file"]: row["bronze_batch"] for row in rows}
    records_by_key = defaultdict(list)
    for truck_id, event_ts, source_file, *position in collect_sorted_rows(
        run_sql(data_dir, VALID_LANDED_LINES)
    ):
        records_by_key[truck_id, event_ts].append(
            (batch_by_file.get(source_file, math.inf), source_file, *position)
        )
    latest_ts_by_truck = dict(sorted(records_by_key))
    assert len(rows) == len(records_by_key)
    for row in rows:
        actual = tuple(
            row[name]
            for name in ("bronze_batch", "source_file", "latitude", "longitude")
        )
        assert actual == min(records_by_key[row["truck_id"], row["event_ts"]])
        assert row["in_gold"] == (
            row["event_ts"] == latest_ts_by_truck[row["truck_id"]]
        )


def test_progress_log_counts_match_source_data(spark, data_dir):
    progress_df = stream_progress_log(spark, data_dir)
    assert_matches_sql(
        progress_df.filter("seconds > 0").drop("seconds"),
        data_dir,
        COUNTS_PER_INGEST_DAY,
    )
