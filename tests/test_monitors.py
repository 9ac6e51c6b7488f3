"""Tests for the streaming monitors across micro-batches, retries and restarts, using synthetic pings."""

import pytest
from pyspark.sql.functions import col, to_date

from fleetwake.plans.job import run_job
from fleetwake.queries import monitors_sql
from fleetwake.queries.monitors import watermark_dedupe
from fleetwake.queries.shared_sql import validation_ctes
from fleetwake.schemas import BRONZE, ROSTER_EDITS
from fleetwake.sources.extracts import read_extracts
from fleetwake.sources.replay import Replay
from fleetwake.sources.streams import BatchCap, create_file_stream_reader
from fleetwake.streaming.faults import PlannedCrash, await_injected_failure
from fleetwake.streaming.feed_monitors import BoundedDedupe, LagIncidents, RejectRate
from fleetwake.streaming.monitor import Monitor
from fleetwake.streaming.roster_edits import start_roster_edits
from fleetwake.streaming.truck_monitors import (
    RegionActivity,
    ReportingSessions,
    SilenceAlerts,
    YardEvents,
)
from tests.support import (
    assert_matches_sql,
    at,
    write_landing_file,
    line,
    create_pings_df,
    run_sql,
    create_table_df,
    collect_sorted_rows,
)

FINAL_RESULTS_SQL = {
    RejectRate: monitors_sql.STREAM_REJECT_RATE,
    LagIncidents: monitors_sql.STREAM_LAG_ALERTS,
    RegionActivity: monitors_sql.STREAM_REGION_ACTIVITY,
    YardEvents: monitors_sql.STREAM_GEOFENCE_EVENTS,
    ReportingSessions: monitors_sql.STREAM_REPORTING_SESSIONS,
    SilenceAlerts: monitors_sql.STREAM_SILENCE_ALERTS,
}


def make_failing_monitor(monitor_cls: type[Monitor]) -> type[Monitor]:
    """Return a monitor subclass that fails after processing a batch but before committing it."""

    class CrashingAfterUpdate(monitor_cls):
        def update(self, df, batch):
            super().update(df, batch)
            raise PlannedCrash

    return CrashingAfterUpdate


@pytest.mark.parametrize("kind", FINAL_RESULTS_SQL)
def test_monitor_matches_sql_when_each_daily_batch_fails_once(
    spark, env, awkward_dir, kind
):
    extract_name = "bronze_pings" if kind.follows is BRONZE else "ping_history"
    pings_df, trucks_df = read_extracts(
        spark, awkward_dir, extract_name, "truck_details"
    )
    env.trucks.replace(trucks_df)
    replay = Replay(pings_df, to_date("_ingested_at"))
    for _ in replay:
        assert await_injected_failure(
            make_failing_monitor(kind)(env).start(replay.stream)
        )
        kind(env).start(replay.stream).awaitTermination()
    assert_matches_sql(kind(env).read(), awkward_dir, FINAL_RESULTS_SQL[kind])


def test_silence_alert_fires_before_truck_resumes_reporting(spark, env):
    def process_ping(truck: str, **time_offset: float) -> list[tuple]:
        env.silver.append(
            create_pings_df(
                spark, (truck, 0, 0, at(**time_offset), "", at(**time_offset))
            )
        )
        monitor = SilenceAlerts(env)
        monitor.start().awaitTermination()
        return collect_sorted_rows(monitor.read())

    assert process_ping("A", hours=0) == process_ping("B", hours=2) == []
    assert process_ping("B", hours=2, microseconds=1) == [
        ("A", at(), at(hours=2), None)
    ]
    assert process_ping("A", hours=3) == [("A", at(), at(hours=2), at(hours=3))]


def test_ping_with_old_ingest_time_triggers_no_false_silence_alert(spark, env):
    for hours in (range(9), [0.5]):
        pings = [("A", 0, 0, at(hours=hour), "", at(hours=hour)) for hour in hours]
        env.silver.append(
            create_pings_df(spark, *pings, ("A", 0, 0, at(len(pings)), "", at(hours=8)))
        )
        SilenceAlerts(env).start().awaitTermination()
    assert SilenceAlerts(env).read().isEmpty()


def test_late_ping_merges_two_sessions_across_midnight(spark, env):
    monitor = ReportingSessions(env)
    for minutes, expected_count in (([-30, 30], 2), ([0], 1)):
        env.silver.append(
            create_pings_df(spark, *(("A", 0, 0, at(minute)) for minute in minutes))
        )
        monitor.start().awaitTermination()
        assert monitor.read().count() == expected_count
    monitor.compact()
    assert monitor.table.read().count() == 2
    assert collect_sorted_rows(monitor.read()) == [("A", at(-30), at(30), 3)]


def test_monitor_raises_instead_of_reprocessing_input(env):
    write_landing_file(env, "1.json", line("A", 1), line("A", 2, latitude=50))
    run_job(env)
    YardEvents(env).start().awaitTermination()
    assert collect_sorted_rows(YardEvents(env).read().select("event", "event_ts")) == [
        ("exit", at(2))
    ]
    with pytest.raises(RuntimeError, match="no progress record"):
        YardEvents(env.without_progress()).start()
    env.silver.replace(env.silver.read())
    with pytest.raises(RuntimeError, match="no progress record"):
        YardEvents(env).start()


def test_bounded_dedupe_emits_keys_within_watermark_with_a_reported_position(
    spark, data_dir
):
    deduped_df = watermark_dedupe(spark, data_dir)
    keys_df = deduped_df.drop("latitude", "longitude")
    assert_matches_sql(keys_df, data_dir, monitors_sql.KEYS_WITHIN_WATERMARK)
    valid_pings_sql = f"""WITH {validation_ctes()}
        SELECT truck_id, latitude, longitude, event_ts, _ingested_at::DATE FROM valid
        WHERE event_ts <= _ingested_at"""
    assert set(collect_sorted_rows(deduped_df)) <= set(
        collect_sorted_rows(run_sql(data_dir, valid_pings_sql))
    )


def test_bounded_dedupe_drops_rows_at_watermark_and_evicts_expired_state(spark, env):
    def process_batch(**minute_by_truck: float) -> int:
        rows = [
            (truck, "1", "1", str(at(m)), None, "", at(99))
            for truck, m in minute_by_truck.items()
        ]
        env.bronze.append(create_table_df(spark, BRONZE, *rows * 2))
        assert await_injected_failure(make_failing_monitor(BoundedDedupe)(env).start())
        query = BoundedDedupe(env).start()
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    assert process_batch(Old=0, Repeated=60, FarAhead=9999) == 1
    assert process_batch(Repeated=60, AtCutoff=50, InTime=50.001) == 2
    deduped_df = BoundedDedupe(env).read().select("truck_id")
    assert collect_sorted_rows(deduped_df) == [("InTime",), ("Old",), ("Repeated",)]


def test_consecutive_batches_drop_late_rows_using_current_watermark(spark, env):
    for truck, minutes in {"First": 600, "Late": 10, "InTime": 595}.items():
        ping = (truck, "1", "1", str(at(minutes)), None, "", at(999))
        env.bronze.append(create_table_df(spark, BRONZE, ping))
    reader = create_file_stream_reader(spark, BatchCap(max_files=1)).schema(
        BRONZE.schema
    )
    BoundedDedupe(env).start(
        reader.parquet(str(env.bronze.location))
    ).awaitTermination()
    assert collect_sorted_rows(BoundedDedupe(env).read().select("truck_id")) == [
        ("First",),
        ("InTime",),
    ]


def test_roster_edits_handle_out_of_order_arrival(spark, env):
    edits = [(1, "Cy", at(9)), (2, "Ada", at(9)), (3, "Bo", at(5))]
    edits_df = create_table_df(
        spark,
        ROSTER_EDITS,
        *((update_id, "A", *[None] * 5, *rest) for update_id, *rest in edits),
    )
    Replay(edits_df, 9 - col("update_id")).run(
        lambda stream: start_roster_edits(env, stream)
    )
    assert collect_sorted_rows(
        env.trucks.read().select("update_id", "driver", "_updated_at")
    ) == [edits[1]]
