"""Tests for ingesting landing files as raw rows. All lines, valid or malformed, are synthetic."""

import json
import math
from collections import Counter
from decimal import Decimal
from functools import partial

import pytest

from fleetwake.queries.drills import bronze_checkpoint_loss
from fleetwake.queries.layers import (
    bronze_ingest,
    incremental_run,
    landing_to_gold,
    rate_limited_ingest,
)
from fleetwake.schemas import LANDED_LINES, RAW_PING_FIELDS
from fleetwake.session import create_local_df, run_concurrently
from fleetwake.sources.files import Location
from fleetwake.sources.landing import parse_lines, extract_rescued_number, stream_lines
from fleetwake.sources.replay import extract_archived_file_name, land_files
from fleetwake.sources.streams import BatchCap
from fleetwake.streaming.bronze import run_bronze
from tests.support import (
    at,
    write_landing_file,
    line,
    run_sql,
    create_table_df,
    collect_sorted_rows,
    write_extracts,
)

NULL_PAYLOAD = (None, None, None, None)
EXPECTED_PARSE_RESULTS = {
    '{"truck_id":"V1","latitude":41.85}': (("V1", "41.85", None, None), None),
    '{"event_ts":"t","longitude":"2","latitude":1,"truck_id":" a"}': (
        (" a", "1", "2", "t"),
        None,
    ),
    '{"truck_id":"V1","fuel":{"pct":40}}': (
        ("V1", None, None, None),
        {"fuel": {"pct": 40}},
    ),
    '{"TRUCK_ID":"V1","a.b":null}': (NULL_PAYLOAD, {"TRUCK_ID": "V1", "a.b": None}),
    '{"truck\\u005fid":"\\u00e9\\t\\""}': (('é\t"', None, None, None), None),
    '{"truck_id":7,"latitude":[1,2],"longitude":true}': (
        ("7", "[1,2]", "true", None),
        None,
    ),
    '{"truck_id":null,"latitude":"null"}': ((None, "null", None, None), None),
    '{"truck_id":"first","truck_id":"last"}': (("last", None, None, None), None),
    " {} ": (NULL_PAYLOAD, None),
}
MALFORMED_LINES = [
    "oops",
    '{"truck_id":"V1"',
    "[]",
    "null",
    '"text"',
    "{'a':1}",
    "{} {}",
    "{},{}",
    "{}]",
]


def parse(spark, texts) -> dict[str, tuple]:
    lines_df = create_local_df(
        spark, [(text, text) for text in texts], "line string, text string"
    )
    return {
        text: (tuple(payload), rescued and json.loads(rescued))
        for *payload, rescued, text in parse_lines(
            lines_df, list(RAW_PING_FIELDS)
        ).collect()
    }


def test_parses_declared_fields_as_strings_and_rescues_others(spark):
    assert parse(spark, EXPECTED_PARSE_RESULTS) == EXPECTED_PARSE_RESULTS


def test_line_that_is_not_one_json_object_is_rescued_as_corrupt_record(spark):
    assert parse(spark, MALFORMED_LINES) == {
        text: (NULL_PAYLOAD, {"_corrupt_record": text}) for text in MALFORMED_LINES
    }


def test_rescued_data_is_readable_when_number_overflows_double(spark):
    lines_df = create_local_df(
        spark, [('{"odometer":1e999,"speed":5}',)], "line string"
    )
    assert parse_lines(lines_df, list(RAW_PING_FIELDS)).select(
        extract_rescued_number("speed")
    ).first() == (5,)


def test_parsing_preserves_numeric_precision(spark):
    extra_fields = '"a":-1e999,"b":[1.5,%s,{"c":1e-999}],"d":"1e999 \\" 2e999,"' % (
        "7" * 43
    )
    texts = [('{"latitude":1E+400,%s}' % extra_fields,), ("{1e999:1}",)]
    parsed_df = parse_lines(
        create_local_df(spark, texts, "line string"), list(RAW_PING_FIELDS)
    )
    rescued = dict(parsed_df.select("latitude", "_rescued_data").collect())
    parse_exact = partial(json.loads, parse_float=Decimal)
    assert parse_exact(rescued["1E+400"]) == parse_exact("{%s}" % extra_fields)
    assert parse_exact(rescued[None]) == {"_corrupt_record": "{1e999:1}"}


def test_skips_blank_lines(spark):
    assert parse(spark, ["", " ", "\t \t"]) == {}


def test_only_finite_top_level_numbers_are_read_from_rescued_data(spark):
    expected_speeds = {
        '{"speed":5}': 5.0,
        '{"speed":" 5e1 "}': 50.0,
        '{"speed":"Infinity"}': None,
        '{"speed":1e999}': None,
        '{"speed":true}': None,
        '{"speed":[5]}': None,
        '{"Speed":5,"inner":{"speed":5}}': None,
        '{"speed":5} trailing': None,
        None: None,
    }
    df = create_local_df(
        spark, [(text,) for text in expected_speeds], "_rescued_data string"
    )
    assert (
        dict(df.select("_rescued_data", extract_rescued_number("speed")).collect())
        == expected_speeds
    )


def test_ingest_matches_standard_json_parser(spark, data_dir):
    def normalize_number(value):
        """Normalize anything that parses as a number, since ingestion may reformat numbers."""
        try:
            return repr(float(value))
        except (TypeError, ValueError):
            return value

    def normalize_row(payload, rescued: dict, rescued_keys, source_file):
        return (
            *map(normalize_number, payload),
            json.dumps(rescued, sort_keys=True),
            rescued_keys,
            source_file,
        )

    expected = Counter()
    for source_file, text in collect_sorted_rows(
        run_sql(data_dir, "SELECT source_file, line_text FROM landing_lines")
    ):
        try:
            fields = {**json.loads(text, parse_int=float)}
        except (TypeError, ValueError):
            fields = {"_corrupt_record": text}
        payload = [fields.pop(name, None) for name in RAW_PING_FIELDS]
        if text.strip(" \t"):
            expected[
                normalize_row(
                    payload, fields, ",".join(sorted(fields)) or None, source_file
                )
            ] += 1

    assert expected == Counter(
        normalize_row(
            payload,
            json.loads(rescued or "{}", parse_int=float),
            rescued_keys,
            source_file,
        )
        for *payload, rescued, rescued_keys, source_file in bronze_ingest(
            spark, data_dir
        ).collect()
    )


def test_rate_limited_ingest_reads_each_file_in_full_exactly_once(spark, data_dir):
    line_count_sql = (
        "SELECT source_file, count(*) FILTER (trim(line_text, ' ' || chr(9)) <> '')"
    )
    line_counts = dict(
        collect_sorted_rows(
            run_sql(data_dir, f"{line_count_sql} FROM landing_lines GROUP BY ALL")
        )
    )
    rows = rate_limited_ingest(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        item for item in line_counts.items() if item[1]
    )
    assert max(Counter(row.batch_no for row in rows).values()) <= math.ceil(
        len(line_counts) / 4
    )


def test_batches_can_be_capped_by_bytes(env):
    for minute in range(4):
        write_landing_file(env, f"{minute}.json", line("A", minute))
    run_bronze(env, BatchCap(max_bytes=2 * len(line("A", 0)) + 10))
    load_counts_df = env.bronze.read_loads().groupBy("load").count()
    assert [row_count for _, row_count in load_counts_df.collect()] == [2, 2]


def test_batch_cap_rejects_file_and_byte_limits_together():
    with pytest.raises(ValueError, match="not by both"):
        BatchCap(max_files=1, max_bytes=1)


def test_replay_preserves_line_order_and_file_name(spark, env):
    lines = [
        ("a b=c.json", line_number, at(), f"line {line_number}")
        for line_number in (3, 1, 2)
    ]
    land_files(create_table_df(spark, LANDED_LINES, *lines), env.landing)
    (landed_file,) = env.landing.glob("replayed/*/*/part-*")
    assert landed_file.read_text() == "line 1\nline 2\nline 3\n"
    run_bronze(env)
    assert set(
        collect_sorted_rows(env.bronze.read().select(extract_archived_file_name()))
    ) == {("a b=c.json",)}


def test_land_files_moves_all_files_with_one_rename(spark, env, monkeypatch):
    renames, original_move_to = [], Location.move_to
    monkeypatch.setattr(
        Location, "move_to", lambda *args: renames.append(original_move_to(*args))
    )
    lines = [(f"{index}.json", 1, at(), "{}") for index in range(30)]
    land_files(create_table_df(spark, LANDED_LINES, *lines), env.landing)
    assert (len(renames), len(list(env.landing.glob("replayed/*/*/part-*")))) == (1, 30)


def test_file_listing_parallelism_is_bounded(spark, env):
    sc = spark.sparkContext
    job_group = str(env.landing)

    def list_files() -> None:
        sc.setJobGroup(job_group, "listing")
        stream_lines(spark, str(env.landing))

    max_tasks = 2 * sc.defaultParallelism
    lines = [(f"{index}.json", 1, at(), "{}") for index in range(max_tasks + 40)]
    land_files(create_table_df(spark, LANDED_LINES, *lines), env.landing)
    run_concurrently(spark, list_files)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    assert {tracker.getStageInfo(job.stageIds[0]).numTasks for job in jobs} == {
        max_tasks
    }


@pytest.mark.parametrize(
    "query", [landing_to_gold, incremental_run, bronze_checkpoint_loss]
)
def test_deduplication_breaks_ties_by_original_file_name(spark, tmp_path, query):
    latitude_by_file = {"gw:1.json": 1.0, "gw-1.json": 2.0, "gw-1.json-again": 0.0}
    lines = [
        (name, 1, at(), line("A", 1, latitude))
        for name, latitude in latitude_by_file.items()
    ]
    result_df = query(spark, write_extracts(tmp_path, landing_lines=lines))
    assert collect_sorted_rows(result_df.select("latitude")) == [(2.0,)]


def test_ingest_preserves_archived_file_names_spark_would_skip_or_reject(spark, env):
    file_names = [
        ("",),
        (".hidden",),
        ("100%",),
        ("12:00",),
        ("_a.json",),
        ("a.json.gz",),
        ("a/b",),
    ]
    lines_df = create_table_df(
        spark, LANDED_LINES, *((*name, 1, at(), "{}") for name in file_names)
    )
    land_files(lines_df, env.landing)
    run_bronze(env)
    assert (
        collect_sorted_rows(env.bronze.read().select(extract_archived_file_name()))
        == file_names
    )
