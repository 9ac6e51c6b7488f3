"""Tests for the command-line interface, using synthetic pings and rosters."""

import json

import pytest

from fleetwake import Environment, queries
from fleetwake.cli import main
from fleetwake.schemas import ROSTER, ROSTER_EDITS
from fleetwake.sources.roster import read_roster
from tests.support import (
    at,
    write_landing_file,
    line,
    create_table_df,
    collect_sorted_rows,
)

HEADER = ",".join(ROSTER.columns)
SWAPPED_HEADER = HEADER.replace("make,model", "model,make")


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command, checks its exit status and returns its stdout."""

    def run_command(*args, status: int = 0) -> str:
        assert main(list(map(str, args))) == status
        return capsys.readouterr().out

    return run_command


def test_runs_inspects_and_repairs_environment(spark, tmp_path, run):
    root = tmp_path / "prod"
    roster_path = tmp_path / "roster.csv"
    roster_path.write_text(f"{HEADER}\nA,Acme,M,20000,North,West,Ada\n")
    env = Environment(spark, str(root))
    write_landing_file(
        env, "1.json", line("A", 1, speed=3), line("A", 2, 50), line("B", 1, "1,5")
    )

    row_counts = json.loads(run("run", root, "--roster", roster_path))
    assert row_counts == {"bronze": 3, "silver": 2, "quarantined": 1, "gold": 1}
    assert json.loads(run("roster", root, roster_path)) == {"inserted": 0, "updated": 0}
    assert "Ada" in run("positions", root)
    assert "exit" in run("monitor", root, "yard_events")
    assert json.loads(run("unfreeze", root)) == {"sound": 1}
    assert json.loads(run("recover", root)) == {"recovered": 1}
    assert json.loads(run("verify", root, status=1))["truck missing from Gold"] == 1

    ((ingested_at,),) = collect_sorted_rows(
        env.bronze.read().select("_ingested_at").distinct()
    )
    run("roll-back", root, ingested_at.date())
    assert env.gold.read().isEmpty()
    assert str(env.gold.location) not in run("superseded", root).split()
    run("migrate", root, "--promote", "speed")
    assert env.bronze.read().filter("speed = 3").count() == 1


def test_each_layer_runs_independently(spark, tmp_path, run):
    write_landing_file(
        Environment(spark, str(tmp_path)), "1.json", line("A", 1), line(None, 1)
    )
    assert json.loads(run("bronze", tmp_path, "--max-files", 1)) == {"bronze": 2}
    assert json.loads(run("silver", tmp_path)) == {"silver": 1, "quarantined": 1}
    assert json.loads(run("gold", tmp_path)) == {"gold": 1}
    run("cluster", tmp_path)
    run("add-rule", tmp_path, "too far north", "ping.latitude > 40")
    assert json.loads(run("run", tmp_path, "--max-bytes", 1000))["quarantined"] == 2
    run("verify", tmp_path)


def test_roster_edits_appear_in_live_view(spark, tmp_path, run):
    root = tmp_path / "prod"
    edits_dir = tmp_path / "edits"
    database_args = ("--database", "fleet_cli")
    write_landing_file(Environment(spark, str(root)), "1.json", line("A", 1))
    assert run("run", root, "--no-counts") == ""
    run("migrate", root, *database_args)
    create_table_df(
        spark, ROSTER_EDITS, (1, "A", *[None] * 5, "Ada", at())
    ).write.parquet(str(edits_dir))
    run("edits", root, edits_dir, *database_args)
    view_df = spark.table("fleet_cli.live_truck_position")
    assert collect_sorted_rows(view_df.select("truck_id", "driver", "stale")) == [
        ("A", "Ada", True)
    ]


def test_lists_queries_and_writes_results(spark, tmp_path, sample_dir, run):
    assert [text.split()[0] for text in run("queries").splitlines()] == list(
        queries.get_queries_by_name()
    )
    run("query", "layer_counts", sample_dir, "--output", tmp_path / "counts")
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 1


def test_json_roster_uses_declared_schema(spark, tmp_path):
    (tmp_path / "roster.json").write_text('{"capacity_lbs": 5, "truck_id": "A"}')
    roster_df = read_roster(spark, str(tmp_path / "roster.json"))
    assert collect_sorted_rows(roster_df) == [("A", None, None, 5, None, None, None)]


@pytest.mark.parametrize(
    "text", [f"{HEADER}\nA,,,heavy,,,\n", f"{SWAPPED_HEADER}\nA,,,,,,\n"]
)
def test_rejects_roster_with_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "roster.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_roster(spark, str(tmp_path / "roster.csv")).collect()
