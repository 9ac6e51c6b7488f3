"""Command-line interface to run, verify and repair an environment, or run a query on extracts."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from fleetwake import queries
from fleetwake.plans import repairs
from fleetwake.plans.job import run_continuously, run_job
from fleetwake.plans.layout import cluster_by_truck
from fleetwake.plans.migrations import migrate, promote_rescued_numeric_field
from fleetwake.plans.roster import create_live_view, merge_roster
from fleetwake.reports.fleet import build_position_report
from fleetwake.reports.tables import (
    get_layer_row_counts,
    get_row_counts,
    find_invariant_violations,
)
from fleetwake.schemas import ROSTER_EDITS
from fleetwake.session import build_session
from fleetwake.sources.environment import Environment
from fleetwake.sources.roster import read_roster
from fleetwake.sources.streams import BatchCap, stream_parquet
from fleetwake.streaming.bronze import run_bronze
from fleetwake.streaming.feed_monitors import BoundedDedupe, LagIncidents, RejectRate
from fleetwake.streaming.gold import run_gold
from fleetwake.streaming.roster_edits import start_roster_edits
from fleetwake.streaming.silver import run_silver
from fleetwake.streaming.truck_monitors import (
    RegionActivity,
    ReportingSessions,
    SilenceAlerts,
    YardEvents,
)

MONITORS = {
    monitor.spec.name: monitor
    for monitor in (
        BoundedDedupe,
        LagIncidents,
        RegionActivity,
        RejectRate,
        ReportingSessions,
        SilenceAlerts,
        YardEvents,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetwake").setLevel(logging.INFO)
    return options.handler(options) or 0


def _run(options: Namespace) -> None:
    """Process all new data from the landing folder through to Gold, then stop."""
    env = _build_environment(options)
    run_job(
        env,
        read_roster(env.spark, options.roster) if options.roster else None,
        _build_batch_cap(options),
    )
    if not options.no_counts:
        print(json.dumps(get_layer_row_counts(env)))


def _run_continuous(options: Namespace) -> None:
    """Run all three streams on a trigger interval until one fails or the process is stopped."""
    env = _build_environment(options)
    with run_continuously(env, options.every, _build_batch_cap(options)):
        env.spark.streams.awaitAnyTermination()


def _migrate(options: Namespace) -> None:
    """Create or update the tables and, given a database, the view live_truck_position."""
    env = migrate(_build_environment(options))
    for field in options.promote:
        promote_rescued_numeric_field(env, field)
    if env.database:
        create_live_view(env)


def _merge_roster(options: Namespace) -> None:
    """Merge a roster into the truck dimension."""
    env = migrate(_build_environment(options))
    print(json.dumps(merge_roster(env, read_roster(env.spark, options.roster))))


def _apply_roster_edits(options: Namespace) -> None:
    """Apply new files from a folder of row-level roster edits to the truck dimension."""
    env = migrate(_build_environment(options))
    edits_df = stream_parquet(env.spark, options.folder, ROSTER_EDITS.schema)
    start_roster_edits(env, edits_df).awaitTermination()


def _run_bronze(options: Namespace) -> None:
    """Run only the Bronze stage: ingest landed files."""
    env = migrate(_build_environment(options))
    run_bronze(env, _build_batch_cap(options))
    print(json.dumps(get_layer_row_counts(env, "bronze")))


def _run_silver(options: Namespace) -> None:
    """Run only the Silver stage: clean new Bronze rows."""
    env = migrate(_build_environment(options))
    run_silver(env, cap=_build_batch_cap(options))
    print(json.dumps(get_layer_row_counts(env, "silver", "quarantined")))


def _run_gold(options: Namespace) -> None:
    """Run only the Gold stage: update current positions."""
    env = migrate(_build_environment(options))
    run_gold(env, cap=_build_batch_cap(options))
    print(json.dumps(get_layer_row_counts(env, "gold")))


def _run_monitor(options: Namespace) -> None:
    """Bring one monitor up to date and show its result."""
    monitor = MONITORS[options.name](_build_environment(options))
    monitor.start().awaitTermination()
    _write_or_show(monitor.read(), options)


def _show_positions(options: Namespace) -> None:
    """Show the current positions, sorted by truck."""
    _write_or_show(
        build_position_report(_build_environment(options).gold.read()), options
    )


def _verify(options: Namespace) -> int:
    """Count the violations of each pipeline invariant; fail if there are any."""
    violation_counts = get_row_counts(
        find_invariant_violations(_build_environment(options))
    )
    print(json.dumps(violation_counts))
    return 1 if any(violation_counts.values()) else 0


def _roll_back(options: Namespace) -> None:
    """Roll back one UTC day of ingested data in Silver and Gold."""
    repairs.roll_back_loads(
        _build_environment(options), to_date("_ingested_at") == options.day
    )


def _add_rule(options: Namespace) -> None:
    """Add a validation rule and apply it to all existing data."""
    repairs.add_rule(
        migrate(_build_environment(options)), options.reason, options.fails_if
    )


def _unfreeze(options: Namespace) -> None:
    """Repair Gold rows that are stuck on a null or far-future timestamp."""
    env = _build_environment(options)
    actions_df = repairs.repair_frozen_positions(env, env.silver.read())
    print(json.dumps(dict(actions_df.groupBy("action").count().collect())))


def _recover(options: Namespace) -> None:
    """Recover quarantined pings that were rejected only for a known misspelling."""
    print(
        json.dumps(
            {"recovered": repairs.recover_rejects(_build_environment(options)).count()}
        )
    )


def _cluster(options: Namespace) -> None:
    """Compact Silver and Gold and cluster them by truck, so that lookups skip most files."""
    cluster_by_truck(_build_environment(options), options.across_days)


def _list_superseded_versions(options: Namespace) -> None:
    """List the folders of old table versions, for a retention job to remove."""
    env = _build_environment(options)
    specs = [
        spec
        for monitor in MONITORS.values()
        for spec in (monitor.spec, monitor.state_spec)
        if spec
    ]
    for table in [*env.tables, *map(env.table, specs)]:
        for folder in table.superseded():
            print(folder)


def _list_queries(options: Namespace) -> None:
    """List the built-in queries."""
    for name, query in queries.get_queries_by_name().items():
        print(f"{name:<27}{query.__doc__}")


def _run_query(options: Namespace) -> None:
    """Run a built-in query on a folder of extracts."""
    _write_or_show(
        queries.get_queries_by_name()[options.name](build_session(), options.data_dir),
        options,
    )


def _build_environment(options: Namespace) -> Environment:
    return Environment(build_session(), options.root, options.database)


def _build_batch_cap(options: Namespace) -> BatchCap | None:
    limits = (options.max_files, options.max_bytes)
    return None if limits == (None, None) else BatchCap(*limits)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    env_args = argparse.ArgumentParser(add_help=False)
    env_args.add_argument(
        "root", help="the environment's folder, local or a Hadoop URI"
    )
    env_args.add_argument(
        "--database", help="also name the tables in this SQL database"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="otherwise, how many rows to print"
    )
    batch_args = argparse.ArgumentParser(add_help=False)
    cap_group = batch_args.add_mutually_exclusive_group()
    cap_group.add_argument(
        "--max-files", type=int, help="the most landed files in one batch"
    )
    cap_group.add_argument("--max-bytes", type=int, help="the most bytes in one batch")

    parser = argparse.ArgumentParser(prog="fleetwake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(handler=handler)
        return subparser

    run_parser = add_command("run", _run, env_args, batch_args)
    run_parser.add_argument(
        "--roster", help="a roster to merge, as .parquet, .csv or .json"
    )
    run_parser.add_argument(
        "--no-counts", action="store_true", help="skip counting the layers afterwards"
    )
    add_command("follow", _run_continuous, env_args, batch_args).add_argument(
        "--every", default="10 seconds"
    )
    add_command("migrate", _migrate, env_args).add_argument(
        "--promote",
        nargs="+",
        default=[],
        metavar="FIELD",
        help="rescued numbers to make columns",
    )
    add_command("roster", _merge_roster, env_args).add_argument(
        "roster", help=".parquet, .csv or .json"
    )
    add_command("edits", _apply_roster_edits, env_args).add_argument(
        "folder", help="Parquet files of edits"
    )
    add_command("bronze", _run_bronze, env_args, batch_args)
    add_command("silver", _run_silver, env_args, batch_args)
    add_command("gold", _run_gold, env_args, batch_args)
    add_command("monitor", _run_monitor, env_args, output_args).add_argument(
        "name", choices=MONITORS
    )
    add_command("positions", _show_positions, env_args, output_args)
    add_command("verify", _verify, env_args)
    add_command("roll-back", _roll_back, env_args).add_argument(
        "day", type=date.fromisoformat
    )
    add_rule_parser = add_command("add-rule", _add_rule, env_args)
    add_rule_parser.add_argument(
        "reason", help="what Quarantine says of the rows that fail"
    )
    add_rule_parser.add_argument(
        "fails_if", help='a SQL condition, such as "ping.latitude = 0"'
    )
    add_command("unfreeze", _unfreeze, env_args)
    add_command("recover", _recover, env_args)
    add_command("cluster", _cluster, env_args).add_argument(
        "--across-days",
        action="store_true",
        help="keep whole tracks together instead of days",
    )
    add_command("superseded", _list_superseded_versions, env_args)
    add_command("queries", _list_queries)
    query_parser = add_command("query", _run_query, output_args)
    query_parser.add_argument(
        "name", choices=queries.get_queries_by_name(), metavar="name"
    )
    query_parser.add_argument(
        "data_dir", help="the folder that holds <table>.parquet for each extract"
    )
    return parser
