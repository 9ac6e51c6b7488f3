"""Helpers for building small inputs and comparing results."""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fleetwake import Environment
from fleetwake.schemas import GEOFENCES, ROSTER, SILVER, TableSpec
from fleetwake.session import create_local_df
from fleetwake.sources.extracts import EXTRACTS

START = datetime(2025, 3, 3, tzinfo=UTC)
TINY_SLICE_ROWS = "20"
FORBIDDEN_PLAN_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def at(minutes: float = 0, **more: float) -> datetime:
    """Return a timestamp offset from `START`, the midnight when the synthetic data begins."""
    return START + timedelta(minutes=minutes, **more)


def create_table_df(spark: SparkSession, spec: TableSpec, *rows: tuple) -> DataFrame:
    """Create a DataFrame with the spec's schema, filling omitted trailing columns with nulls."""
    return create_local_df(spark, [_pad_row(row, spec) for row in rows], spec.schema)


def create_pings_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_table_df(spark, SILVER, *rows)


def create_geofences_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_table_df(spark, GEOFENCES, *rows)


def create_roster_df(spark: SparkSession, **drivers: str | None) -> DataFrame:
    """Create a roster DataFrame with only the truck and driver columns populated."""
    return create_table_df(
        spark,
        ROSTER,
        *((truck_id, *[None] * 5, name) for truck_id, name in drivers.items()),
    )


def write_extracts(folder: Path, **extracts: list[tuple]) -> str:
    """Write every extract to `folder` as Parquet, using an empty table for any not provided."""
    for name, spec in EXTRACTS.items():
        records = [dict(zip(spec.columns, row)) for row in extracts.get(name, [])]
        table = pa.Table.from_pylist(records, to_arrow_schema(spec.schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def line(
    truck_id: str | None, minutes: float, latitude=41.85, longitude=-87.65, **extra
) -> str:
    """Return a raw ping as a JSON line, located in the main yard by default."""
    ping = {"truck_id": truck_id, "latitude": latitude, "longitude": longitude}
    return json.dumps({**ping, "event_ts": at(minutes).isoformat(), **extra})


def write_landing_file(env: Environment, name: str, *lines: str) -> None:
    """Write a file, then move it into the landing folder so readers never see a partial write."""
    env.landing.make_folder()
    (env.root / name).write_text("".join(f"{text}\n" for text in lines))
    (env.root / name).move_to(env.landing / name)


def capture_batch_reports(env: Environment) -> list:
    """Register a listener and return the list it appends each completed micro-batch's report to."""
    reports = []
    env.listeners.append(reports.append)
    return reports


def get_scanned_files(df: DataFrame) -> set[str]:
    """Return the source file paths of the DataFrame's rows."""
    return {path for (path,) in df.select("_metadata.file_path").distinct().collect()}


def snapshot_tables(env: Environment) -> list[list[tuple]]:
    """Collect all rows of the five tables, including audit columns."""
    return [collect_sorted_rows(table.read()) for table in env.tables]


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def collect_sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in a deterministic order, with timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float values first, so floating-point rounding cannot change the order."""

    def get_sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is None, value)
            for value in row
            if not isinstance(value, float | None)
        ]
        floats = [value for value in row if isinstance(value, float)]
        return [value is None for value in row], non_floats, floats

    return sorted(map(tuple, rows), key=get_sort_key)


def assert_rows_equal(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding."""

    def values_match(one, other) -> bool:
        if isinstance(one, float) and isinstance(other, float):
            return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
        return one == other

    actual_rows = collect_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run DuckDB SQL over a folder of extracts."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in EXTRACTS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: Path | str, sql: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema} != {expected.schema}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert_rows_equal(actual, collect_sorted_rows(expected))


def get_reference_sql(query) -> str | None:
    """Return a query's reference SQL, or None if its full result has no SQL equivalent."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def great_circle_km(one: tuple[float, float], other: tuple[float, float]) -> float:
    """Return the distance between (latitude, longitude) pairs using Vincenty's spherical formula."""
    lat = math.radians(one[0])
    other_lat = math.radians(other[0])
    delta_lon = math.radians(other[1] - one[1])
    sin_angle = math.hypot(
        math.cos(other_lat) * math.sin(delta_lon),
        math.cos(lat) * math.sin(other_lat)
        - math.sin(lat) * math.cos(other_lat) * math.cos(delta_lon),
    )
    cos_angle = math.sin(lat) * math.sin(other_lat)
    cos_angle += math.cos(lat) * math.cos(other_lat) * math.cos(delta_lon)
    return 6371 * math.atan2(sin_angle, cos_angle)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, since capturing `explain` output is not thread-safe."""
    return df._jdf.queryExecution().executedPlan().toString()


def _pad_row(row: tuple, spec: TableSpec) -> tuple:
    return (*row, *[None] * (len(spec.columns) - len(row)))
