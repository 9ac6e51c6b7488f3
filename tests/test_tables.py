"""Tests for table creation, versioning, day partitions and SQL catalog registration."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, nullif, upper
from pyspark.sql.types import StructField

from fleetwake import Environment
from fleetwake.plans.loading import set_up_tables
from fleetwake.plans.migrations import migrate
from fleetwake.schemas import INT
from tests.support import (
    at,
    snapshot_tables,
    create_pings_df,
    create_roster_df,
    collect_sorted_rows,
)


def drivers(df) -> dict[str, str]:
    return dict(df.select("truck_id", "driver").collect())


def test_repeated_setup_preserves_existing_tables_and_rows(spark, env):
    set_up_tables(env, trucks=create_roster_df(spark, A="Ada"))
    before = snapshot_tables(env)
    set_up_tables(
        Environment(spark, str(env.root)), trucks=create_roster_df(spark, B="Bo")
    )
    assert snapshot_tables(env) == before
    assert "in_geofence" in env.gold.schema.names


def test_reading_uninitialized_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="set it up first"):
        Environment(spark, str(tmp_path)).gold.read()


def test_rejects_root_path_with_glob_pattern(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Environment(spark, str(tmp_path / "prod[1]"))


@pytest.mark.parametrize("write", ["append", "replace"])
def test_null_in_required_column_fails_write_atomically(spark, env, write):
    env.trucks.replace(create_roster_df(spark, A="Ada"))
    invalid_df = spark.range(50).select(
        nullif("id", lit(49)).cast("string").alias("truck_id")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="truck_id is null"):
        getattr(env.trucks, write)(invalid_df)
    assert drivers(env.trucks.read()) == {"A": "Ada"}

    getattr(env.trucks, write)(create_roster_df(spark, A="Ada"))
    assert drivers(env.trucks.read()) == {"A": "Ada"}


def test_reader_keeps_snapshot_after_self_overwrite(spark, env):
    env.trucks.replace(create_roster_df(spark, A="Ada"))
    snapshot_df = env.trucks.read()
    env.trucks.replace(snapshot_df.withColumn("driver", upper("driver")))
    assert (drivers(snapshot_df), drivers(env.trucks.read())) == (
        {"A": "Ada"},
        {"A": "ADA"},
    )


def test_retention_only_removes_versions_from_current_run(spark, env):
    env.trucks.replace(create_roster_df(spark, A="Ada"))
    next_run_table = Environment(spark, str(env.root)).trucks
    next_run_table.keep_versions = 2
    for driver in ("Bo", "Cy", "Di"):
        next_run_table.replace(create_roster_df(spark, A=driver))
    versions_df = next_run_table.read_versions().select("version", "driver")
    assert collect_sorted_rows(versions_df) == [(1, "Ada"), (3, "Cy"), (4, "Di")]
    assert [version_dir.name[-1] for version_dir in next_run_table.superseded()] == [
        "3",
        "1",
        "0",
    ]


def test_append_once_is_idempotent_per_load_name(spark, env):
    for load_name, driver in (("first", "Ada"), ("first", "Bo"), ("second", "Cy")):
        env.trucks.append_once(create_roster_df(spark, A=driver), load_name)
    loads_df = env.trucks.read_loads().select("load", "driver")
    assert collect_sorted_rows(loads_df) == [("first", "Ada"), ("second", "Cy")]


def test_read_matching_prunes_day_partitions(spark, env):
    year_one_ts = at().replace(year=1)
    timestamps = [year_one_ts, at(-1), at(), at(days=1, microseconds=-1), at(days=1)]
    env.silver.append(
        create_pings_df(spark, *(("A", 0.0, 0.0, ts) for ts in timestamps))
    )
    batch_df = create_pings_df(
        spark, *(("B", 0.0, 0.0, ts) for ts in (year_one_ts, at(5), at(days=9)))
    )
    stored_df = env.silver.read_matching(batch_df, whole_partitions=True)
    assert collect_sorted_rows(stored_df.select("event_ts")) == [
        (year_one_ts,),
        (timestamps[2],),
        (timestamps[3],),
    ]
    partitions = {path.split("/")[-2] for path in stored_df.inputFiles()}
    assert partitions == {"day=0001-03-03", "day=2025-03-03"}
    assert env.silver.read_matching(batch_df.limit(0)).isEmpty()


def test_catalog_table_reflects_appends_overwrites_and_new_columns(spark):
    env = migrate(Environment.scratch(spark, with_database=True))
    table_name = env.trucks.sql_name
    assert spark.catalog.getTable(table_name).description == env.trucks.spec.comment
    assert drivers(spark.table(table_name)) == {}
    env.trucks.append(create_roster_df(spark, A="Ada"))
    assert drivers(spark.table(table_name)) == {"A": "Ada"}
    env.trucks.replace(create_roster_df(spark, B="Bo"))
    env.trucks.add_column(StructField("axles", INT))
    assert collect_sorted_rows(spark.table(table_name).select("driver", "axles")) == [
        ("Bo", None)
    ]


def test_sql_name_raises_without_database(env):
    with pytest.raises(ValueError, match="give its environment a database"):
        print(env.gold.sql_name)
